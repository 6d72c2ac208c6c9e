import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no vocabulary")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=200))
def test_bins_are_gapless_and_never_too_full(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    bins, offsets = packing.pack_lengths(lengths, 100)
    for b in set(bins.tolist()):
        inside = np.flatnonzero(bins == b)
        inside = inside[np.argsort(offsets[inside])]
        assert (offsets[inside] == np.cumsum(lengths[inside]) - lengths[inside]).all()
        assert lengths[inside].sum() <= 100
    assert len(set(bins.tolist())) <= 1.3 * lengths.sum() / 100 + 1 or (lengths > 33).any()


def test_ids_equal_those_of_tokenizers():
    slow, fast = Tokenizer.from_file(FILE), packing._encoder(FILE)
    texts = ["", " ", "It's  a\n\ttest…", "<|endoftext|> inside", "漢字 é́ ß \U0001f600", " " * 1_000_000, "  x \x00\x1c", "a'LL 'll"]
    for text in texts:
        assert fast(text) == slow.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_pieces(documents, odd_rows):
    rows = packing.pack_documents(documents(odd_rows)).collect()
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for i, text in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        first = (len(ids) - 1) % 1024 + 1
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        expected += [(i, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= sum(filled.values()) / 1024 + 2


def test_empty_table(documents):
    assert packing.pack_documents(documents([])).count() == 0
