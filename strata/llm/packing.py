"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import saved

CAPACITY = 1024
END_ID = 2
#: Pieces that one task packs among themselves.
GROUP_PIECES = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _encoder(tokenizer_file: str):
    """A function from text to token ids, equal to what ``tokenizers`` gives for ``tokenizer_file``.

    The vocabulary of a byte-level BPE file is also run by tiktoken, which is five
    times as fast.  Texts that its pattern engine refuses (runs of a million
    spaces) go to ``tokenizers``.
    """
    slow = Tokenizer.from_file(tokenizer_file)
    special = {t.content: i for i, t in slow.get_added_tokens_decoder().items()}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {bytes(shown[c] for c in t): i for t, i in slow.get_vocab(with_added_tokens=False).items() if t not in special}
    # The split pattern of byte-level BPE, as both libraries publish it.
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    fast = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return slow.encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut: into full pieces, behind a first piece that takes
    what is over.  Returns doc_id, piece (from 0), start (the document's tokens
    before it), length and ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers).  Null text counts as empty and gives the closing id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32()] + [pa.int64()] * 3, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in it for each length; no bin exceeds ``capacity``.

    Lengths over a third of the capacity come first: at most two share a bin, so
    each is matched, longest first, with the longest unmatched one that still fits.
    The shorter ones then go, longest first, into the fullest bin that takes them.
    """
    order = np.argsort(-lengths, kind="stable")
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]  # unplaced items by length
    for i in order[::-1]:
        stacks[lengths[i]].append(int(i))
    held = 0  # bit n is set while an item of length n is unplaced
    for n, stack in enumerate(stacks):
        held |= bool(stack) << n

    def take(most: int) -> int | None:
        nonlocal held
        n = (held & ((1 << (most + 1)) - 1)).bit_length() - 1
        if n < 0:
            return None
        item = stacks[n].pop()
        if not stacks[n]:
            held ^= 1 << n
        return item

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    third = capacity // 3
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free space
    free_sizes, opened = 0, 0
    small = held & ((1 << (third + 1)) - 1)
    held ^= small
    while (first := take(capacity)) is not None:
        left = capacity - int(lengths[first])
        bins[first] = opened
        if (second := take(left)) is not None:
            bins[second], offsets[second] = opened, lengths[first]
            left -= int(lengths[second])
        gaps[left].append(opened)
        free_sizes |= 1 << left
        opened += 1
    held = small
    while (item := take(third)) is not None:
        n = int(lengths[item])
        fitting = free_sizes >> n
        left = n + (fitting & -fitting).bit_length() - 1 if fitting else capacity
        if fitting:
            into = gaps[left].pop()
            if not gaps[left]:
                free_sizes ^= 1 << left
        else:
            into, opened = opened, opened + 1
        bins[item], offsets[item] = into, capacity - left
        gaps[left - n].append(into)
        free_sizes |= 1 << (left - n)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as best-fit finds.

    Pieces are dealt by checksum into groups of about ``group_pieces``, and each
    group packs on its own: a task holds one group, and every group leaves at most
    a few sequences partly empty.  Sequence numbers are unique but not gapless.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start", "ids_crc32"])
        bins, offsets = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="packed_in").assign(sequence_id=bins * groups + key[0], offset=offsets)

    return (
        pieces.withColumn("packed_in", dealt)
        .groupBy("packed_in")
        .applyInPandas(run, f"{PIECES}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All documents as token pieces placed in sequences of at most ``capacity`` tokens.

    Returns the columns of :func:`token_pieces` with sequence_id and offset.  Needs
    doc_id and text; other columns are ignored.  Repeated rows are packed as often
    as they occur; a null doc_id stays null.  ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(saved(token_pieces(docs, tokenizer_file, capacity), "token_pieces"), capacity)
