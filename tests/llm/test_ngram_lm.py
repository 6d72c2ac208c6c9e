import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from strata.llm.ngram_lm import Grams, SharedArrays, _discounts, _narrow, _wide, score_documents, token_scores, train, write_array

TEXTS = ["a b a b c", "A b d", "c c c a b", "", None, "e a b", "d d a", "a c", "b a b", "\x0b f\n"]


def tokens_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</s>"]


def slow_model(order):
    """Probability of a word after others by the published formula, from plain counts."""
    grams = {order: Counter()}
    for text in TEXTS:
        padded = ["<s>"] * (order - 1) + tokens_of(text)
        grams[order].update(tuple(padded[i : i + order]) for i in range(len(padded) - order + 1))
    for length in range(order - 1, 0, -1):
        grams[length] = Counter(g[1:] for g in grams[length + 1])
    words = {w for t in TEXTS for w in tokens_of(t)}
    off = {k: _discounts([sum(n == i for n in g.values()) for i in (1, 2, 3, 4)]) for k, g in grams.items()}

    def after(before, w):
        k = len(before) + 1
        followed = {g[-1]: n for g, n in grams[k].items() if g[:-1] == before}
        shorter = after(before[1:], w) if before else 1 / (len(words) + 1)
        if not followed:
            return shorter
        total, n = sum(followed.values()), followed.get(w, 0)
        return (n - off[k][min(n, 3)] + sum(off[k][min(x, 3)] for x in followed.values()) * shorter) / total

    return after, words


@pytest.fixture(scope="module", params=[2, 3, 4])
def model(documents, request):
    return train(documents(enumerate(TEXTS)), request.param)


def test_scores_match_the_formula(documents, model):
    order = len(model.grams) + 1
    after, words = slow_model(order)
    new = [*TEXTS, "unseen a b unseen", "c b a"]
    rows = {r.doc_id: r for r in score_documents(documents(enumerate(new)), model).collect()}
    total = sum(len(tokens_of(t)) for t in TEXTS)
    counts = Counter(w for t in TEXTS for w in tokens_of(t))
    for i, text in enumerate(new):
        tokens = tokens_of(text)
        padded = ["<s>"] * (order - 1) + tokens
        expected = sum(math.log10(after(tuple(padded[j : j + order - 1]), w)) for j, w in enumerate(tokens))
        assert rows[i].score == pytest.approx(expected)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(words) + 1)) for w in tokens))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(w in words for w in tokens), total)


def test_more_than_one_word_of_context_counts_by_default(documents):
    model = train(documents(enumerate(["a b c", "d b e"] * 3)))
    scores = {r.doc_id: r.score for r in score_documents(documents(enumerate(["a b c", "a b e"])), model).collect()}
    assert scores[0] > scores[1] + 0.1


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_add_up_to_one(order):
    after, words = slow_model(order)
    for v in [*words, "<s>", "unseen"]:
        for before in [(v,)] if order == 2 else [(u, v) for u in [*words, "<s>"]]:
            assert sum(after(before, w) for w in [*words, "unseen"]) == pytest.approx(1)


def test_many_files_give_the_same_scores(documents, model, monkeypatch):
    monkeypatch.setattr("strata.llm.ngram_lm.FILE_TOKENS", 2)
    monkeypatch.setattr("strata.llm.ngram_lm.WORD_BITS", 1)
    monkeypatch.setattr("strata.llm.ngram_lm.SLICE_DOCS", 3)
    other = train(documents(enumerate(TEXTS)), len(model.grams) + 1)
    texts = pa.array(TEXTS)
    assert token_scores(other, SharedArrays(other.folder), texts)[0] == pytest.approx(
        token_scores_with_default_files(model, texts, monkeypatch))


def test_parts_that_share_a_file_give_the_same_scores(documents, model, monkeypatch):
    texts = pa.array(TEXTS)
    expected = token_scores(model, SharedArrays(model.folder), texts)[0].tolist()
    monkeypatch.setattr("strata.llm.ngram_lm.FILE_TOKENS", 1)
    monkeypatch.setattr("strata.llm.ngram_lm.SUMMED_BITS", 2)
    monkeypatch.setattr("strata.llm.ngram_lm.LONE_PARTS", 1)
    other = train(documents(enumerate(TEXTS)), len(model.grams) + 1)
    assert all(grams.shared == 2 and grams.files > 1 for grams in other.grams)
    assert token_scores(other, SharedArrays(other.folder), texts)[0].tolist() == pytest.approx(expected)


def test_a_large_model_has_few_files():
    """Each slice of texts looks into all files, so they must not be as many as the parts that are merged."""
    assert Grams(3, 10**9, 10**7, 10).files <= 256
    assert Grams(3, 10**5, 10**4, 5).files == 32


def test_wide_keys_and_large_counts(documents, model, monkeypatch):
    """N-grams that need more bits than a key has, and counts that need more than four bytes."""
    texts = pa.array(TEXTS)
    expected = token_scores(model, SharedArrays(model.folder), texts)[0].tolist()
    monkeypatch.setattr("strata.llm.ngram_lm.KEY_BITS", 5)
    other = train(documents(enumerate(TEXTS)), len(model.grams) + 1)
    assert all(grams.lane_bits > 0 for grams in other.grams)
    assert token_scores(other, SharedArrays(other.folder), texts)[0].tolist() == pytest.approx(expected)
    for counts in ([1, 2, 5_000_000_000], [3, 255], [2**16, 7]):
        assert _wide(pa.scalar(_narrow(np.array(counts)))).tolist() == counts


def token_scores_with_default_files(model, texts, monkeypatch):
    monkeypatch.setattr("strata.llm.ngram_lm.WORD_BITS", 20)
    scores = token_scores(model, SharedArrays(model.folder), texts)[0]
    monkeypatch.setattr("strata.llm.ngram_lm.WORD_BITS", 1)
    return scores


def test_a_folder_that_cannot_be_mapped(model, tmp_path, monkeypatch):
    texts = pa.array(TEXTS)
    mapped = token_scores(model, SharedArrays(model.folder), texts)[0]
    from_uri = fs.FileSystem.from_uri

    def unmounted(uri):
        store, path = from_uri(uri)
        return fs.SubTreeFileSystem("/", store), path.lstrip("/")

    monkeypatch.setattr("strata.llm.ngram_lm.fs.FileSystem", SimpleNamespace(from_uri=unmounted))
    monkeypatch.setattr("strata.llm.ngram_lm.HELD_FILES", 2)
    arrays = SharedArrays(model.folder)
    assert token_scores(model, arrays, texts)[0].tolist() == mapped.tolist()
    assert len(arrays.open) == 2


def test_a_repeated_task_leaves_its_first_file(tmp_path):
    for _ in range(2):
        write_array(f"file://{tmp_path}", "numbers", np.arange(3))
    assert [p.name for p in tmp_path.iterdir()] == ["numbers.npy"]
    assert SharedArrays(f"file://{tmp_path}")["numbers"].tolist() == [0, 1, 2]


def test_empty_tables(documents):
    model = train(documents([]))
    rows = score_documents(documents([(1, "a b"), (None, None)]), model).collect()
    assert [r.n_known for r in rows] == [0, 0] and all(r.score <= 0 for r in rows)
    assert score_documents(documents([]), model).count() == 0
