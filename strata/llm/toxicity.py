"""Toxic passages by maximum-scoring segments of word log-odds."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved

#: Labelled documents that the model is fitted on, at most.
SAMPLE_DOCS = 20_000
#: First letters of a word that are counted for it, so that inflections and compounds share their counts.
STEM_LETTERS = (4, 6)
#: A document counts a stem so often at most; else one that repeats a word decides what the word means.
MOST_IN_DOC = 3
#: Dirichlet prior: so many occurrences, shared between the classes as ordinary text is.
PRIOR = 4.0
#: Log-odds from which a stem counts as a sign of toxicity, and what every other word costs a passage.
SIGN, COST = 2.5, 0.03
#: A passage is reported if clean documents of this length hold one as good less often than this.
SIGNIFICANT = 0.05
REJECT_AT = 0.7

#: Upper-case letters become lower-case ones; other ASCII characters separate words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in lower case; null has none."""
    return (text or b"").translate(_LETTERS).split()


def stems(word: bytes) -> list[bytes]:
    """The beginnings of a word that are counted for it; of a short word, the word."""
    letters = word.decode(errors="replace")
    return [letters[:n].encode() for n in STEM_LETTERS if n <= len(letters)] or [word]


def maximal_segments(scores: list[float], places: list[int], step: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first place, last place), found in one pass.

    ``scores`` are the positive scores at ``places``; each place between them costs
    ``step``.  A segment is maximal when none of its own parts nor any longer run
    around it scores higher (Ruzzo and Tompa).
    """
    stack: list[tuple[float, float, int, int]] = []  # total before, total after, first, last
    total, last = 0.0, -1
    for score, place in zip(scores, places, strict=True):
        total -= step * (place - last - 1)
        left, first = total, place
        total += score
        last = place
        while stack:
            k = len(stack) - 1
            while k >= 0 and stack[k][0] >= left:
                k -= 1
            if k < 0 or stack[k][1] >= total:
                break
            left, first = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((left, total, first, place))
    return [(b - a, i, j) for a, b, i, j in stack]


@dataclass
class ToxicityModel:
    """Signs of toxicity with their log-odds, and what the best passage of a clean document scores.

    In clean text of n words the best passage exceeds a score s about ``k * n *
    exp(-rate * s)`` times: the extreme-value law of maximal segments.  ``slope``
    and ``offset`` turn the logarithm of that number into a probability.
    """

    signs: dict[bytes, float] = field(default_factory=dict)
    rate: float = 1.0
    k: float = 1.0
    slope: float = 0.0
    offset: float = -20.0

    def chance(self, score: float, n_words: int) -> float:
        """Logarithm of how many passages this good clean text of this length holds."""
        return math.log(self.k * max(n_words, 1)) - self.rate * score

    def passages(self, words: list[bytes], known: dict[bytes, float]) -> list[tuple[float, int, int]]:
        """Maximal segments of a document; ``known`` keeps the scores of words seen before."""
        places, scores = [], []
        for i, word in enumerate(words):
            score = known.get(word)
            if score is None:
                score = known[word] = max(self.signs.get(x, 0.0) for x in stems(word))
            if score:
                places.append(i)
                scores.append(score)
        return maximal_segments(scores, places, COST)

    def probability(self, chance: float) -> float:
        return 1 / (1 + math.exp(min(700.0, self.slope * chance - self.offset)))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """A model from the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    A sample of at most ``sample_docs`` labelled documents is used, chosen by a
    checksum of the id.  Rows without id or mark are left out; if marks differ for
    one id, toxic wins.  Without documents of both kinds the model finds nothing.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_docs)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    sample = saved(texts.join(F.broadcast(chosen), "doc_id").select("body", F.col("toxic").cast("int")), "toxicity_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both: dict[bytes, list[int]] = {}
            for body, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                in_doc: Counter[bytes] = Counter()
                for word, n in Counter(words_of(body)).items():
                    for x in stems(word):
                        in_doc[x] += n
                for x, n in in_doc.items():
                    both.setdefault(x, [0, 0])[toxic] += min(n, MOST_IN_DOC)
            clean, bad = zip(*both.values(), strict=True) if both else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(both), pa.binary()), pa.array(clean, pa.int64()), pa.array(bad, pa.int64())],
                ["stem", "clean", "toxic"],
            )

    counts = sample.mapInArrow(count, "stem binary, clean long, toxic long").groupBy("stem")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not n_clean or not n_toxic:
        return ToxicityModel()
    share = n_toxic / (n_clean + n_toxic)
    odds = F.log((F.col("toxic") + PRIOR * share) / n_toxic) - F.log((F.col("clean") + PRIOR * (1 - share)) / n_clean)
    rows = counts.withColumn("odds", odds).where(F.col("odds") > SIGN).collect()
    signs = {bytes(r.stem): r.odds for r in rows}
    # How often each sign stands in clean text, with the same prior.
    often = np.array([(r.clean + PRIOR * (1 - share)) / n_clean for r in rows])
    model = ToxicityModel(signs, rate=_decay(np.array([r.odds for r in rows]), often))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, float] = {}
            words = [words_of(body) for body in batch.column(0).to_pylist()]
            scores = [max((p[0] for p in model.passages(w, known)), default=0.0) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(scores, pa.float64()), pa.array(map(len, words), pa.int64())],
                ["toxic", "score", "words"],
            )

    found = sample.mapInArrow(best, "toxic int, score double, words long").toPandas()
    clean = found[found.toxic == 0]
    model.k = 1 / float(np.mean(clean.words.clip(lower=1) * np.exp(-model.rate * clean.score)))
    chances = np.array([model.chance(s, n) for s, n in zip(found.score, found.words, strict=True)])
    model.slope, model.offset = _logistic(chances, found.toxic.to_numpy())
    return model


def _decay(scores: np.ndarray, often: np.ndarray) -> float:
    """The positive rate at which exp(rate * score) has mean 1 over the words of clean text."""
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = float(np.sum(often * np.exp(np.minimum(rate * scores, 600)))) + (1 - often.sum()) * math.exp(-rate * COST)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low or 1e-3


def _logistic(x: np.ndarray, marks: np.ndarray) -> tuple[float, float]:
    """slope and offset of P(1) = 1 / (1 + exp(slope * x - offset)), by Newton's method.

    The targets are drawn in a little from 0 and 1, so that classes without
    overlap still give a finite slope.
    """
    ones, zeros = marks.sum(), (1 - marks).sum()
    target = np.where(marks == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    rows = np.column_stack([-x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -500, 500)))
        curve = rows.T @ (rows * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, rows.T @ (target - p))
        w += move * min(1.0, 2.0 / max(1e-9, float(np.abs(move).max())))
        if np.abs(move).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


PASSAGES = "array<struct<first_word:int,last_word:int,score:double>>"


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (probability that the document is toxic), predicted and its significant passages.

    The whole text is read.  A passage is given by its first and last word, counted
    from 0, and its score.  Null and empty texts have no passage and score low.
    One row per row of ``docs``; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, float] = {}
            scores, found = [], []
            for body in batch.column(1):
                words = words_of(body.as_py())
                segments = model.passages(words, known)
                chances = [model.chance(s, len(words)) for s, _, _ in segments]
                scores.append(model.probability(min(chances, default=model.chance(0.0, len(words)))))
                found.append([{"first_word": a, "last_word": b, "score": s}
                              for (s, a, b), c in zip(segments, chances, strict=True) if c < math.log(SIGNIFICANT)])
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(found, kind)], ["doc_id", "score", "passages"]
            )

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    scored = rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, passages {PASSAGES}")
    return scored.select("doc_id", "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"), "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that ``model`` finds toxic; all columns are kept."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, float] = {}
            keep = []
            for text in batch.column(at):
                words = words_of((text.as_py() or "").encode())
                best = max((s for s, _, _ in model.passages(words, known)), default=0.0)
                keep.append(model.probability(model.chance(best, len(words))) < REJECT_AT)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
