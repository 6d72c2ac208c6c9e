"""Text quality by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each mark that the network is fitted on, at most.
SAMPLE_DOCS = 1_500
ACCEPT_AT = 0.3

#: A chunk is two blocks of this many bytes, and the next chunk starts one block later.
BLOCK = 16
CODE, FILTERS = 6, 16
#: Distances at which a byte is compared with an earlier one, to see short repeats.
LAGS = range(2, 21)
#: Bytes of text that pass through the network at once.
AT_ONCE = 1 << 20
SEED = 3


@dataclass
class QualityNetwork:
    """Learned byte codes, filters over the two blocks of a chunk, and weights of the strongest responses."""

    codes: np.ndarray  # 256 x CODE
    filters: np.ndarray  # 2 x (BLOCK * CODE + 1) x FILTERS; the last row weighs how much a block repeats
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @staticmethod
    def random() -> QualityNetwork:
        rng = np.random.default_rng(SEED)
        inputs = BLOCK * CODE + 1
        return QualityNetwork(
            rng.normal(0, 0.5, (256, CODE)).astype("f4"),
            rng.normal(0, inputs**-0.5, (2, inputs, FILTERS)).astype("f4"),
            np.zeros(FILTERS, "f4"),
            rng.normal(0, FILTERS**-0.5, FILTERS).astype("f4"),
            np.zeros(1, "f4"),
        )

    def blocks(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes in blocks, how far each block repeats what stands just before it, and each text's first block.

        Two blocks of zeros or more follow each text, so no chunk holds parts of two.
        """
        padded = [t + bytes(2 * BLOCK + -len(t) % BLOCK) for t in texts]
        starts = np.cumsum([0, *(len(t) // BLOCK for t in padded)])
        data = np.frombuffer(b"".join(padded), np.uint8)
        repeats = np.zeros(len(data) // BLOCK, np.uint8)
        same = np.zeros(len(data), bool)
        for lag in LAGS:
            same[lag:] = (data[lag:] == data[:-lag]) & (data[lag:] != 0)
            repeats = np.maximum(repeats, np.bitwise_count(same.view(np.uint64)).reshape(-1, 2).sum(axis=1, dtype=np.uint8))
        return data.reshape(-1, BLOCK), repeats.astype("f4") / BLOCK, starts

    def inputs(self, data: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return np.column_stack([self.codes[data].reshape(len(data), -1), repeats])

    def responses(self, data: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Filter responses to the chunk that begins at each block."""
        rows = self.inputs(data, repeats)
        out = rows @ self.filters[0] + self.bias
        out[:-1] += rows[1:] @ self.filters[1]
        return out

    def strongest(self, data: np.ndarray, repeats: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each text, and the block where its chunk begins."""
        values = np.full((len(starts) - 1, FILTERS), -np.inf, "f4")
        places = np.zeros(values.shape, np.int64)
        # Long texts go through in parts that overlap by a block.
        step = 2 * AT_ONCE // BLOCK
        for at in range(0, len(data), step):
            out = self.responses(data[at : at + step + 1], repeats[at : at + step + 1])[:step]
            for i in range(np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, at + len(out))):
                begin = max(starts[i] - at, 0)
                part = out[begin : starts[i + 1] - at]
                place = part.argmax(axis=0)
                value = np.take_along_axis(part, place[None], axis=0)[0]
                places[i] = np.where(value > values[i], at + begin + place, places[i])
                values[i] = np.maximum(value, values[i])
        return values, places

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of mark 1 for each whole text."""
        scores, part, size = [], [], 0
        for i, text in enumerate(texts):
            part.append(text)
            size += len(text)
            if size >= AT_ONCE or i == len(texts) - 1:
                scores.append(self._scores(part))
                part, size = [], 0
        return np.concatenate(scores) if scores else np.zeros(0)

    def _scores(self, texts: Sequence[bytes]) -> np.ndarray:
        data, repeats, starts = self.blocks(texts)
        strongest = np.full((len(texts), FILTERS), -np.inf, "f4")
        # A very long text goes through in parts that overlap by a block.
        step = 2 * AT_ONCE // BLOCK
        for at in range(0, len(data), step):
            out = self.responses(data[at : at + step + 1], repeats[at : at + step + 1])[:step]
            first = np.searchsorted(starts, at, side="right") - 1
            inside = starts[first:-1][starts[first:-1] < at + len(out)]
            found = np.maximum.reduceat(out, np.maximum(inside - at, 0), axis=0)
            strongest[first : first + len(found)] = np.maximum(strongest[first : first + len(found)], found)
        return 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ self.weights + self.offset).astype("f8")))


def train(texts: Sequence[bytes], marks: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01) -> QualityNetwork:
    """A network fitted by gradient descent (Adam); the gradient flows through each filter's strongest chunk."""
    net = QualityNetwork.random()
    rng = np.random.default_rng(SEED)
    names = ["codes", "filters", "bias", "weights", "offset"]
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            data, repeats, starts = net.blocks([texts[i] for i in chosen])
            strongest, best = net.strongest(data, repeats, starts)
            pooled = np.maximum(strongest, 0)
            wrong = (1 / (1 + np.exp(-(pooled @ net.weights + net.offset))) - marks[chosen]) / len(chosen)
            back = (wrong[:, None] * net.weights) * (pooled > 0)
            slopes = {n: np.zeros_like(getattr(net, n)) for n in names}
            slopes["weights"], slopes["offset"], slopes["bias"] = pooled.T @ wrong, wrong.sum(keepdims=True), back.sum(axis=0)
            for half in (0, 1):
                at = np.minimum(best + half, len(data) - 1)
                rows = net.inputs(data[at.ravel()], repeats[at.ravel()]).reshape(*at.shape, -1)
                slopes["filters"][half] = np.einsum("df,dfi->if", back, rows)
                to_codes = (back[..., None] * net.filters[half].T[None])[..., :-1].reshape(-1, CODE)
                np.add.at(slopes["codes"], data[at.ravel()].reshape(-1), to_codes)
            step += 1
            for n in names:
                mean[n] = 0.9 * mean[n] + 0.1 * slopes[n]
                square[n] = 0.999 * square[n] + 0.001 * slopes[n] ** 2
                move = mean[n] / (1 - 0.9**step) / (np.sqrt(square[n] / (1 - 0.999**step)) + 1e-7)
                setattr(net, n, (getattr(net, n) - rate * move).astype("f4"))
    return net


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityNetwork | None:
    """A network from the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    Of each mark at most ``sample_docs`` documents are used, chosen by a checksum of
    the id, each with its whole text.  Rows without id or mark are left out; if marks differ for one id, 0 wins.  None if a mark has no document.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = marked.where("quality = 0").orderBy(*order).limit(sample_docs).union(
        marked.where("quality = 1").orderBy(*order).limit(sample_docs))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("body", "quality", F.xxhash64("body").alias("place")).toArrow()
    rows = rows.sort_by([("place", "ascending"), ("quality", "ascending")])
    marks = rows.column("quality").to_numpy().astype("f4")
    if not 0 < marks.sum() < len(marks):
        return None
    return train(rows.column("body").to_pylist(), marks)


def score_documents(docs: DataFrame, network: QualityNetwork | None) -> DataFrame:
    """doc_id, score (probability that the text is good) and predicted (1 from ACCEPT_AT on).

    Chunks cover the whole text.  Null counts as empty, which is scored like any
    text; without a network every score is 0.5.  One row per row of ``docs``; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            scores = network.scores(texts) if network else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {id_type}, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_AT).cast("int"))
