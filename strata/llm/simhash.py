"""Near-duplicates by SimHash fingerprints and an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, with_facts, with_row_ids, without_rows
from strata.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Longest list of fingerprints that one index entry keeps before it is divided by a further byte.
LONG_ENTRY = 20_000

#: Two fingerprints that differ in three bits differ in three of their eight bytes at most.  Any
#: three byte positions lie together in one of these fourteen sets of four, whose complement is
#: again one of them, so such a pair agrees in all four bytes of at least one set.
POSITION_SETS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats included, as an unsigned 64-bit number.

    Words are what ASCII white space separates, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of each row of ``docs``; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect what fingerprints within ``max_bits`` of each other connect, and no more.

    Bytes that agree at the same position are counted first.  A pair within ``max_bits``
    has 8 - max_bits of them at least, and only such pairs are verified.  A fingerprint that is linked
    once is not compared again, so a dense group costs about its own length.
    """
    rest, links = np.unique(prints), []
    waiting: list[np.uint64] = []
    while rest.size:
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
        one = waiting.pop()
        apart = rest ^ one
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= 8 - max_bits)
        near = near[np.bitwise_count(apart[near]) <= max_bits]
        if len(near):
            links += [(int(one), int(x)) for x in rest[near]]
            waiting.extend(rest[near])
            rest = np.delete(rest, near)
    return links


def _masks() -> list[int]:
    """The bits of each position set, as signed longs."""
    masks = [sum(0xFF << (8 * p) for p in chosen) for chosen in POSITION_SETS]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` within ``max_bits`` (3 at most) bits.

    Each fingerprint is entered in the index under the four bytes of each position
    set.  Long entries are divided by each further byte and its position, of which
    linked pairs share one at least: five of eight bytes agree.  What is left of an
    entry differs in three bytes, so it has 2**24 fingerprints at most.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte index finds pairs that differ in 0 to 3 bits")
    entry = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks()])).alias("set", "bytes")
    index = prints.select("fingerprint", entry)
    long_entries = saved(index.groupBy("set", "bytes").count().where(F.col("count") > LONG_ENTRY), "long_entries")
    keys = ["set", "bytes"]
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    free = [F.array(*[F.struct(F.lit(p).alias("at"), byte[p].alias("value")) for p in range(8) if p not in chosen])
            for chosen in POSITION_SETS]
    divided = (
        index.join(long_entries, keys)
        .select("fingerprint", *keys, F.explode(F.element_at(F.array(*free), F.col("set") + 1)).alias("more"))
        .groupBy(*keys, "more")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    short = index.join(long_entries, keys, "left_anti").groupBy(*keys).agg(F.collect_list("fingerprint").alias("prints"))
    groups = short.select("prints").union(divided.select("prints")).where(F.size("prints") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for g in batch.column(0) for x in spanning_links(g.values.to_numpy().view(np.uint64), max_bits)]
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id, the
    smallest doc_id that links of ``max_bits`` differing bits or fewer reach.  Needs
    doc_id and text; other columns are ignored.  Null and empty texts have
    fingerprint zero and are linked like any other.  A repeated doc_id gives as many
    rows; a null one takes part, and names a group only if the group has no other.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    return _grouped(prints, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` with component_id.  Copies share a fingerprint, so only distinct ones are compared."""
    distinct = saved(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("__rows")), "distinct_fingerprints")
    joined = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = joined.join(distinct, "fingerprint")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(smallest, "component").select("fingerprint", "component_id")
    names = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "__rows", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return with_facts(prints, saved(names, "fingerprint_groups"), "fingerprint", prints.count())


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, all columns kept.

    Groups are those of :func:`near_duplicates`, and the smallest doc_id stays.
    Where ids repeat or are null, the first row of the table stays instead.
    """
    rows = with_row_ids(docs)
    prints = saved(fingerprints(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words), "fingerprints")
    return without_rows(rows, _grouped(prints, max_bits).where("doc_id != component_id").select("doc_id"))
