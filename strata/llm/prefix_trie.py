"""The prefixes that conversations share, as a trie whose subtree sums are taken in flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved

ROOT = bytes(16)
#: Path rows whose arrays one task holds, and turns of a conversation that lie in one shard.
SHARD_ROWS = 500_000
BAND = 1024
#: At most so many nodes with very many children are sent to all tasks.
HOT_PARENTS = 100_000

PATH_SCHEMA = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"


def prefix_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each prefix of each conversation: conv_id, depth, node, parent, words and ends.

    Needs conv_id, turn, role and text; other columns are ignored.  Rows are taken by
    turn (nulls first), then by a digest of role and text; null roles and texts count
    as empty.  ``conversations`` (conv_id) may name some without turns.  ``node`` is a
    digest of the prefix, ``words`` counts those of its last text, and ``ends`` tells
    whether the conversation goes no further.  The prefix of depth 0 is the same for all.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select("conv_id", F.lit(1).alias("step"), "turn", said.alias("said"), words.alias("words"))
    starts = (turns if conversations is None else conversations).select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("step"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("said"),
        F.lit(0).cast("long").alias("words"))
    place = Window.partitionBy("conv_id").orderBy("step", "turn", "said")
    placed = starts.unionByName(rows).select(
        "conv_id", (F.row_number().over(place) - 1).cast("long").alias("depth"), "said", "words",
        F.lead("step").over(place).isNull().alias("ends"))
    return saved(placed.mapInArrow(_chained, PATH_SCHEMA), "prefix_paths")


def _chained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of whole prefixes from those of single turns; a conversation's rows come in order."""
    node = ROOT
    for batch in batches:
        nodes, parents = [], []
        for said in batch.column("said").to_pylist():
            parents.append(None if said is None else node)
            node = ROOT if said is None else blake2b(node + said, digest_size=16).digest()
            nodes.append(node)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
             batch.column("words"), batch.column("ends")], names=["conv_id", "depth", "node", "parent", "words", "ends"])


class NodeSlots:
    """A minimal perfect hash of distinct 16-byte digests: each has its own slot from 0, none is free.

    Digests that meet at one level's place go on to the next level.  The digest in a
    slot is compared at every look-up, so one that isn't in the table has none.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        slots = np.empty(len(digests), np.int64)
        left, used = np.arange(len(digests)), 0
        while len(left):
            places = self._places(digests[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            table = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(table)
            found = table[places]
            slots[left[found >= 0]] = found[found >= 0]
            left, used = left[found < 0], used + int(alone.sum())
        self.slots = slots
        self.digests = np.empty_like(digests)
        self.digests[slots] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(17)) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table lacks."""
        slots = np.full(len(digests), -1)
        left = np.arange(len(digests))
        for level, table in enumerate(self.levels):
            found = table[self._places(digests[left], level, len(table))]
            slots[left[found >= 0]] = found[found >= 0]
            left = left[found < 0]
        known = slots >= 0
        known[known] = (self.digests[slots[known]] == digests[known]).all(axis=1)
        return np.where(known, slots, -1)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """Two unsigned 64-bit numbers for each digest; null counts as one that no prefix has."""
    return np.frombuffer(b"".join(d or b"\xff" * 16 for d in column.to_pylist()), np.uint64).reshape(-1, 2)


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` (a column each) over the subtree of every distinct node, its own included.

    Rows may repeat a node.  Returns the first row of each node, and its sums.
    """
    first = np.unique(nodes, axis=0, return_index=True)[1]
    table = NodeSlots(nodes[first])
    slots = table.find(nodes)
    above, depth = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    above[slots], depth[slots] = table.find(parents), depths
    sums = np.zeros((len(first), values.shape[1]), np.int64)
    np.add.at(sums, slots, values)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[above[level] >= 0]
        np.add.at(sums, above[level], sums[level])
    return first, sums[table.slots]


def _shard_sums(shard: pa.Table) -> pa.Table:
    values = np.column_stack([shard.column(c).to_numpy() for c in ("leaves", "saved")])
    first, sums = subtree_sums(_digests(shard.column("node")), _digests(shard.column("parent")), shard.column("depth").to_numpy(), values)
    return pa.table({"node": shard.column("node").take(pa.array(first)), "leaves": sums[:, 0], "saved": sums[:, 1]})


def _carried(own: DataFrame) -> DataFrame:
    """What a conversation's later bands add to the last node of each band before them."""
    bands = own.where(F.col("depth") >= BAND).groupBy("conv_id", F.expr(f"depth div {BAND}").alias("band")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    to_end = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    before = F.coalesce(F.lead("band").over(to_end), F.lit(0))
    summed = bands.select("conv_id", "band", before.alias("before"), *[F.sum(c).over(to_end).alias(c) for c in ("leaves", "saved")])
    ends = F.transform(F.sequence(F.col("before") + 1, "band"), lambda band: band * BAND - 1)
    return summed.select("conv_id", F.explode(ends).alias("depth"), "leaves", "saved")


def prefix_nodes(paths: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct prefix of :func:`prefix_paths`.

    Returns node, conv_id (its smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes in its subtree) and saved_tokens
    (over its subtree, words that all members but one need not repeat).

    What a node adds to those above it is entered once, on the path of its smallest
    member.  Conversations are dealt to shards, long ones band by band, so each shard
    holds every node that its entries count for; the shards' sums are then added up.
    A prefix that very many conversations share is one row per shard.
    """
    nodes = saved(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"), F.bool_and("ends").alias("is_leaf")), "prefix_nodes")
    own = nodes.select("conv_id", "depth", F.col("is_leaf").cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    entries = paths.join(own.unionByName(_carried(own)), ["conv_id", "depth"], "left")
    shards = paths.count() // shard_rows + 1
    dealt = entries.select(
        F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), F.expr(f"depth div {BAND}").alias("band"),
        "node", "parent", "depth", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("leaves", "saved")])
    summed = dealt.groupBy("shard", "band").applyInArrow(_shard_sums, "node binary, leaves long, saved long")
    children = nodes.where("parent is not null").select(F.col("parent").alias("node"), F.lit(1).alias("children"))
    totals = summed.unionByName(children, allowMissingColumns=True).groupBy("node").agg(
        F.coalesce(F.sum("children"), F.lit(0)).cast("long").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return _with_parents(saved(nodes.drop("words", "is_leaf").join(totals, "node"), "prefix_totals"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id.  Parents of very many nodes go to all tasks, of which there are few."""
    many = nodes.count() // HOT_PARENTS + 100
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(parents.where(F.col("n_children") >= many).drop("n_children"))
    others = nodes.join(hot.select("parent"), "parent", "left_anti").join(parents.where(F.col("n_children") < many).drop("n_children"), "parent", "left")
    return nodes.join(hot, "parent").unionByName(others).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
