"""Prefix trie of conversations: which beginnings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of first turns.  Its digest is 128 bits, built up
turn by turn, so texts are read once and never shuffled.  The nodes are dealt to
shards; in each a minimal perfect hash gives every digest a slot in flat numpy
arrays, and totals flow from the deepest nodes to their parents' slots.

A shard must hold whole subtrees, yet one beginning may open a third of all
conversations.  Nodes are therefore layered by the number of their
conversations, each layer reaching ``most`` times as far as the one below.  What
hangs together in one layer has fewer than ``most`` branches, and hands its
totals to the layer above.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.llm.linkage import map_parts
from flarewatch.sources.tables import new_run_dir

_DIGEST = ["high", "low"]
_SHARD_NODES = 50_000


class SlotTable:
    """Minimal perfect hash: each of ``n`` distinct 128-bit digests has its own slot from 0 to ``n - 1``.

    Digests that meet no other one in a round's table get the next slots, the
    others go on to the next round.  Each slot keeps its digest, so a digest that is not in the table is told apart.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self._rounds: list[np.ndarray] = []
        self.slots = np.empty(len(high), np.int64)
        self._high, self._low = np.empty_like(high), np.empty_like(low)
        left, used = np.arange(len(high)), 0
        while len(left):
            at = self._place(high[left], low[left], len(self._rounds), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self._rounds.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            self.slots[left] = self._rounds[-1][at]
            used += int(alone.sum())
            left = left[~alone[at]]
        self._high[self.slots], self._low[self.slots] = high, low

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, number: int, size: int) -> np.ndarray:
        mixed = high.view(np.uint64) ^ (low.view(np.uint64) + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slots of digests; -1 for those that are not in the table."""
        found, left = np.full(len(high), -1), np.arange(len(high))
        for number, table in enumerate(self._rounds):
            slot = table[self._place(high[left], low[left], number, len(table))]
            same = (slot >= 0) & (self._high[slot] == high[left]) & (self._low[slot] == low[left])
            found[left[same]] = slot[same]
            left = left[slot < 0]
        return found


def _accumulate(shard: pa.Table) -> tuple:
    """Totals of all nodes of a shard; children outside it are already in ``children``, ``leaves`` and ``saved``."""
    column = {name: shard[name].to_numpy() for name in shard.column_names if name != "part"}
    table = SlotTable(column["high"], column["low"])
    slots = table.slots

    def scattered(values):
        flat = np.empty(len(slots), np.int64)
        flat[slots] = values
        return flat

    parents = scattered(table.find(column["parent_high"], column["parent_low"]))
    children, leaves, depth = scattered(column["children"]), scattered(column["leaves"]), scattered(column["depth"])
    saved = scattered(column["saved"] + (column["n_convs"] - 1) * column["n_bytes"])
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[level] += children[level] == 0
        inside = level[parents[level] >= 0]
        np.add.at(children, parents[inside], 1)
        np.add.at(leaves, parents[inside], leaves[inside])
        np.add.at(saved, parents[inside], saved[inside])
    kept = ("conv_id", "depth", "n_convs", "parent_conv_id", "parent_layer", "parent_high", "parent_low")
    return (*(column[name] for name in kept), children[slots], leaves[slots], saved[slots])


_TOTALS = ("conv_id long, depth long, n_convs long, parent_conv_id long, parent_layer long, parent_high long, parent_low long, "
           "n_children long, n_leaves long, saved long")


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 4096) -> PrefixTrie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    A conversation's turns are ordered by ``turn``, null first; repeated rows are turns of their own.
    A null role or text is an empty one, and rows without ``conv_id`` belong to no
    conversation.  ``conversations`` names all of them (``conv_id``), those without
    turns included; by default they are those of ``turns``.

    ``nodes`` names a node by its smallest conversation ``conv_id`` and its
    ``depth``, and its parent by ``parent_conv_id`` (null for the root, which has
    depth 0).  ``n_convs`` conversations begin like this, ``n_children`` nodes
    follow, ``n_leaves`` of its subtree have none, and ``saved_bytes`` is what its
    subtree saves when each node's last text is kept once.  ``ends`` has
    ``conv_id``, ``node_conv_id`` and ``node_depth``.  Without conversations both are empty.

    A task holds about 100 bytes for each turn of up to ``most`` different conversations.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    path = Window.partitionBy("conv_id").orderBy("turn", "content")
    placed = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), F.octet_length(text).cast("long").alias("n_bytes")
    ).withColumn("depth", F.row_number().over(path).cast("long"))
    upto = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for seed, name in enumerate(_DIGEST):
        turn = F.xxhash64(F.lit(seed), "depth", "content")
        placed = placed.withColumn(name, F.bit_xor(turn).over(upto)).withColumn(f"parent_{name}", F.col(name).bitwiseXOR(turn))
    placed.drop("turn", "content").write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    # Stored, so that a join with a beginning shared by very many conversations can be split.
    paths.groupBy(*_DIGEST).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").withColumn("layer", F.floor(F.log("n_convs") / log(most)))

    # Every node is taken from the path of its smallest conversation, where its parent and the top of its layer are at hand.
    along = Window.partitionBy("conv_id").orderBy("depth")
    above = F.lag(F.struct("owner", "layer")).over(along)
    top = F.first(F.struct(*_DIGEST)).over(Window.partitionBy("conv_id", "layer").orderBy("depth"))
    shards = F.lit(counts.count() // _SHARD_NODES + 1)
    paths.join(counts, _DIGEST).select("*", above.alias("above"), F.pmod(F.xxhash64(top), shards).alias("part")).filter(
        "conv_id = owner").select("*", F.col("above.owner").alias("parent_conv_id"), F.col("above.layer").alias("parent_layer")).drop(
        "above", "owner").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    done: list[str] = []
    parent = ["parent_high", "parent_low"]
    nothing = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    for layer in sorted(row.layer for row in nodes.select("layer").distinct().collect()):  # the logarithm of the largest count
        rows = nodes.filter(F.col("layer") == layer).drop("layer")
        if done:
            below = spark.read.parquet(*done).filter(F.col("parent_layer") == layer).groupBy(*parent).agg(
                F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved"))
            rows = rows.join(below.withColumnsRenamed(dict(zip(parent, _DIGEST))), _DIGEST, "left").fillna(0, ["children", "leaves", "saved"])
        else:
            rows = rows.select("*", *nothing)
        rows = rows.fillna(-1, ["parent_conv_id", "parent_layer"])
        done.append(f"{folder}/layer={layer}")
        map_parts(rows, _accumulate, _TOTALS).write.parquet(done[-1])

    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    inner = spark.read.parquet(*done) if done else spark.createDataFrame([], _TOTALS)
    first = inner.filter("depth = 1").agg(F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                                          F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    tops = root.crossJoin(F.broadcast(first)).select("*", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"))  # one row each
    named = inner.withColumnRenamed("saved", "saved_bytes").join(F.broadcast(root.select(F.col("conv_id").alias("root"))), how="cross").withColumn(  # one row
        "parent_conv_id", F.when(F.col("depth") == 1, F.col("root")).otherwise(F.col("parent_conv_id")))

    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*_DIGEST), "depth").alias("end"), F.max("depth").alias("node_depth"))
    ended = last.select("conv_id", "node_depth", "end.*").join(counts, _DIGEST).select("conv_id", F.col("owner").alias("node_conv_id"), "node_depth")
    turnless = ids.join(last, "conv_id", "left_anti").crossJoin(F.broadcast(root.select(F.col("conv_id").alias("node_conv_id"))))  # one row
    return PrefixTrie(tops.select(*columns).union(named.select(*columns)),
                      ended.union(turnless.select("conv_id", "node_conv_id", F.lit(0).cast("long"))))
