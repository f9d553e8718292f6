"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection.  Vectors close to a split go to both sides, so that close pairs are
rarely parted.  The trees are fitted on a bounded sample; every vector is then
sent through all of them.  Inside each leaf the cosines are computed, pairs that
reach the threshold join vectors into groups, and inside each group all cosines
are computed, which also finds pairs that no leaf held together.

Equal vectors are one node from the start, and pairs are never written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.llm.linkage import components, in_parts, map_parts, spanning_links
from flarewatch.sources.tables import new_run_dir


def fit_tree(sample, depth: int, spill: float, seed: int) -> list[tuple]:
    """A binary tree as levels of ``(directions, low, high)``, one row or value for each node of the level.

    A vector whose projection is above ``low`` belongs to the right child, one
    below ``high`` to the left child; between them it belongs to both.
    """
    import numpy as np

    draw = np.random.default_rng(seed)
    levels, members = [], [np.arange(len(sample))]
    for _ in range(depth):
        directions = draw.standard_normal((len(members), sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        low, high, below = np.zeros(len(members)), np.zeros(len(members)), []
        for node, rows in enumerate(members):
            along = sample[rows] @ directions[node]
            if len(rows):
                low[node], high[node] = np.quantile(along, [0.5 - spill / 2, 0.5 + spill / 2])
            below += [rows[along <= high[node]], rows[along >= low[node]]]
        levels.append((directions, low, high))
        members = below
    return levels


def leaves(levels: list[tuple], vectors) -> tuple:
    """Positions of ``vectors`` and the leaves they reach; a vector may reach several."""
    import numpy as np

    rows, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for directions, low, high in levels:
        along = np.einsum("ij,ij->i", vectors[rows], directions[node])
        left, right = along <= high[node], along >= low[node]
        rows, node = np.concatenate((rows[left], rows[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))
    return rows, node


def _unit(column):
    import numpy as np

    flat = column.combine_chunks() if hasattr(column, "combine_chunks") else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    scale = np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small parts stay finite
    vectors = vectors / scale
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.93, trees: int = 12, spill: float = 0.15,
                           leaf_rows: int = 4000, sample_rows: int = 20_000, part_rows: int = 4000) -> DataFrame:
    """One row for each row of ``rows`` (``vec_id``, ``embedding``, ``label``): ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their labels are equal and not null and their
    cosine is at least ``threshold``.  Vectors that are null, empty or zero or
    hold a null or non-finite part, and rows without an id, link with nothing;
    so do vectors of different lengths.  ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest ``vec_id`` that links
    reach.  Rows that repeat an id count as rows of their own.

    The trees are fitted on the ``sample_rows`` rows with the smallest hashes.
    Leaves and groups of any size are compared whole, in parts.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "near-duplicate-vectors")
    vector = F.col("embedding").cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    nodes = rows.filter(usable).groupBy("label", vector.alias("embedding")).agg(
        F.min("vec_id").cast("long").alias("first"), F.count("*").alias("copies"))
    nodes.select(F.xxhash64("label", "embedding").alias("node"), F.xxhash64("label", F.size("embedding")).alias("kind"),
                 F.size("embedding").alias("parts"), "*").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    total = nodes.count()
    sample = nodes.orderBy("node").select("embedding", "parts").limit(sample_rows).collect()
    forest = {}
    for parts in {row.parts for row in sample}:
        import numpy as np

        chosen = np.array([row.embedding for row in sample if row.parts == parts])
        chosen /= np.abs(chosen).max(axis=1, keepdims=True)
        chosen /= np.linalg.norm(chosen, axis=1, keepdims=True)
        expected = total * len(chosen) / len(sample)
        depth = 1
        while expected > leaf_rows << depth and len(chosen) >= 64 << depth:
            depth += 1
        forest[parts] = [fit_tree(chosen, depth, spill, seed) for seed in range(trees)]
    sent = spark.sparkContext.broadcast(forest)

    def place(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lengths = batch["parts"].to_numpy()
            for parts in np.unique(lengths).tolist():
                mine = batch.take(pa.array(np.flatnonzero(lengths == parts)))
                vectors = _unit(mine["embedding"])
                for number, tree in enumerate(sent.value.get(parts, [[]])):
                    at, leaf = leaves(tree, vectors)
                    found = mine.select(["node", "kind", "embedding"]).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [*found.columns, pa.array(np.full(len(at), number)), pa.array(leaf)],
                        names=["node", "kind", "embedding", "tree", "leaf"])

    placed = nodes.select("node", "kind", "embedding", "parts").mapInArrow(
        place, "node long, kind long, embedding array<double>, tree long, leaf long")
    placed = placed.select(F.xxhash64("kind", "tree", "leaf").alias("group"), "node", "embedding")

    def join(part):
        node, vectors = part["node"].to_numpy(), _unit(part["embedding"])

        def linked(rows, others):
            import numpy as np

            by = np.full(len(others), -1)
            for at in range(0, len(rows), 256):
                close = vectors[rows[at:at + 256]] @ vectors[others].T >= threshold
                by = np.where((by < 0) & close.any(axis=0), at + close.argmax(axis=0), by)
            return by

        def alone(rows, others):
            # Products of many rows may round otherwise than those of one; ``linked`` decides close calls.
            return (vectors[rows] @ vectors[others].T >= threshold - 1e-9).sum(axis=1) <= 1

        ends, starts = spanning_links(len(node), linked, alone)
        return node[ends], node[starts]

    def count(part):
        import numpy as np

        node, copies, side = (part[c].to_numpy() for c in ("node", "copies", "side"))
        vectors, links = _unit(part["embedding"]), np.zeros(len(node), np.int64)
        for at in range(0, len(node), 512):
            close = vectors[at:at + 512] @ vectors.T >= threshold
            rows = np.arange(len(close))
            close[rows, at + rows] = False
            if side[0] >= 0:  # pairs of one side are counted elsewhere
                close &= side[at:at + 512, None] != side
            links[at:at + 512] = close @ copies
        return node, links

    groups = components(map_parts(in_parts(placed, "group", "node", part_rows).select("part", "node", "embedding"),
                                  join, "a long, b long"))
    members = nodes.select("node", "copies", "embedding").join(groups, "node")
    links = map_parts(in_parts(members, "component", "node", part_rows).select("part", "node", "copies", "side", "embedding"),
                      count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "first", "copies").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))

    keyed = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.xxhash64("label", vector)).alias("node"))
    found = keyed.join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
