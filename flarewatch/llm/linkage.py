"""Groups of linked rows: connected components, and comparisons inside groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.sources.tables import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``a, b`` (longs): ``node, component``.

    A component is named by its smallest node.  Each round points the larger
    neighbours of every node at its smallest one, then does the same for the
    smaller neighbours, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain.  Links live in tables throughout.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(low.select("a", F.col("low").alias("b")).union(small).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now


def in_parts(rows: DataFrame, group: str, node: str, most: int, size: str | None = None) -> DataFrame:
    """Deal each group into parts that hold every pair of its rows at least once.

    Adds ``part`` (a long that names the part) and ``side``, which is -1 in parts
    that hold one side only.  A group of up to ``most`` rows is one part.  A larger one is split into sides
    of about ``most`` rows, and there is a part for each side and for each pair
    of sides, so no task ever holds more than two sides.  ``size`` names a
    column with the number of rows of the group; without one they are counted.
    """
    if size:
        dealt = rows.withColumn("sides", F.ceil(F.col(size) / most).cast("int"))
    else:
        large = rows.groupBy(group).count().filter(F.col("count") > most).select(
            group, F.ceil(F.col("count") / most).cast("int").alias("sides"))
        dealt = rows.join(large, group, "left").withColumn("sides", F.coalesce("sides", F.lit(1)))
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64(node), F.col("sides")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, sides - 1)")))
    part = F.xxhash64(group, F.least("side", "other"), F.greatest("side", "other"))
    side = F.when(F.col("side") == F.col("other"), -1).otherwise(F.col("side"))
    return dealt.withColumn("part", part).withColumn("side", side).drop("other", "sides")


def map_parts(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each ``part``: an Arrow table in, a tuple of columns out.

    Parts are mostly tiny and there are many, so sorted partitions are streamed
    through one function instead of starting a group each time.
    """
    def run(batches) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(parsed)
        pending: list = []

        def finish(parts) -> Iterator:
            found = [function(part) for part in parts]
            columns = [np.concatenate(column) for column in zip(*found)]
            if columns and len(columns[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            key = batch["part"].to_numpy()
            if not len(key):
                continue
            if pending and pending[0]["part"][0].as_py() != key[0]:
                yield from finish([pa.Table.from_batches(pending)])
                pending = []
            edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            pieces = [batch.slice(a, b - a) for a, b in zip(edges, edges[1:])]
            if len(pieces) > 1:
                yield from finish([pa.Table.from_batches([*pending, pieces[0]]), *(
                    pa.Table.from_batches([piece]) for piece in pieces[1:-1])])
                pending = []
            pending.append(pieces[-1])
        if pending:
            yield from finish([pa.Table.from_batches(pending)])

    parsed = rows.sparkSession.createDataFrame([], schema).schema
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, parsed)


def spanning_links(count: int, linked: Callable, alone: Callable | None = None) -> tuple:
    """Links that join ``count`` rows as all their links do: positions of each row and of one before it.

    ``linked(rows, others)`` tells for each of ``others`` the first of ``rows``
    linked with it, or -1.  Rows that are reached are not compared again, so
    a group of copies takes one pass.  Where most rows have no link,
    ``alone(rows, others)`` saves them a pass each: it tells for many ``rows``
    at once, which lead ``others``, whether they link with none but themselves.
    """
    import numpy as np

    left, ends, starts, asked = np.arange(count), [], [], 0
    while len(left) > 1:
        if alone and left[0] >= asked:
            rows = left[:256]
            asked = rows[-1] + 1
            left = np.concatenate((rows[~alone(rows, left)], left[256:]))
            continue
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            by = linked(front, left)
            hit = by >= 0
            ends.append(left[hit])
            starts.append(front[by[hit]])
            front, left = left[hit], left[~hit]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *ends]), np.concatenate([empty, *starts])
