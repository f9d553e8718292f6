"""Near-duplicate texts: an exact Jaccard join on word shingles with Bayesian pruning.

1. Every text becomes its set of word shingles.  Texts with equal sets are one
   node from here on, however many there are.
2. MinHash values in bands propose pairs that share a whole band.
3. The values of a proposed pair are compared a few at a time.  As soon as the
   posterior probability that its similarity reaches the threshold (uniform
   prior, binomial matches) falls below the tolerance, the pair is dropped.
4. Pairs that remain join nodes into groups, and inside each group all
   similarities are computed exactly from the shingles.

Pairs are never written out: a group yields the number of links of each node,
and enough links to span it.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flarewatch.llm.decontamination import words_of
from flarewatch.llm.linkage import components, in_parts, map_parts, spanning_links
from flarewatch.sources.tables import new_run_dir

BANDS, BAND_VALUES = 36, 6
ROUND = 27  # MinHash values compared at a time


def fewest_matches(threshold: float, tolerance: float, compared: int) -> int:
    """Fewest matches among ``compared`` values with which a pair may still reach ``threshold``."""
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if chance >= tolerance:
            return matches
    return compared


class Shingles(dict):
    """Sorted distinct 64-bit hashes of the word shingles of a text; words are hashed once per worker."""

    def __init__(self, words: int, cache_words: int = 500_000):
        super().__init__()
        self.words, self.cache_words = words, cache_words

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None):
        """Texts of fewer words are one shingle; texts without words have none."""
        import numpy as np

        if len(self) > self.cache_words:
            self.clear()
        words = words_of(text)
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(codes))
        count = len(codes) - size + 1 if size else 0
        mixed = np.full(count, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def _signatures(docs: DataFrame, id_type: T.DataType, words: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``node`` (hash of the shingle set; null without words or id), ``values``, ``bands``."""
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("text_hash", T.LongType()),
                           T.StructField("node", T.LongType()),
                           T.StructField("values", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches):
        import numpy as np
        import pyarrow as pa
        import xxhash

        shingles = Shingles(words)
        draw = np.random.default_rng(7)
        factors = draw.integers(0, 2**31, BANDS * BAND_VALUES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        shifts = draw.integers(0, 2**32, BANDS * BAND_VALUES, np.uint32)[:, None]
        place = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            nodes, values, bands = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles.of(text.as_py() if doc_id.is_valid else None)
                if not len(found):
                    nodes.append(None), values.append(None), bands.append([])
                    continue
                nodes.append(xxhash.xxh64_intdigest(found.tobytes()) - 2**63)
                low = (found >> np.uint64(32)).astype(np.uint32)
                least = np.full(len(factors), 2**32 - 1, np.uint32)
                for at in range(0, len(low), 4096):
                    np.minimum(least, (low[at:at + 4096] * factors ^ shifts).min(axis=1), out=least)
                values.append((least ^ (least >> np.uint32(16))).astype(np.uint8).tobytes())
                band = place
                for column in least.reshape(BANDS, BAND_VALUES).T.astype(np.uint64):
                    band = (band ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    band ^= band >> np.uint64(32)
                bands.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(nodes, pa.int64()), pa.array(values, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=schema.names)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sign, schema)


def _likely_links(threshold: float, tolerance: float):
    """Join the nodes of one band as all pairs do that survive the incremental comparison."""
    limits = {n: fewest_matches(threshold, tolerance, n) for n in range(ROUND, BANDS * BAND_VALUES + 1, ROUND)}

    def join(part):
        import numpy as np

        node = part["node"].to_numpy()
        values = np.frombuffer(b"".join(part["values"].to_pylist()), np.uint8).reshape(len(node), -1)

        def linked(rows, others):
            by = np.full(len(others), -1)
            for i, row in enumerate(rows):
                left = np.flatnonzero(by < 0)
                if not len(left):
                    break
                matches = np.zeros(len(left), np.int64)
                for n, fewest in limits.items():
                    matches += (values[others[left], n - ROUND:n] == values[row, n - ROUND:n]).sum(axis=1)
                    alive = matches >= fewest
                    left, matches = left[alive], matches[alive]
                by[left] = i
            return by

        ends, starts = spanning_links(len(node), linked)
        return node[ends], node[starts]

    return join


def _exact_links(threshold: float, words: int):
    """Links of each node of one part, weighted by copies, and links that span them."""
    def count(part):
        import numpy as np

        node, copies, side = (part[c].to_numpy() for c in ("node", "copies", "side"))
        shingles = Shingles(words)
        sets = [shingles.of(text) for text in part["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        every, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, len(every), 2048):
            a, b = np.searchsorted(column, [at, at + 2048])
            held = np.zeros((len(sets), min(2048, len(every) - at)), np.float32)
            held[row[a:b], column[a:b] - at] = 1
            held = held[:, held.sum(axis=0) > 1]
            common += held @ held.T
        # common / (a + b - common) >= threshold
        close = common.astype(np.float64) * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6
        np.fill_diagonal(close, False)
        if side[0] >= 0:  # pairs of one side are counted elsewhere
            close &= side[:, None] != side
        links = close @ copies

        def linked(rows, others):
            hits = close[np.ix_(rows, others)]
            return np.where(hits.any(axis=0), hits.argmax(axis=0), -1)

        ends, starts = spanning_links(len(node), linked)
        other = node.copy()
        other[ends] = node[starts]
        return node, links, other

    return count


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-5,
                    part_rows: int = 1500) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, class_id, n_links, kept``.

    Two texts are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``.  ``n_links`` counts the
    other rows linked directly, exact copies included; ``class_id`` is the
    smallest ``doc_id`` that links reach, and ``kept`` marks the row that has it.
    A text of fewer words is one shingle.  Null texts, texts without words and
    rows without an id link with nothing.  Rows that repeat the id and text of a
    kept row are kept too.
    """
    return linked_texts(docs, threshold, words, tolerance, part_rows).drop("text_hash", "component")


def linked_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-5,
                 part_rows: int = 1500) -> DataFrame:
    """``near_duplicates`` with the ``text_hash`` of each row and the ``component`` that names its group.

    Groups of different texts may share a ``class_id`` where an id repeats, but
    never a ``component``, which is null for rows that link with nothing by rule.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    id_type = docs.schema["doc_id"].dataType
    _signatures(docs, id_type, words).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    nodes = signed.filter("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    # Copies are dropped before their bands are spread out: a node's bands differ, as each is mixed with its place.
    keys = signed.filter("node IS NOT NULL").select("node", "bands").dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    # Nodes that are alike share many bands, mostly with the same nodes; one band of each such set is enough.
    shared = keys.groupBy("band").agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("set"))
    shared = shared.filter("size > 1").groupBy("size", "set").agg(F.min("band").alias("band"))
    values = signed.filter("node IS NOT NULL").select("node", "values").dropDuplicates(["node"])
    proposed = in_parts(keys.join(shared, "band"), "band", "node", 50_000, "size").select("part", "node").join(values, "node")
    likely = map_parts(proposed, _likely_links(threshold, tolerance), "a long, b long")
    groups = components(likely)

    # One text for each node that may have links.
    members = groups.join(nodes, "node").withColumnRenamed("component", "group")
    chosen = signed.join(groups, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(
        chosen.select("node", "row.*"), ["doc_id", "text_hash"]).dropDuplicates(["node"])
    parts = in_parts(members.join(texts.select("node", "text"), "node"), "group", "node", part_rows)
    counted = map_parts(parts.select("part", "node", "copies", "side", "text"), _exact_links(threshold, words),
                        "node long, links long, other long")
    counted.write.parquet(f"{folder}/links")
    counted = spark.read.parquet(f"{folder}/links")
    classes = components(counted.select(F.col("node").alias("a"), F.col("other").alias("b")))

    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "node", "left").join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("class_id"))
    named = named.join(smallest, "component").select("node", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", "text_hash", "node").join(named, "node", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return found.select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce(class_id.eqNullSafe(F.col("doc_id")), F.lit(True)).alias("kept"), "text_hash", "component")
