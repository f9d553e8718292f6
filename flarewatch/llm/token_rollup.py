"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A rollup is a folder.  Each committed batch adds two tables to it: the signed
rows of the documents that it changed (an insert counts +1 document and its
tokens, a delete takes both away again, a revision does both), and their sums
by group.  Totals are the sum of the batches' sums.  A batch counts only once
its numbered commit exists, and a batch id that has one is never applied again,
so a job that dies or is repeated changes nothing.  Of two batches committed at the
same time, the later one is worked out again from what the other one wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flarewatch.llm.tokens import WORD_BPE, shared_tokenizer, tokenizer_file
from flarewatch.sources.commits import change, newest
from flarewatch.sources.tables import checkpointed

GROUP = ["source", "lang", "tokenizer"]
_SIGNED = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
_SUMS = "source string, lang string, tokenizer string, docs long, tokens long"
_COMMIT = "number long, batch string, attempt string, folded long"


def document_tokens(docs: DataFrame, tokenizer_path: str | None = None, version: str = WORD_BPE) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` for every row; null and empty texts have no tokens."""
    kept = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       F.col("text").cast("string"))

    def count(batches):
        import pyarrow as pa

        tokenizer = shared_tokenizer(tokenizer_file(tokenizer_path))
        for batch in batches:
            counts = [len(ids) // 4 for ids in tokenizer.encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())],
                                             names=["doc_id", "source", "lang", "tokens"])

    counted = kept.mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


class TokenRollup:
    """The rollup in ``folder``, which all machines must reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self, last: dict | None) -> DataFrame:
        """All commits up to ``last``."""
        if last is None:
            return self.spark.createDataFrame([], _COMMIT)
        commits = self.spark.read.schema(_COMMIT).option("pathGlobFilter", "*.json").json(f"{self.folder}/commits")
        return commits.filter(F.col("number") <= last["number"])

    def committed(self, batch_id: str) -> bool:
        return self._holds(newest(self.spark, f"{self.folder}/commits")[1], batch_id)

    def _holds(self, last: dict | None, batch_id: str) -> bool:
        return not self._commits(last).filter(F.col("batch") == batch_id).isEmpty()

    def _read(self, table: str, schema: str, last: dict | None) -> DataFrame:
        """Rows as of the commit ``last``: those of the latest fold and of the batches after it."""
        if last is None:
            return self.spark.createDataFrame([], schema)
        counted = self._commits(last).filter(F.col("number") >= last["folded"]).select("attempt")
        rows = self.spark.read.schema(f"{schema}, attempt string").parquet(f"{self.folder}/{table}")
        return rows.join(counted, "attempt", "left_semi").drop("attempt")

    def _known(self, last: dict) -> DataFrame:
        """Present documents with their counts."""
        return self._read("documents", _SIGNED, last).groupBy("doc_id", *GROUP).agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs != 0 or tokens != 0")

    def _store(self, changes: DataFrame) -> str:
        attempt = uuid.uuid4().hex
        documents = f"{self.folder}/documents/attempt={attempt}"
        changes.write.parquet(documents)
        self.spark.read.schema(_SIGNED).parquet(documents).groupBy(*GROUP).agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(f"{self.folder}/sums/attempt={attempt}")
        return attempt

    def commit(self, batch_id: str, upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> bool:
        """Apply one batch; false, and no change, when ``batch_id`` was committed before.

        ``upserts`` holds rows of ``document_tokens``: new documents, or new
        counts, sources or languages of known ones.  ``deletes`` holds the
        ``doc_id`` of documents to take out; unknown ids change nothing.  Only
        counts of the same tokenizer are revised.  Rows that repeat an id
        within a batch all count; rows without an id are only ever added.
        """
        last = newest(self.spark, f"{self.folder}/commits")[1]
        if self._holds(last, batch_id):
            return False
        if last and upserts is not None:  # they are read twice below
            upserts = checkpointed(upserts)

        def next_commit(last: dict | None) -> dict | None:
            if self._holds(last, batch_id):
                return None
            attempt = self._store(self._changes(self._known(last) if last else None, upserts, deletes))
            return {"number": last["number"] + 1 if last else 1, "batch": batch_id, "attempt": attempt,
                    "folded": last["folded"] if last else 1}

        return change(self.spark, f"{self.folder}/commits", next_commit) is not None

    def _changes(self, known: DataFrame | None, upserts: DataFrame | None, deletes: DataFrame | None) -> DataFrame:
        """Signed rows that a batch adds to the ``known`` ones, if there are any."""
        gone = []
        if known is not None and upserts is not None:
            gone.append(known.join(upserts.select("doc_id", "tokenizer").distinct(), ["doc_id", "tokenizer"], "left_semi"))
        if known is not None and deletes is not None:
            gone.append(known.join(deletes.select("doc_id").distinct(), "doc_id", "left_semi"))
        changes = self.spark.createDataFrame([], _SIGNED)
        for rows in gone:
            changes = changes.union(rows.select("doc_id", *GROUP, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens")))
        if len(gone) == 2:  # a document both revised and deleted is taken out once; the new row stays
            changes = changes.distinct()
        if upserts is not None:
            changes = changes.union(upserts.select("doc_id", *GROUP, F.lit(1).cast("long").alias("docs"), "tokens"))
        return changes

    def fold(self) -> None:
        """Sum up all batches into one, so that the next ones read each document once.  Totals and known batch ids stay."""
        def next_commit(last: dict | None) -> dict | None:
            if last is None or last["folded"] == last["number"]:
                return None
            number = last["number"] + 1
            return {"number": number, "batch": None, "attempt": self._store(self._known(last)), "folded": number}

        change(self.spark, f"{self.folder}/commits", next_commit)

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens`` over all committed batches; groups without documents are gone."""
        sums = self._read("sums", _SUMS, newest(self.spark, f"{self.folder}/commits")[1])
        return sums.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs != 0")
