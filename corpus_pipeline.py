"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``.  ``run`` writes what a
stage returns as Parquet in the shared work folder and reads it again for the
next one, so a failed run loses one stage at most and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flarewatch.llm.decontamination import find_benchmark_text
from flarewatch.llm.ngram_join import linked_texts
from flarewatch.llm.quality import score_documents
from flarewatch.llm.queries import packed_pieces
from flarewatch.llm.suffix_dedup import remove_repeated_passages
from flarewatch.sources.tables import new_run_dir, read_table


def keep_accepted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    return score_documents(docs, read_table(spark, data_dir, "labels")).filter("accepted").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, and of its texts the smallest hash."""
    key = ["doc_id", "text_hash"]
    texts = linked_texts(docs).filter("component IS NOT NULL").groupBy("component", *key).agg(F.count("*").alias("copies"))
    smallest = texts.groupBy("component").agg(F.min(F.struct(*key)).alias("smallest"))
    first = F.struct(*key) == F.col("smallest")
    folder = new_run_dir(spark, "dropped-duplicates")
    texts.join(smallest, "component").filter(~first | (F.col("copies") > 1)).select(*key, first.alias("first")).write.parquet(folder)
    found = spark.read.parquet(folder)
    # Texts are moved once: rows of a text to keep share a number, so one of them stays; every other row has its own.
    marked = docs.withColumn("text_hash", F.xxhash64("text")).join(found, key, "left").filter("first IS NULL OR first")
    numbered = marked.withColumn("copy", F.when(F.col("first"), F.lit(-1)).otherwise(F.monotonically_increasing_id()))
    return numbered.groupBy(*key, "copy").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; ``n_chars`` follows."""
    cut = remove_repeated_passages(docs, as_text=True).withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept_text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter(F.size("benchmark_text.hit_words") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_accepted),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns where its pieces lie in training sequences."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
