"""The corpus operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flarewatch.llm.decontamination import find_benchmark_text
from flarewatch.llm.embedding_dedup import near_duplicate_vectors
from flarewatch.llm.html_text import extract_text
from flarewatch.llm.language import detect_languages, fit_languages
from flarewatch.llm.license_scan import scan_licenses
from flarewatch.llm.ngram_join import near_duplicates
from flarewatch.llm.packing import pack_documents
from flarewatch.llm.quality import score_documents
from flarewatch.llm.suffix_dedup import remove_repeated_passages
from flarewatch.llm.token_rollup import TokenRollup, document_tokens
from flarewatch.sources.tables import new_run_dir, read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances that each document is good and that it is toxic, and whether it is accepted."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), columns=["doc_id"])


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a rollup that takes the table as one batch."""
    rollup = TokenRollup(spark, new_run_dir(spark, "token-rollup"))
    rollup.commit("documents", document_tokens(read_table(spark, data_dir, "documents")))
    return rollup.totals()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and which items these are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "benchmark_text.*")
    runs = F.col("hit_words")
    hits = F.aggregate(runs, F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")),
                       lambda s, x: F.struct((s["sum"] + s["sign"] * x).alias("sum"), (-s["sign"]).alias("sign")),
                       lambda s: s["sum"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents, with coverage and place."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicate links of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with a checksum in place of the ids."""
    return pack_documents(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                       "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each embedding among those of its label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of earlier documents are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                 F.sha2("kept_bytes", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that a third of them (``held_out``) takes no part in."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1)
    model = fit_languages(docs.filter(~F.col("held_out")))
    return detect_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")
