"""The corpus operators applied to the tables of a folder, one function per question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, exact, jaccard, mixing, neighbours, shards, warc
from tallyspark.llm.storage import table

#: A word: characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    copies = exact.exact_copies(table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("content_sha256").alias("text_sha256"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document after a global shuffle into 40 shards of equally many rows."""
    placed = shards.shuffle_into_shards(table(spark, folder, "documents"), 40)
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return placed.select(
        F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text) + shards.ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3, 1, 2 and holds 1.5 times the corpus."""
    sized = table(spark, folder, "documents").select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    mixed = mixing.mix_sources(sized, "size")
    return mixed.select(
        "record.doc_id", "record.size", "source_size", "target", (F.col("copies") * F.col("record.size") + F.col("part")).alias("taken")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return decontaminate.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after writing the pages as web archives and reading those back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return jaccard.near_duplicates(table(spark, folder, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
