"""A corpus pipeline: from raw documents to shuffled training shards.

Each stage takes the documents that the stage before kept, as a Parquet table,
and its decisions take effect: toxic documents go, one document of each group
of near copies stays, documents with benchmark passages go, sources are mixed
to their target weights, and the mix is shuffled into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, jaccard, mixing, shards, toxicity
from tallyspark.llm.queries import WORD
from tallyspark.llm.storage import stored, table

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half; those without words always stay."""
    network = toxicity.learn_from(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, network).filter("score < 0.5").select("record.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near copies.

    Documents without words stay, and one without an id stays only if none of
    its group has one. Rows that share an id are told apart by their texts;
    exact repeats of a row are one document.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("copy_id"), F.xxhash64("text").alias("text_key"))
    groups = jaccard.near_duplicates(docs.select(name.alias("name"), "text"), id_col="name")
    others = stored(groups.filter("name != component_id").select("name.copy_id", "name.text_key").distinct(), "near-copies")
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.xxhash64("text") == F.col("text_key"))
    return docs.join(others, same, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    hits = decontaminate.benchmark_hits(docs, table(spark, folder, "benchmark")).select(F.col("doc_id").alias("hit_id"), "text_key")
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("text_key"))
    return docs.join(stored(hits, "contaminated"), same, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights; documents that the mix takes more than once are repeated.

    Documents stay whole: the one at which a source's budget runs out is taken
    if at least half of it fits.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "source", size.alias("words"))
    last = ((F.col("part") > 0) & (2 * F.col("part") >= F.col("record.words"))).cast("long")
    taken = mixing.mix_sources(packed, "words").withColumn("times", F.col("copies") + last).filter("times > 0")
    return taken.select("record.document", F.explode(F.sequence(F.lit(1), "times")).alias("time")).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and slot, in place of columns of those names."""
    placed = shards.shuffle_into_shards(docs, SHARDS)
    kept = [F.col(f"record.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
