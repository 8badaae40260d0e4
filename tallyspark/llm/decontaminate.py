"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A window counts
only where all its words occur, so of its words in order of rarity a prefix of
one is necessary: a document can hold the window only around an occurrence of
its rarest word. Document words are joined with those rarest words; position
and length bounds say where the window would have to lie; and the words there
are compared exactly. Everything is a built-in expression.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

WINDOW_WORDS = 10
#: Windows per broadcast: at most about 40 MB with windows of ten words.
WINDOWS_PER_BLOCK = 200_000

#: What lies between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """The words of a text; the first and last element are empty where it starts or ends with a separator."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def word_count(words: Column) -> Column:
    """Number of words in the result of :func:`split_words`."""
    empty_first = (F.element_at(words, 1) == "").cast("long")
    empty_last = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("long")
    return F.size(words).cast("long") - empty_first - empty_last


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items: ``window`` (words joined by blanks), ``length`` and ``items``."""
    words = F.filter(split_words(lower_ascii(F.col("text"))), lambda w: w != "")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words")).filter(F.size("words") > 0)
    length = F.least(F.lit(window_words), F.size("words"))
    starts = items.select("item", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    window = F.array_join(F.slice("words", F.col("start"), F.col("length")), " ")
    return starts.groupBy(window.alias("window"), "length").agg(F.collect_set("item").alias("items"))


def _anchored(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Add each window's rarest word in the documents and how many words stand before it."""
    parts = windows.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word")).withColumn("anchor", F.lower("word"))
    vocabulary = stored(parts.select("anchor").distinct(), "benchmark-words")
    counts = words.join(vocabulary, "anchor").groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"))
    by_rarity = Window.partitionBy("window").orderBy(F.coalesce("uses", F.lit(0)), "anchor", "offset")
    rarest = parts.join(counts, "anchor", "left").withColumn("rank", F.row_number().over(by_rarity)).filter("rank = 1")
    return windows.join(rarest.select("window", "anchor", "offset"), "window")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Benchmark passages in documents, one row per document that has any.

    ``benchmark`` has ``item_id`` and ``text``. Columns: ``<id_col>``,
    ``text_key`` (a hash of the text, which tells rows apart that share an id),
    ``spans`` (start and end word of each stretch, ends excluded, counted from
    0), ``n_hit`` (words inside them) and ``items`` (ids as text, sorted). An
    item with fewer words than a window is one window; one without words
    matches nothing. Null texts have no words. Repeated rows give one row.
    Either table may be empty.
    """
    text = F.col(text_col)
    split = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), split_words(text).alias("words"))
    # lower() also changes letters beyond A to Z, so it finds all candidates; the comparison below is exact.
    every_word = split.select(F.explode("words").alias("word")).select(F.lower("word").alias("anchor"))
    windows = stored(_anchored(item_windows(benchmark, window_words), every_word), "benchmark-windows")
    blocks = max(1, -(-windows.count() // WINDOWS_PER_BLOCK))
    placed = split.select("id", "text_key", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    same = lower_ascii(F.array_join(F.slice("words", start + 1, F.col("length")), " ")) == F.col("window")
    found = []
    for block in range(blocks):
        own = windows if blocks == 1 else windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        inside = (start >= 0) & (start + F.col("length") <= F.size("words"))
        matches = placed.join(F.broadcast(own), (F.lower("word") == F.col("anchor")) & inside & F.when(inside, same))
        found.append(matches.select("id", "text_key", start.alias("start"), (start + F.col("length")).alias("end"), "items", F.element_at("words", 1).alias("head")))
    hits = reduce(DataFrame.unionAll, found)
    # An empty first element is not a word, so positions after it are one less.
    shift = (F.col("head") == "").cast("int")
    hits = hits.select("id", "text_key", (F.col("start") - shift).alias("start"), (F.col("end") - shift).alias("end"), "items")
    stretches = F.aggregate(
        F.sort_array("found"),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                        F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return (
        hits.groupBy("id", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("found"), F.collect_set("items").alias("items"))
        .select(
            F.col("id").alias(id_col),
            "text_key",
            stretches.alias("spans"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
        .withColumn("n_hit", F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long"))
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 (ids joined by commas) and contaminated."""
    hits = benchmark_hits(docs, benchmark).withColumnRenamed("doc_id", "hit_id").withColumnRenamed("text_key", "hit_key")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_count(split_words(F.col("text"))).alias("n_words"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
