"""Reading-log queries over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import books
from tallyspark.plans import jobs
from tallyspark.plans.table_queries import scratch_store
from tallyspark.sources.tables import read_table


def books_top_rated(spark: SparkSession, location: str) -> DataFrame:
    """Books rated above 4.0, best first."""
    return books.books_top_rated(read_table(spark, location, "books_read"))


def books_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Average rating and number of books per category."""
    return books.books_by_category(read_table(spark, location, "books_read"))


def books_by_length(spark: SparkSession, location: str) -> DataFrame:
    """All books, longest first."""
    return books.books_by_length(read_table(spark, location, "books_read"))


def books_finished_in(spark: SparkSession, location: str) -> DataFrame:
    """Books finished in October 2024."""
    return books.books_finished_in(read_table(spark, location, "books_read"))


def books_category_or_rating(spark: SparkSession, location: str) -> DataFrame:
    """Machine-learning books and books rated above 4.5."""
    return books.books_category_or_rating(read_table(spark, location, "books_read"))


def reading_log_reports(spark: SparkSession, location: str) -> DataFrame:
    """Check the log, set bad books aside and write the five reports of the others."""
    return jobs.reading_log_reports(spark, location, scratch_store(spark))
