"""Reading-log queries over a books_read table.

books_read holds one row per finished book: book_id, title, author,
category, pages, date_finished, rating (decimal(3,1), may be NULL) and notes.
Sorting follows the usual SQL convention for this log: NULL sorts as the
largest value (last when ascending, first when descending).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def books_top_rated(books: DataFrame, above: Decimal | float = Decimal("4.0")) -> DataFrame:
    """Books rated strictly above ``above``, best first."""
    return (
        books.filter(F.col("rating") > F.lit(Decimal(str(above))))
        .select("title", "author", "rating", "category")
        .orderBy(F.col("rating").desc(), "title")
    )


def books_by_category(books: DataFrame) -> DataFrame:
    """Average rating (non-NULL ratings, full precision) and book count per category, best first.

    The average is the exact decimal sum over the count, as a double.
    """
    return (
        books.groupBy("category")
        .agg(
            (F.sum("rating").cast("double") / F.count("rating")).alias("avg_rating"),
            F.count(F.lit(1)).alias("book_count"),
        )
        .orderBy(F.col("avg_rating").desc_nulls_last(), "category")
    )


def books_by_length(books: DataFrame) -> DataFrame:
    """All books, longest first (unknown length first)."""
    return books.select("title", "author", "pages", "rating").orderBy(F.col("pages").desc_nulls_first(), "title")


def books_finished_in(books: DataFrame, month: str = "2024-10") -> DataFrame:
    """Books finished within one calendar month ('yyyy-MM'), as a date range the scan can prune on."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return (
        books.filter((F.col("date_finished") >= F.lit(first)) & (F.col("date_finished") < F.lit(nxt)))
        .select("title", "author", "date_finished")
        .orderBy("date_finished", "title")
    )


def books_category_or_rating(
    books: DataFrame, category: str = "Machine Learning", above: Decimal | float = Decimal("4.5")
) -> DataFrame:
    """Books in ``category`` or rated above ``above``, best first (unrated first)."""
    cond = (F.col("category") == category) | F.coalesce(F.col("rating") > F.lit(Decimal(str(above))), F.lit(False))
    return (
        books.filter(F.coalesce(cond, F.lit(False)))
        .select("title", "author", "category", "rating")
        .orderBy(F.col("rating").desc_nulls_first(), "title")
    )
