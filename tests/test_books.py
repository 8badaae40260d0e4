"""Reading-log queries on hand-made rows, including NULL ratings and pages."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tallyspark.functions.sqltext import sql_names, sql_text
from tallyspark.operators import books
from tallyspark.plans import book_queries
from tallyspark.sources.schemas import BOOKS_READ

from oracle import assert_same, duck


def _books(spark):
    d = dt.date
    rows = [
        (1, "A", "x", "Machine Learning", 300, d(2024, 10, 1), Decimal("3.0"), None),
        (2, "B", "y", "History", None, d(2024, 10, 31), Decimal("4.6"), None),
        (3, "C", "z", "History", 120, d(2024, 11, 1), None, None),
        (4, "D", "x", "Poetry", 80, d(2024, 9, 30), Decimal("4.0"), None),
        (5, "E", "y", None, 500, None, Decimal("4.1"), None),
    ]
    return spark.createDataFrame(rows, BOOKS_READ)


def test_top_rated_is_strict(spark):
    got = [r.title for r in books.books_top_rated(_books(spark)).collect()]
    assert got == ["B", "E"]


def test_by_category_skips_null_ratings(spark):
    got = {r.category: (r.avg_rating, r.book_count) for r in books.books_by_category(_books(spark)).collect()}
    assert got["History"] == (4.6, 2)
    assert got[None] == (4.1, 1)


def test_by_length_puts_unknown_first(spark):
    assert [r.title for r in books.books_by_length(_books(spark)).collect()] == ["B", "E", "A", "C", "D"]


def test_finished_in_month_bounds(spark):
    assert [r.title for r in books.books_finished_in(_books(spark), "2024-10").collect()] == ["A", "B"]


def test_category_or_rating(spark):
    got = [r.title for r in books.books_category_or_rating(_books(spark)).collect()]
    assert got == ["B", "A"]


@pytest.mark.parametrize("name", sql_names("tallyspark.operators"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, folder):
    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(book_queries, name)(spark, location), duck(location), sql_text("tallyspark.operators", name))
