"""Declared-rule checks for tables: not null, length, check, keys.

Parquet cannot enforce constraints, so they are checked as a Spark job. The
result is a DataFrame of violations (table_name, key, rule), where key is the
row's first column as text and rule is '<kind>:<column>'.

Plan shape:

* row rules (not null, length, check) are evaluated in a single pass that
  emits one struct per failed rule and explodes them;
* a primary-key check counts rows per key (partial aggregation on the map
  side, so a key repeated a million times costs one row per task);
* a unique check finds the repeated values the same way and joins them back
  to the rows that hold them (the repeated values are few; Spark ships them to
  all executors if their measured size allows it);
* a foreign-key check first reduces the child to its distinct key values,
  anti-joins those with the parent keys, and only then joins the (usually
  tiny) set of dangling values back to the child rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.joins import join_null_safe


@dataclass(frozen=True)
class Rules:
    """The declared rules of one table."""

    not_null: Sequence[str] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    checks: dict[str, Column] = field(default_factory=dict)
    one_of: dict[str, Sequence[str]] = field(default_factory=dict)
    primary_key: str | None = None
    unique: Sequence[str] = ()
    foreign_keys: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)


def _key(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def broken_row_rules(rules: Rules) -> Column:
    """Names of the row-level rules (not null, length, checks) that a row breaks."""
    failures: list[Column] = [F.lit(None).cast("string")]
    for c in rules.not_null:
        failures.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, n in rules.max_length.items():
        failures.append(F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}")))
    for c, predicate in rules.checks.items():
        # A NULL passes a check, as in SQL.
        failures.append(F.when(~F.coalesce(predicate, F.lit(True)), F.lit(f"check:{c}")))
    for c, values in rules.one_of.items():
        failures.append(F.when(~F.coalesce(F.col(c).isin(*values), F.lit(True)), F.lit(f"check:{c}")))
    return F.array_compact(F.array(*failures))


def row_rule_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """(key, rule) for every row-level rule a row breaks, in one pass over ``df``."""
    return df.select(_key(df).alias("key"), F.explode(broken_row_rules(rules)).alias("rule"))


def primary_key_failures(df: DataFrame, column: str) -> DataFrame:
    """One (key, rule) per key value held by more than one row."""
    return (
        df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.col(column).cast("string").alias("key"), F.lit(f"primary_key:{column}").alias("rule"))
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """(key, rule) for every row whose ``column`` value is shared with another row."""
    repeated = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1).select(column)
    )
    return df.join(repeated, column, "left_semi").select(
        _key(df).alias("key"), F.lit(f"unique:{column}").alias("rule")
    )


def foreign_key_failures(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(key, rule) for every row whose non-NULL ``column`` matches no parent key."""
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    dangling = values.join(
        parent.select(F.col(parent_column).alias(column)), column, "left_anti"
    )
    return df.join(dangling, column, "left_semi").select(
        _key(df).alias("key"), F.lit(f"foreign_key:{column}").alias("rule")
    )


def validate_table(name: str, df: DataFrame, rules: Rules) -> DataFrame:
    """Every violation of ``rules`` in ``df`` as (table_name, key, rule), each listed once."""
    parts = [row_rule_failures(df, rules)]
    if rules.primary_key:
        parts.append(primary_key_failures(df, rules.primary_key))
    for c in rules.unique:
        parts.append(unique_failures(df, c))
    for c, (parent, parent_column) in rules.foreign_keys.items():
        parts.append(foreign_key_failures(df, c, parent, parent_column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(name).alias("table_name"), "key", "rule").distinct()


def split_valid(df: DataFrame, violations: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` without any violation, and the rows with at least one.

    Rows without a key share their violations.
    """
    bad = violations.filter(F.col("table_name") == table_name).select(F.col("key").alias("_key")).distinct()
    keyed = df.withColumn("_key", _key(df))
    return tuple(join_null_safe(keyed, bad, ["_key"], how).drop("_key") for how in ("left_anti", "left_semi"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
