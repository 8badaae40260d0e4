"""Exact de-duplication by grace hashing.

Records are partitioned by a hash of their content, and any bucket too large
for memory is partitioned again by a further hash, until each bucket fits an
open-addressing table that compares complete contents. Spark's shuffle files
are the spill files. Each input task first folds its own copies together in
such a table, so a text that fills a third of the corpus costs one record per
task afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.storage import stored

BUCKET_BYTES = 64 * 1024 * 1024
_FANOUT = 16
_MAX_DEPTH = 8
_ROW_BITS = 33


class ContentTable:
    """Open-addressing hash table from whole contents to consecutive numbers."""

    def __init__(self) -> None:
        self._slots = [-1] * 1024
        self._hashes: list[int] = []
        self.contents: list[bytes] = []
        self.held_bytes = 0

    def number(self, content: bytes) -> int:
        """The number of ``content``, a new one if it was not seen before."""
        digest = hash(content)
        mask = len(self._slots) - 1
        at = digest & mask
        while (found := self._slots[at]) >= 0:
            if self._hashes[found] == digest and self.contents[found] == content:
                return found
            at = (at + 1) & mask
        self._slots[at] = new = len(self.contents)
        self._hashes.append(digest)
        self.contents.append(content)
        self.held_bytes += len(content)
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return new

    def _grow(self) -> None:
        self._slots = [-1] * (4 * len(self._slots))
        mask = len(self._slots) - 1
        for number, digest in enumerate(self._hashes):
            at = digest & mask
            while self._slots[at] >= 0:
                at = (at + 1) & mask
            self._slots[at] = number


def _later(one: tuple, other: tuple) -> bool:
    """Whether (id, row) ``one`` stays rather than ``other``; a null id never beats an id."""
    if one[0] is None or other[0] is None:
        return (one[0] is not None, one[1]) > (other[0] is not None, other[1])
    return one > other


def _fold_task(limit: int, schema: pa.Schema):
    """Fold the copies among one task's records; the first of each group carries the content."""

    def flush(table: ContentTable, groups: list[int], ids: list, first_row: int) -> pa.RecordBatch:
        lead: dict[int, int] = {}
        best: list[tuple] = []
        sizes: list[int] = []
        for at, group in enumerate(groups):
            if group not in lead:
                lead[group] = at
                best.append((ids[at], first_row + at))
                sizes.append(1)
                continue
            sizes[group] += 1
            if _later((ids[at], first_row + at), best[group]):
                best[group] = (ids[at], first_row + at)
        leads = [lead[g] == at for at, g in enumerate(groups)]
        columns = [
            ids,
            [first_row + at for at in range(len(ids))],
            [first_row + lead[g] for g in groups],
            [table.contents[g] if own else None for g, own in zip(groups, leads)],
            [sizes[g] if own else None for g, own in zip(groups, leads)],
            [best[g][0] if own else None for g, own in zip(groups, leads)],
            [best[g][1] if own else None for g, own in zip(groups, leads)],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << _ROW_BITS
        table, groups, ids = ContentTable(), [], []
        for batch in batches:
            for key, content in zip(batch.column(0), batch.column(1)):
                groups.append(table.number(content.as_py()))
                ids.append(key.as_py())
                if table.held_bytes > limit:
                    yield flush(table, groups, ids, row)
                    row += len(ids)
                    table, groups, ids = ContentTable(), [], []
        if ids:
            yield flush(table, groups, ids, row)

    return fold


def _match_buckets(schema: pa.Schema):
    """Give each record of a bucket the totals of its content; buckets arrive one after another."""

    def finish(table: ContentTable, groups: list[int], rows: list[tuple]) -> pa.RecordBatch:
        sizes = [0] * len(table.contents)
        best: list[tuple | None] = [None] * len(table.contents)
        for group, (_, members, key, row) in zip(groups, rows):
            sizes[group] += members
            if best[group] is None or _later((key, row), best[group]):
                best[group] = (key, row)
        digests = [hashlib.sha256(c).hexdigest() for c in table.contents]
        columns = [
            [r[0] for r in rows],
            [best[g][0] for g in groups],
            [best[g][1] for g in groups],
            [sizes[g] for g in groups],
            [digests[g] for g in groups],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, groups, rows, current = ContentTable(), [], [], None
        for batch in batches:
            for bucket, content, *rest in zip(*batch.columns):
                if (bucket := bucket.as_py()) != current and rows:
                    yield finish(table, groups, rows)
                    table, groups, rows = ContentTable(), [], []
                current = bucket
                groups.append(table.number(content.as_py()))
                rows.append(tuple(x.as_py() for x in rest))
        if rows:
            yield finish(table, groups, rows)

    return match


def _bucketed(leads: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add ``bucket``: the path of hash digits at which the record's bucket fits in memory.

    Only hashes and sizes are read while the buckets are split.
    """
    first = max(
        int(leads.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-(leads.agg(F.sum("bytes")).first()[0] or 0) // bucket_bytes),
    )
    top = F.pmod("key", F.lit(first)).cast("string")
    placed = leads.select("group_row", "key", "bytes", top.alias("bucket"))
    split = False
    for depth in range(1, _MAX_DEPTH):
        over = (
            placed.groupBy("bucket")
            .agg(F.sum("bytes").alias("held"), F.min("key").alias("low"), F.max("key").alias("high"))
            .filter((F.col("held") > bucket_bytes) & (F.col("low") != F.col("high")))
            .select("bucket", F.lit(True).alias("over"))
        )
        if over.isEmpty():
            break
        split = True
        digit = F.pmod(F.xxhash64("key", F.lit(depth)), F.lit(_FANOUT)).cast("string")
        deeper = F.when(F.col("over"), F.concat_ws("/", "bucket", digit)).otherwise(F.col("bucket"))
        placed = stored(
            placed.join(over, "bucket", "left").select("group_row", "key", "bytes", deeper.alias("bucket")), "dedup-buckets"
        )
    if not split:
        return leads.withColumn("bucket", top)
    return leads.join(placed.select("group_row", "bucket"), "group_row")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per input row: its id, the row of the same text that stays, and the group's size.

    Columns: ``<id_col>``, ``keep_id``, ``group_size``, ``kept``, ``content_sha256``.
    Texts are equal when all their bytes are; a null text counts as empty. The
    row with the largest id stays; among rows that repeat an id exactly one
    does, and a null id stays only where no other row has the text. Other
    columns are not read. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType
    long = T.LongType()
    folded_schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("row", long),
            T.StructField("group_row", long),
            T.StructField("content", T.BinaryType()),
            T.StructField("members", long),
            T.StructField("best_id", id_type),
            T.StructField("best_row", long),
        ]
    )
    matched_schema = T.StructType(
        [
            T.StructField("group_row", long),
            T.StructField("keep_id", id_type),
            T.StructField("keep_row", long),
            T.StructField("group_size", long),
            T.StructField("content_sha256", T.StringType()),
        ]
    )
    records = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("content"))
    folded = stored(
        records.mapInArrow(_fold_task(bucket_bytes, to_arrow_schema(folded_schema)), folded_schema)
        .withColumn("key", F.xxhash64("content"))
        .withColumn("bytes", F.octet_length("content")),
        "dedup-folded",
    )
    leads = folded.filter(F.col("members").isNotNull()).drop("id", "row")
    matched = (
        _bucketed(leads, bucket_bytes)
        .select("bucket", "content", "group_row", "members", "best_id", "best_row")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_match_buckets(to_arrow_schema(matched_schema)), matched_schema)
    )
    return (
        folded.select("id", "row", "group_row")
        .join(matched, "group_row")
        .select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "content_sha256")
    )
