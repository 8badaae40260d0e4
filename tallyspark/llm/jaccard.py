"""Similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two sets that overlap enough must share tokens among the first of each, in any
order common to all sets. Tokens are ordered by how many documents have them,
rare ones first, so these prefixes seldom meet by chance. Where a prefix still
holds frequent tokens it is lengthened by some tokens, and as many more of
them must be shared before a pair is compared; each document takes the length
with the least estimated cost.

Copies and near copies of one text would give a quadratic number of pairs. So
equal sets are one node, and pairs are searched in two steps: first each node
is compared with one pivot per shared token, the node whose own prefix reaches
that token soonest; then the full search runs over pairs not yet connected.
No link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.components import components
from tallyspark.llm.storage import stored
from tallyspark.llm.wordhash import distinct, shingles, texts_as_hashes

#: Token frequencies are counted in so many cells, of which each task sends its own.
_CELL_BITS = 20
_BLOCK = 1 << 14
#: Most tokens by which a prefix is lengthened.
MAX_EXTRA = 3
#: Cost of comparing two sets, in postings read.
_COMPARE_COST = 20
#: Nodes whose ids may be broadcast (8 bytes each, some 100 MB as a hash table).
_BROADCAST_NODES = 2_000_000

_POSTING = "token long, node long, size int, at int, extra int"


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _node(tokens: np.ndarray) -> int:
    """64-bit name of a set, equal for equal sets."""
    places = np.arange(1, 2 * len(tokens), 2, dtype=np.uint64)
    total = np.uint64(np.sum((tokens ^ (tokens >> np.uint64(31))) * places * np.uint64(0x9E3779B97F4A7C15), dtype=np.uint64))
    return int((total ^ (total >> np.uint64(32))).astype(np.int64))


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    return (distinct(shingles(text, words)) for text in texts_as_hashes(batch.column("text")))


def _describe(words: int, schema: pa.Schema):
    """Per document its set's name and size; then, per task, how many documents have the tokens of each cell."""

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in schema], schema=schema)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            nodes, sizes, seen, held = [], [], [], 0
            for tokens in _sets(batch, words):
                nodes.append(_node(tokens) if len(tokens) else None)
                sizes.append(len(tokens))
                seen.append(_cells(tokens))
                held += len(tokens)
                if held > 1 << 22:
                    counts += np.bincount(np.concatenate(seen), minlength=len(counts))
                    seen, held = [], 0
            if seen:
                counts += np.bincount(np.concatenate(seen), minlength=len(counts))
            yield rows(id=batch.column("id"), node=nodes, size=sizes)
        yield rows(**_blocks(counts))

    return describe


def _blocks(counts: np.ndarray) -> dict[str, list]:
    """The cells in blocks, without those that are all zero."""
    blocks = [n for n in range(len(counts) // _BLOCK) if counts[n * _BLOCK : (n + 1) * _BLOCK].any()]
    return {"block": blocks, "counts": [counts[n * _BLOCK : (n + 1) * _BLOCK].astype(np.int64).tobytes() for n in blocks]}


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("counts")):
            counts[block * _BLOCK : (block + 1) * _BLOCK] += np.frombuffer(data.as_py(), np.int64)
    out = _blocks(counts)
    yield pa.RecordBatch.from_arrays([pa.array(out["block"], pa.int32()), pa.array(out["counts"], pa.binary())], ["block", "counts"])


def _frequencies(described: DataFrame) -> np.ndarray:
    """Documents per cell over the whole table; the driver gets one number per cell, whatever the table's size."""
    kind = "block int, counts binary"
    blocks = described.filter("block is not null").select("block", "counts").mapInArrow(_add_blocks, kind)
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for row in blocks.repartition(8, "block").mapInArrow(_add_blocks, kind).collect():
        counts[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.counts, np.int64)
    return np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)


def _prefix(tokens: np.ndarray, frequency: np.ndarray, usual: int, percent: int) -> tuple[np.ndarray, int]:
    """A set's prefix in order of rarity, and how many of its tokens a similar set's prefix must share."""
    counts = frequency[_cells(tokens)]
    order = np.argsort(counts, kind="stable")
    overlap = -(-percent * len(tokens) // 100)
    base = len(tokens) - overlap
    # A token that only this document has still shares its cell with the usual number of others.
    partners = np.maximum(counts[order[: base + MAX_EXTRA + 1]] - usual, 0)
    if partners.sum() <= _COMPARE_COST:
        return tokens[order[: base + 1]], 1
    # Tokens that are equally frequent mostly come from the same documents, which then share all of them.
    level = (8 * np.log2(partners + 1)).astype(np.int64)
    costs = []
    for share in range(1, min(MAX_EXTRA + 1, overlap) + 1):
        _, first, times = np.unique(level[: base + share], return_index=True, return_counts=True)
        costs.append(partners[: base + share].sum() + _COMPARE_COST * partners[first][times >= share].sum())
    share = int(np.argmin(costs)) + 1
    return tokens[order[: base + share]], share


def _postings(words: int, percent: int, shipped):
    """The prefix tokens of each different set of the task."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shipped.value
        usual, seen = int(np.median(frequency)), set()
        usual += int(3 * usual**0.5)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            lengths = [len(f[0]) for f in found]
            columns = [np.concatenate([f[0] for f in found]).view(np.int64)]
            columns += [np.repeat(np.array([f[k] for f in found], kind), lengths) for k, kind in ((1, np.int64), (2, np.int32))]
            columns += [np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]), np.repeat(np.array([f[3] for f in found], np.int32), lengths)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "node", "size", "at", "extra"])

        for batch in batches:
            found, held = [], 0
            for tokens in _sets(batch, words):
                if not len(tokens) or (node := _node(tokens)) in seen:
                    continue
                seen.add(node)
                prefix, share = _prefix(tokens, frequency, usual, percent)
                found.append((prefix, node, len(tokens), share))
                held += len(prefix)
                if held > 1 << 18:
                    yield rows(found)
                    found, held = [], 0
            if found:
                yield rows(found)

    return post


def _with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep tokens that several nodes have, and name with each the first of them, its pivot.

    Rows arrive sorted by token and then by place in the prefix, and stream
    through: only one row and the current pivot are held between batches.
    """
    names = ["token", "node", "size", "at", "extra"]
    last, pivot, pending = None, None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(n)) for n in names]
        if last is not None:
            columns = [np.concatenate([[v], c]).astype(c.dtype) for v, c in zip(last, columns)]
        token, node = columns[:2]
        again = np.zeros(len(token), bool)
        again[1:] = (token[1:] == token[:-1]) & (node[1:] == node[:-1])
        columns = [c[~again] for c in columns]
        token = columns[0]
        first = np.ones(len(token), bool)
        first[1:] = token[1:] != token[:-1]
        heads = np.maximum.accumulate(np.where(first, np.arange(len(token)), 0))
        pivots = [c[heads] for c in columns[1:4]]
        shared = ~first
        shared[:-1] |= ~first[1:]
        if last is not None:
            # The row carried over leads the batch. Unless it is pending, it was sent with the batch before.
            run = heads == 0
            if not pending:
                for own, value in zip(pivots, pivot):
                    own[run] = value
                shared[0] = False
        keep = shared.copy()
        pending = bool(first[-1]) and (len(token) > 1 or last is None or pending)
        last = [c[-1] for c in columns]
        pivot = [p[-1] for p in pivots]
        if keep.any():
            out = [c[keep] for c in columns] + [p[keep] for p in pivots]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names + ["pivot", "pivot_size", "pivot_at"])


def _may_link(percent: int, size: str, at: str, other_size: str, other_at: str, share) -> F.Column:
    """Whether two sets that share a token at these places can still be similar: bounds on length and position."""
    a, b = F.col(size), F.col(other_size)
    rest = F.least(a - F.col(at), b - F.col(other_at)) - 1
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & ((rest + share) * (100 + percent) >= (a + b) * percent)


def _linked(pairs: DataFrame, docs: DataFrame, named: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar, by comparing the whole sets."""
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(named, "node"), "compared-nodes")
    wanted = nodes.select("id")
    if nodes.count() <= _BROADCAST_NODES:
        wanted = F.broadcast(wanted)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                sets = list(_sets(batch.slice(at, 256), words))
                names = pa.array([_node(s) if len(s) else None for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([names, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "tokens"])

    texts = docs.alias("d").join(wanted.alias("w"), F.col("d.id").eqNullSafe(F.col("w.id")), "left_semi").select("text")
    sets = texts.mapInArrow(hashed, "node long, tokens array<long>").filter("node is not null")
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("own"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    similar = both * (100 + percent) >= (F.size("own") + F.size("other")) * percent
    return pairs.join(left, "a").join(right, "b").filter(similar).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of near copies: ``<id_col>``, ``n_shingles`` and ``component_id`` for every input row.

    A document's set holds the different runs of ``words`` words, where words
    are what lies between ASCII white space, with A to Z in lower case; a
    shorter text is one run. Two documents link when their sets' intersection
    is at least ``percent`` of their union, and ``component_id`` is the least
    id that links lead to. Texts without words, null ones too, link with
    nothing. Repeated rows are copies of one another. A row without an id takes
    part but never names a component that has an id. An empty table gives an
    empty result. Runs of words are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [
            T.StructField("id", own.schema["id"].dataType),
            T.StructField("node", T.LongType()),
            T.StructField("size", T.LongType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("counts", T.BinaryType()),
        ]
    )
    described = stored(own.mapInArrow(_describe(words, to_arrow_schema(schema)), schema), "described")
    sizes = described.filter("block is null").select("id", "node", "size")
    named = sizes.filter("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    frequency = spark.sparkContext.broadcast(_frequencies(described))
    shared = stored(
        own.select("text")
        .mapInArrow(_postings(words, percent, frequency), _POSTING)
        .repartition("token")
        .sortWithinPartitions("token", "at", "size", "node")
        .mapInArrow(_with_pivots, f"{_POSTING}, pivot long, pivot_size int, pivot_at int"),
        "shared-tokens",
    )
    to_pivot = shared.filter((F.col("node") != F.col("pivot")) & _may_link(percent, "size", "at", "pivot_size", "pivot_at", F.lit(1)))
    first_links = stored(_linked(to_pivot.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), own, named, words, percent), "first-links")
    first = stored(components(first_links), "first-components")

    placed = shared.drop("pivot", "pivot_size", "pivot_at").join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    other = placed.select("token", *[F.col(c).alias(f"other_{c}") for c in placed.columns if c != "token"])
    share = F.least("extra", "other_extra")
    apart = (F.col("node") < F.col("other_node")) & (F.col("component") != F.col("other_component"))
    meetings = placed.join(other, "token").filter(apart & _may_link(percent, "size", "at", "other_size", "other_at", share))
    rest = (
        meetings.groupBy(F.col("node").alias("a"), F.col("other_node").alias("b"))
        .agg(F.count(F.lit(1)).alias("met"), F.min(share).alias("share"))
        .filter("met >= share")
        .select("a", "b")
    )
    all_links = first_links.unionAll(_linked(stored(rest, "other-pairs"), own, named, words, percent))
    groups = components(all_links)
    least = groups.join(named, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    found = groups.join(least, "component").select("node", "component_id")
    lone = named.select("node", F.col("id").alias("own_id"))
    return (
        sizes.join(lone, "node", "left")
        .join(found, "node", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "own_id", "id").alias("component_id"))
    )
