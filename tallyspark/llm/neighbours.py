"""Approximate nearest neighbours by largest inner product.

A hierarchical k-means tree is fitted on a bounded sample, and every vector is
filed under a leaf. A query visits leaves best bin first: a priority queue
holds the branches not taken, nearest centre first. How many leaves a query
visits is calibrated: for some queries the true neighbours are found by brute
force, and visits are widened until the leaves visited hold enough of them.
Inside its leaves a query is compared with every vector. The sample's nearest to
a query are known before, so a leaf returns only vectors that are as near.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.storage import stored

#: Vectors that the tree is fitted on, about; queries that calibrate the visits, about.
SAMPLE_VECTORS = 32_768
CALIBRATION_QUERIES = 256
#: Vectors per leaf, about, while the sample has enough for so many leaves.
LEAF_VECTORS = 2048
_LEAST_SAMPLE = 16
BRANCHES = 8
#: Vectors, and queries, that one comparison holds in memory, about.
BLOCK_VECTORS = 4096
_QUERIES_AT_ONCE = 256

_FOUND = "query_id {id}, vec_id {id}, score double, leaf int"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _halfway(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long.

    The nearest of these to a query, which has a zero there, is the vector with
    the largest inner product.
    """
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0.0, 1.0 - (scaled**2).sum(axis=1)))])


def _as_query(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))])


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant per point."""
    return (centres**2).sum(axis=1) - 2.0 * points @ centres.T


class KMeansTree:
    """Nodes with a centre each; inner nodes have children, the others are leaves 0, 1, ..."""

    def __init__(self, points: np.ndarray, leaf_points: int, seed: int = 0) -> None:
        self.draw = np.random.default_rng(seed)
        self.centres: list[np.ndarray] | np.ndarray = [points.mean(axis=0)]
        self.children: list[range] = [range(0)]
        waiting = [(0, points)]
        while waiting:
            node, own = waiting.pop()
            groups = self._split(own) if len(own) > leaf_points else []
            if len(groups) > 1:
                self.children[node] = range(len(self.centres), len(self.centres) + len(groups))
                waiting += zip(self.children[node], groups)
                self.centres += [g.mean(axis=0) for g in groups]
                self.children += [range(0)] * len(groups)
        self.centres = np.array(self.centres)
        self.leaf_of = {node: leaf for leaf, node in enumerate(n for n, c in enumerate(self.children) if not c)}

    def _split(self, points: np.ndarray) -> list[np.ndarray]:
        centres = points[self.draw.choice(len(points), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = _distances(points, centres).argmin(axis=1)
            centres = np.array([points[nearest == c].mean(axis=0) for c in np.unique(nearest)])
        nearest = _distances(points, centres).argmin(axis=1)
        return [points[nearest == c] for c in np.unique(nearest)]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: from the root always to the nearest child."""
        out, waiting = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while waiting:
            node, own = waiting.pop()
            children = self.children[node]
            if not children:
                out[own] = self.leaf_of[node]
            elif len(own):
                nearest = _distances(points[own], self.centres[children.start : children.stop]).argmin(axis=1)
                waiting += [(child, own[nearest == at]) for at, child in enumerate(children)]
        return out

    def best_bins(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query all leaves, best bin first."""
        for distance in _distances(queries, self.centres).tolist():
            yield self._traverse(distance)

    def _traverse(self, distance: list[float]) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while self.children[node]:
                nearest = min(self.children[node], key=distance.__getitem__)
                for other in self.children[node]:
                    if other != nearest:
                        heapq.heappush(queue, (distance[other], other))
                node = nearest
            yield self.leaf_of[node]


def _top(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, bounds: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Positions of queries and vectors, and scores, that hold the ``k`` nearest ids of each query, as far as they reach its bound."""
    order = np.argsort(ids, kind="stable")
    # Of equal vectors only the least ids can be among the nearest; one more makes up for the query's own.
    held: dict[bytes, list] = {}
    kept = []
    for at in order:
        same = held.setdefault(vectors[at].tobytes(), [])
        if len(same) <= k and (not same or same[-1] != ids[at]):
            same.append(ids[at])
            kept.append(at)
    kept = np.array(kept)
    vectors, named = vectors[kept], ids[kept]
    firsts = np.flatnonzero(np.r_[True, named[1:] != named[:-1]])
    longest = np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        part = slice(start, start + _QUERIES_AT_ONCE)
        own = queries[part]
        scores = own @ vectors.T
        scores[query_ids[part, None] == named] = -np.inf
        least = np.full(len(own), -np.inf) if bounds is None else bounds[part]
        if len(firsts) > k:
            best = np.maximum.reduceat(scores, firsts, axis=1)
            least = np.maximum(least, np.partition(best, len(firsts) - k, axis=1)[:, len(firsts) - k])
        # A product's last digits depend on its place in the matrix, so close ones are computed again, all alike.
        slack = 1e-12 * np.linalg.norm(own, axis=1) * longest
        q, v = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
        exact = (own[q] * vectors[v]).sum(axis=1)
        ranked = np.lexsort((named[v], -exact, q))
        q, v, exact = q[ranked], v[ranked], exact[ranked]
        once = np.sort(np.unique(np.column_stack([q, named.searchsorted(named[v])]), axis=0, return_index=True)[1])
        q, v, exact = q[once], v[once], exact[once]
        near = np.arange(len(q)) - np.searchsorted(q, q) < k
        yield q[near] + start, kept[v[near]], exact[near]


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, ranked from 1; of rows with one vec_id the best counts."""
    once = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.max_by("leaf", "score").alias("leaf"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= k)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _drawn(rows: DataFrame, total: int, size: int, seed: int) -> DataFrame:
    """About ``size`` of ``total`` rows, never more than twice as many; the rows alone decide which."""
    parts = 1 << 40
    share = min(parts, parts * size // max(total, 1))
    return rows.filter(F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(parts)) < share).limit(2 * size)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id and score.

    The score is the inner product in double precision; ties go to the smaller
    id. A query's own id is never among its neighbours. ``recall`` is the share
    of true neighbours that the calibration has to find.

    Rows without an id, and vectors that are null, empty or zero or hold a null
    or non-finite component, take no part; nor do vectors of another length
    than most. Rows that repeat an id count as one with several vectors, of
    which the nearest counts. Other columns are not read. With ``k`` candidates
    or fewer all are returned; an empty table gives an empty result.
    """
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    kind = f"{vectors.schema[id_col].dataType.simpleString()}"
    schema = _FOUND.format(id=kind)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("total"), F.max(square).alias("square"))
    most = lengths.orderBy(F.desc("total"), "length").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    length, total, longest = most.length, most.total, most.square**0.5
    rows, asked = (r.filter(F.size("vector") == length) for r in (rows, asked))

    drawn = _drawn(rows, total, SAMPLE_VECTORS, seed).toArrow().sort_by("id")
    sample, sample_ids = _matrix(drawn["vector"]) if drawn.num_rows else np.zeros((1, length)), drawn["id"].to_numpy()
    tree = KMeansTree(_halfway(sample, longest), max(_LEAST_SAMPLE, LEAF_VECTORS * len(sample) // total), seed)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves(_halfway(_matrix(batch["vector"]), longest)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.int32()), batch["id"], batch["vector"]], ["leaf", "id", "vector"])

    index = stored(rows.mapInArrow(file, f"leaf int, id {kind}, vector {rows.schema['vector'].dataType.simpleString()}"), "vector-index")
    sizes = {r.leaf: r["count"] for r in index.groupBy("leaf").count().collect()}
    visits = _calibrated_visits(tree, index, asked, k, recall, schema, seed) if len(sizes) > 1 else 1

    vector = asked.schema["vector"].dataType.simpleString()
    order_schema = T.StructType.fromDDL(f"id {kind}, vector {vector}, bound double, leaves array<int>, near array<struct<vec_id:{kind},score:double>>")

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"]) if batch.num_rows else np.zeros((0, length))
            near: list[list[dict]] = [[] for _ in points]
            for found in _top(points, batch["id"].to_numpy(), sample, sample_ids, k) if len(sample_ids) else []:
                for q, v, score in zip(*found):
                    near[q].append({"vec_id": sample_ids[v], "score": score})
            leaves = []
            for bins in tree.best_bins(_as_query(points)) if len(points) else []:
                own = list(islice(bins, visits))
                while sum(sizes.get(leaf, 0) for leaf in own) <= k and (more := next(bins, None)) is not None:
                    own.append(more)
                leaves.append(own)
            bounds = [n[-1]["score"] if len(n) == k else -np.inf for n in near]
            columns = [batch["id"], batch["vector"], bounds, leaves, near]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(order_schema))], order_schema.names)

    visiting = stored(asked.mapInArrow(order, order_schema), "query-visits")
    found = _compared(index, visiting.select("id", "vector", "bound", F.explode("leaves").alias("leaf")), k, schema)
    known = visiting.select(F.col("id").alias("query_id"), F.inline("near")).withColumn("leaf", F.lit(None).cast("int"))
    return _nearest(found.unionByName(known), k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(tree: KMeansTree, index: DataFrame, asked: DataFrame, k: int, recall: float, schema: str, seed: int) -> int:
    """How many leaves queries have to visit to find a share ``recall`` of their true neighbours."""
    some = _drawn(asked, asked.count(), CALIBRATION_QUERIES, seed).toArrow()
    if not some.num_rows:
        return 1
    queries, query_ids = _matrix(some["vector"]), some["id"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves = batch["id"].to_numpy(), batch["leaf"].to_numpy()
            for q, v, score in _top(queries, query_ids, _matrix(batch["vector"]), ids, k) if len(ids) else []:
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(score), pa.array(leaves[v])], ["query_id", "vec_id", "score", "leaf"])

    places = {i: {leaf: at for at, leaf in enumerate(bins)} for i, bins in zip(query_ids.tolist(), tree.best_bins(_as_query(queries)))}
    true = _nearest(index.mapInArrow(compare, schema), k).select("query_id", "leaf").collect()
    needed = np.array([places[r.query_id][r.leaf] for r in true])
    visits = 1
    while len(needed) and np.mean(needed < visits) < recall:
        visits += 1
    return visits


def _compared(index: DataFrame, visiting: DataFrame, k: int, schema: str) -> DataFrame:
    """Every query's nearest vectors in each block of the leaves that it visits.

    Large leaves, and the queries of leaves that many visit, are cut into blocks
    by a hash, and each block of one meets each of the other.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias(name))

    # One row for each leaf of the tree, whose number the sample bounds.
    counts = F.broadcast(stored(blocks(index, "blocks").join(blocks(visiting, "query_blocks"), "leaf"), "leaf-blocks"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id", "vector"), F.col(own)).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.join(counts, "leaf").select(*rows.columns, part.alias(own), met.alias(other))

    def compare(own: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if own.num_rows and asking.num_rows:
            ids, query_ids = own["id"].to_numpy(), asking["id"].to_numpy()
            for q, v, score in _top(_matrix(asking["vector"]), query_ids, _matrix(own["vector"]), ids, k, asking["bound"].to_numpy()):
                out.append((query_ids[q], ids[v], score))
        columns = [np.concatenate(c) for c in zip(*out)] or [own["id"][:0], own["id"][:0], pa.array([], pa.float64())]
        leaf = pa.array(np.full(len(columns[0]), own["leaf"][0].as_py() if own.num_rows else 0), pa.int32())
        return pa.table([*columns, leaf], ["query_id", "vec_id", "score", "leaf"])

    keys = ["leaf", "blocks", "query_blocks"]
    left = dealt(index, "blocks", "query_blocks").groupBy(*keys)
    return left.cogroup(dealt(visiting, "query_blocks", "blocks").groupBy(*keys)).applyInArrow(compare, schema)
