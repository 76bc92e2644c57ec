"""Approximate nearest neighbours by cosine, from a directed graph over each shard of the vectors.

Distinct vectors are dealt at random to shards, and each shard gets a graph.
Nodes enter it in growing batches: a greedy search from the middle of the shard
proposes neighbours, and pruning keeps an edge only if no kept neighbour is much
nearer to its end than the node itself, so edges point in diverse directions.  A
query walks every shard's graph with a beam of candidates.

Equal vectors are one node, however many rows have them.  A node carries its
smallest ids, as many as a result can need, so a vector that a third of all rows
share costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.vectors import is_finite, usable
from reelhouse.session import materialize

NEIGHBOURS = 5
DEGREE = 32
BUILD_BEAM = 48
BEAM = 64
RELAXED = 1.2
BATCH = 512
SEEN_BYTES = 1 << 26
# A shard holds about this many times the square root of all vectors, and at most MOST_ROWS.
ROWS_PER_ROOT = 16
MOST_ROWS = 1 << 19

INDEX = "shard int, node int, vector array<{kind}>, ids array<bigint>, edges array<int>"


class Graph:
    """Unit vectors with edges to near and diverse neighbours; node ``n`` stands for no node."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None) -> None:
        length = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
        self.n = len(vectors)
        self.unit = np.zeros((self.n + 1, vectors.shape[1]), np.float32)
        self.unit[:-1] = vectors / length
        middle = self.unit.sum(0)
        self.start = int((self.unit[:-1] @ middle).argmax())
        self.edges = np.full((self.n + 1, DEGREE), self.n, np.int32)
        if edges is None:
            self._grow()
        else:
            self.edges[:-1] = edges

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes that greedy walks find for unit vectors, nearest first, with squared distances."""
        size = max(1, SEEN_BYTES // (self.n + 1))
        found = [self._walk(queries[i:i + size], beam) for i in range(0, len(queries), size)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.full((len(queries), beam), self.n, np.int32)
        apart = np.full((len(queries), beam), np.inf, np.float32)
        waiting = np.zeros((len(queries), beam), bool)
        nodes[:, 0], waiting[:, 0] = self.start, True
        apart[:, 0] = 2 - 2 * queries @ self.unit[self.start]
        seen = np.zeros((len(queries), self.n + 1), bool)
        seen[:, [self.start, self.n]] = True
        active = np.arange(len(queries))
        while len(active):
            first = waiting[active].argmax(1)
            waiting[active, first] = False
            ends = self.edges[nodes[active, first]]
            fresh = ~seen[active[:, None], ends]
            seen[active[:, None], ends] = True
            there = 2 - 2 * np.matmul(self.unit[ends], queries[active][:, :, None])[:, :, 0]
            there[~fresh] = np.inf
            all_apart = np.concatenate([apart[active], there], 1)
            order = np.argsort(all_apart, axis=1, kind="stable")[:, :beam]
            apart[active] = np.take_along_axis(all_apart, order, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], ends], 1), order, 1)
            waiting[active] = np.take_along_axis(np.concatenate([waiting[active], fresh], 1), order, 1)
            active = active[waiting[active].any(1)]
        return nodes, apart

    def _diverse(self, ends: np.ndarray, apart: np.ndarray) -> np.ndarray:
        """Edges kept of candidates that are sorted by distance, one row per node."""
        vectors = self.unit[ends]
        between = RELAXED**2 * (2 - 2 * np.matmul(vectors, vectors.swapaxes(1, 2)))
        left = np.isfinite(apart)
        kept = np.full((len(ends), DEGREE), self.n, np.int32)
        row = np.arange(len(ends))
        for i in range(DEGREE):
            pick = left.argmax(1)
            some = left[row, pick]
            if not some.any():
                break
            kept[some, i] = ends[row, pick][some]
            left &= between[row, pick] > apart
            left[row, pick] = False
        return kept

    def _point_back(self, sources: np.ndarray) -> None:
        """Give the neighbours of new nodes edges back to them, pruning where they get too many."""
        ends = self.edges[sources].ravel()
        starts = np.repeat(sources, DEGREE)[ends < self.n]
        ends = ends[ends < self.n]
        near = 2 - 2 * np.einsum("ij,ij->i", self.unit[starts], self.unit[ends])
        order = np.lexsort([near, ends])
        starts, ends = starts[order], ends[order]
        nodes, first = np.unique(ends, return_index=True)
        place = np.arange(len(ends)) - np.repeat(first, np.diff(np.r_[first, len(ends)]))
        # The nearest new nodes compete for a place; farther ones are reached through them.
        fits = place < DEGREE
        fresh = np.full((len(nodes), DEGREE), self.n, np.int32)
        fresh[np.searchsorted(nodes, ends[fits]), place[fits]] = starts[fits]
        both = np.concatenate([self.edges[nodes], fresh], 1)
        apart = 2 - 2 * np.matmul(self.unit[both], self.unit[nodes][:, :, None])[:, :, 0]
        apart[both == self.n] = np.inf
        order = np.argsort(apart, axis=1, kind="stable")
        both, apart = np.take_along_axis(both, order, 1), np.take_along_axis(apart, order, 1)
        full = np.isfinite(apart).sum(1) > DEGREE
        both[full, :DEGREE] = self._diverse(both[full], apart[full])
        self.edges[nodes] = both[:, :DEGREE]

    def _grow(self) -> None:
        """Add all nodes, in batches no larger than the graph so far."""
        order = np.random.default_rng(self.n).permutation(self.n)
        order = np.r_[self.start, order[order != self.start]].astype(np.int32)
        done = 1
        while done < self.n:
            new = order[done:done + min(done, BATCH)]
            self.edges[new] = self._diverse(*self.search(self.unit[new], BUILD_BEAM))
            self._point_back(new)
            done += len(new)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def build_index(vectors: DataFrame, rows: int, most_ids: int = NEIGHBOURS + 1) -> DataFrame:
    """Graph index of usable rows ``id, vector``, stored in the shared folder: one row per distinct vector.

    ``rows`` is their number.  ``ids`` holds the ``most_ids`` smallest ids of
    the vector's rows.
    """
    shards = math.ceil(rows / min(MOST_ROWS, max(1, ROWS_PER_ROOT * math.isqrt(rows)))) if rows else 1
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    nodes = vectors.withColumn("rank", smallest).where(F.col("rank") <= most_ids).groupBy("vector").agg(
        F.array_sort(F.collect_set("id")).alias("ids"))

    def graph(shard: pa.Table) -> pa.Table:
        # In the order of ids, a repeated task builds the same graph.
        shard = shard.take(np.argsort(pc.list_element(shard["ids"], 0).to_numpy(), kind="stable"))
        built = Graph(_matrix(shard["vector"].combine_chunks()))
        edges = pa.array(list(built.edges[:-1]), pa.list_(pa.int32()))
        return pa.table({"shard": shard["shard"], "node": pa.array(np.arange(built.n, dtype=np.int32)),
                         "vector": shard["vector"].cast(pa.list_(shard["vector"].type.value_type)),
                         "ids": shard["ids"].cast(pa.list_(pa.int64())), "edges": edges})

    dealt = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")
    return materialize(dealt.groupBy("shard").applyInArrow(graph, INDEX.format(kind=kind)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Pieces of rows of one shard that are all nodes or all queries."""
    for batch in batches:
        shard, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(shard) != 0) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            for start in range(a, b, BATCH if asks[a] else b - a):
                yield shard[a], asks[a], batch.slice(start, min(b - start, BATCH) if asks[a] else b - a)


class _Shard:
    """One shard's graph with the vectors and ids that its nodes stand for."""

    def __init__(self, pieces: list[pa.RecordBatch]) -> None:
        nodes = pa.Table.from_batches(pieces).combine_chunks()
        self.vectors = _matrix(nodes["vector"].chunk(0))
        self.graph = Graph(self.vectors, _matrix(nodes["edges"].chunk(0)))
        ids = nodes["ids"].chunk(0)
        sizes = np.diff(ids.offsets.to_numpy())
        self.has = np.arange(sizes.max()) < sizes[:, None]
        self.ids = np.zeros(self.has.shape, np.int64)
        self.ids[self.has] = ids.flatten().to_numpy()

    def nearest(self, asked: pa.RecordBatch, k: int, beam: int) -> pa.RecordBatch:
        """The ``k`` best rows for each query, scored with the original vectors in double precision."""
        queries = _matrix(asked["vector"]).astype(np.float64)
        length = np.linalg.norm(queries, axis=1)
        nodes, apart = self.graph.search((queries / length[:, None]).astype(np.float32), beam)
        nodes, real = nodes[:, :2 * k + 2], np.isfinite(apart[:, :2 * k + 2])
        nodes = np.where(real, nodes, 0)
        there = self.vectors[nodes].astype(np.float64)
        score = np.einsum("qnd,qd->qn", there, queries) / (np.linalg.norm(there, axis=2) * length[:, None])
        own = asked["node"].to_numpy()
        ids = self.ids[nodes]
        query, node, copy = np.nonzero(self.has[nodes] & real[:, :, None] & (ids != own[:, None, None]))
        ids, score = ids[query, node, copy], score[query, node]
        order = np.lexsort([ids, -score, query])
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        return pa.RecordBatch.from_arrays(
            [pa.array(own[query[best]]), pa.array(ids[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])


def search(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, beam: int = BEAM) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query ``id, vector``.

    A row is no neighbour of a query with its own id.  Every shard's nodes
    reach a task before the queries, which then stream past its graph.
    """
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    nodes = index.select("shard", F.lit(False).alias("asks"), F.col("node").cast("bigint").alias("node"),
                         "vector", "ids", "edges")
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
        F.col("id").alias("node"), "vector", F.lit(None).cast("array<bigint>").alias("ids"),
        F.lit(None).cast("array<int>").alias("edges"))

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, loaded, at = [], None, None
        for shard, asks, piece in _runs(batches):
            if not asks:
                if shard != at:
                    pieces, loaded, at = [], None, shard
                pieces.append(piece)
            elif shard == at:
                if loaded is None:
                    loaded, pieces = _Shard(pieces), []
                yield loaded.nearest(piece, k, beam)

    found = nodes.union(asked).repartition("shard").sortWithinPartitions("shard", "asks", "node").mapInArrow(
        answers, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                       k: int = NEIGHBOURS, beam: int = BEAM) -> DataFrame:
    """The ``k`` rows of ``vectors`` that a search finds nearest by cosine to each row of ``queries``.

    Rows without an id and vectors that are NULL, zero, hold NULL or non-finite
    components or differ in length from the first one take no part.  Ties go to
    the smaller id.  Repeated rows count once; an id with several vectors is
    as near as its nearest one.  An empty table gives no rows.  Other columns
    are ignored.
    """
    def read(table: DataFrame) -> DataFrame:
        return table.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")).where(
            F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))

    rows, length = usable(read(vectors), "id", "vector")
    asked = read(queries).where(is_finite(F.col("vector")) & (F.size("vector") == length)).distinct()
    return search(build_index(rows, rows.count(), k + 1), asked, k, beam)
