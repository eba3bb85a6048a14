"""Approximate nearest neighbours by robust-pruned directed graphs, one per shard.

A shard holds a bounded number of vectors. As every query visits every shard, there
are only as many as can be built at once, until memory asks for more. For each vector a greedy search through
the graph so far proposes neighbours; pruning keeps the nearest and drops those
that a kept one is clearly closer to, so that edges lead in different directions.
A query walks each shard's graph with a beam of the best vectors seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tasks import lowest_per_key, slices, stored
from marketlens.llm.vectors import matrix, usable

SHARD = 8192  # vectors of one graph, while there are tasks for more graphs
LARGEST = 65536  # vectors of one graph that fit into a task's memory
DEGREE = 32  # edges of a vector
RELAXED = 1.2  # how much closer a kept neighbour must be to make another one needless
TOGETHER = 512  # searches made at once
STEP = 4  # vectors of the beam that a search goes on from at once


class Graph:
    """A graph over the rows of ``vectors`` for searches by largest inner product."""

    def __init__(self, vectors: np.ndarray, beam: int = 64):
        square = (vectors ** 2).sum(axis=1)
        # One more coordinate gives all vectors the same norm; then the nearest has the largest inner product.
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)
        self.square = square.max()
        n = len(vectors)
        random = np.random.default_rng(n)
        self.edges = random.integers(0, n, (n, min(DEGREE, n)))
        self.entry = int((self.points @ self.points.mean(axis=0)).argmax())
        order = random.permutation(n)
        for at in range(0, n, TOGETHER):
            rows = order[at:at + TOGETHER]
            found = np.column_stack([self.walk(self.points[rows], beam), self.edges[rows]])
            self.edges[rows] = self.prune(rows, found)
            self.link_back(rows)

    def walk(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The best ``beam`` rows that a greedy search from the entry sees for each query, best first; -1 fills up."""
        count, n = len(queries), len(self.points)
        seen = np.zeros((count, n + 1), bool)
        seen[:, [self.entry, n]] = True
        ids = np.full((count, beam), -1)
        score = np.full((count, beam), -np.inf, np.float32)
        ids[:, 0], score[:, 0] = self.entry, queries @ self.points[self.entry]
        fresh = ids >= 0
        while len(active := np.flatnonzero(fresh.any(axis=1))):
            rank = np.argsort(~fresh[active], axis=1, kind="stable")[:, :STEP]
            go = np.where(np.take_along_axis(fresh[active], rank, 1), np.take_along_axis(ids[active], rank, 1), -1)
            fresh[active[:, None], rank] = False
            near = np.where(go[:, :, None] >= 0, self.edges[go], n).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = n
            near[seen[active[:, None], near]] = n
            seen[active[:, None], near] = True
            new = np.einsum("qnd,qd->qn", self.points[np.minimum(near, n - 1)], queries[active])
            new[near == n] = -np.inf
            all_scores = np.concatenate([score[active], new], axis=1)
            best = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            score[active] = np.take_along_axis(all_scores, best, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), best, 1)
            fresh[active] = np.take_along_axis(np.concatenate([fresh[active], near < n], axis=1), best, 1)
            ids[score == -np.inf] = -1
        return ids

    def prune(self, rows: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of the rows found for each row, nearest first; the nearest is repeated to fill up."""
        points = self.points[found]
        # All points have the same norm, so inner products give the squared distances.
        between = 2 * (self.square - points @ points.transpose(0, 2, 1))
        far = 2 * (self.square - np.einsum("rnd,rd->rn", points, self.points[rows]))
        far[(found < 0) | (found == rows[:, None])] = np.inf
        kept = np.empty((len(rows), self.edges.shape[1]), int)
        every = np.arange(len(rows))
        for i in range(kept.shape[1]):
            best = far.argmin(axis=1)
            left = far[every, best] < np.inf
            kept[:, i] = np.where(left, found[every, best], kept[:, 0] if i else rows)
            far[(RELAXED ** 2 * between[every, best] <= far) & left[:, None]] = np.inf
            far[every, best] = np.inf
        return kept

    def link_back(self, rows: np.ndarray) -> None:
        """Let the new neighbours of ``rows`` know them too, and prune those neighbours' edges again."""
        to, back = self.edges[rows].ravel(), np.repeat(rows, self.edges.shape[1])
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        targets, start, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(start, count)
        for low in range(0, int(count.max()), 2 * DEGREE):
            some = np.flatnonzero(count > low)
            new = np.full((len(targets), 2 * DEGREE), -1)
            use = (place >= low) & (place < low + 2 * DEGREE)
            new[np.repeat(np.arange(len(targets)), count)[use], place[use] - low] = back[use]
            for at in range(0, len(some), TOGETHER):
                part = some[at:at + TOGETHER]
                own = targets[part]
                self.edges[own] = self.prune(own, np.column_stack([self.edges[own], new[part]]))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Rows with a large inner product with each query, best first; -1 fills up."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        return np.concatenate([self.walk(queries[at:at + TOGETHER], beam) for at in range(0, len(queries), TOGETHER)])


def runs(batch: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted batch wherever one of the columns changes."""
    values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])
    cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 160) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have vec_id and embedding; a query is no candidate for itself.
    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero or have a
    null or non-finite part take no part, and a query sees only vectors of its own
    length. Equal vectors stand in the graph once, with the ``k + 1`` smallest ids,
    since no others can be among the nearest.
    """
    own = vectors.where(usable("embedding")).select(F.col("vec_id").cast("long"), "embedding")
    distinct = stored(lowest_per_key(own, "embedding", "vec_id", k + 1)
                      .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .withColumn("size", F.size("embedding")))
    at_once = F.least(F.ceil(F.count("*") / SHARD), F.lit(vectors.sparkSession.sparkContext.defaultParallelism))
    sizes = distinct.groupBy("size").agg(F.greatest(at_once, F.ceil(F.count("*") / LARGEST)).cast("int").alias("shards"))
    dealt = distinct.join(sizes, "size").select(
        "size", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int").alias("shard"), F.lit(0).alias("query"),
        "ids", "embedding")
    asked = (queries.where(usable("embedding")).withColumn("size", F.size("embedding")).join(sizes, "size").select(
        "size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.lit(1).alias("query"),
        F.array(F.col("vec_id").cast("long")).alias("ids"), "embedding"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, ids, parts, shard = None, [], [], None
        for part in (one for batch in slices(batches, 1024) for one in runs(batch, ["size", "shard", "query"])):
            if not part.column("query")[0].as_py():
                here = part.column("size")[0], part.column("shard")[0]
                if here != shard:
                    graph, ids, parts, shard = None, [], [], here
                parts.append(matrix(part.column("embedding")))
                ids += part.column("ids").to_pylist()
                continue
            if graph is None:
                parts = [np.concatenate(parts)]
                graph = Graph(parts[0])
            yield answers(part, graph, parts[0], ids)

    def answers(part: pa.RecordBatch, graph: Graph, points: np.ndarray, ids: list[list[int]]) -> pa.RecordBatch:
        asked = matrix(part.column("embedding"))
        found = graph.search(asked, max(beam, k + 1))
        exact = np.where(found >= 0, np.einsum("qd,qnd->qn", asked, points[found]), -np.inf)
        smallest = np.array([i[0] for i in ids])[found]
        best = np.lexsort((smallest, -exact), axis=1)[:, :k + 1]  # by double precision, ties to the smaller id
        found, exact = np.take_along_axis(found, best, 1), np.take_along_axis(exact, best, 1)
        query, place = np.nonzero(found >= 0)
        row, score = found[query, place], exact[query, place]
        many = np.array([len(ids[r]) for r in row], int)
        query_id = np.array([q[0] for q in part.column("ids").to_pylist()])[query]
        out = np.repeat(query_id, many), np.array([i for r in row for i in ids[r]], int), np.repeat(score, many)
        other = out[0] != out[1]
        return pa.record_batch([pa.array(c[other]) for c in out], names=["query_id", "vec_id", "score"])

    graphs = max(1, sizes.agg(F.sum("shards")).first()[0] or 0)
    task = F.pmod(F.col("shard") + F.col("size"), F.lit(graphs)).cast("int")  # a task for each shard
    found = (dealt.unionByName(asked).repartitionById(graphs, task).sortWithinPartitions("size", "shard", "query", "ids")
             .mapInArrow(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
