"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it, in order.
An inverted list holds the vectors that have a pivot among their nearest. Two
vectors of a list that share enough pivots are candidates, and their cosine is
then computed. Each pair is looked at in the list of its first shared pivot only,
so links can be counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.tasks import paired_parts, slices, stored
from marketlens.llm.vectors import matrix, usable

PIVOTS = 256, 16384  # fewest and most
EACH = 32  # vectors of the largest label for each pivot
MOST = 2048  # vectors of one part of a list
TOGETHER = 512  # rows compared with all others of a block at once
PAIRS = 1 << 16  # candidates verified at once


def pivots_for(vectors: int) -> int:
    """How many pivots to use for a label of so many vectors.

    They grow with it, so that lists, and with them the pairs looked at for each
    vector, stay as they are until the most pivots are reached.
    """
    count, most = PIVOTS
    while count < most and count * EACH < vectors:
        count *= 2
    return count


@lru_cache(maxsize=8)
def reference_points(size: int, count: int) -> np.ndarray:
    """Random directions, the same for all vectors of a length wherever they are used."""
    points = np.random.default_rng(size).normal(size=(count, size))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, nearest: int, count: int) -> np.ndarray:
    """Numbers of the ``nearest`` of ``count`` pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ reference_points(vectors.shape[1], count).T), axis=1)[:, :nearest]


def shared_pivots(pivots: np.ndarray, pivot: int, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """For some rows against all: the number of shared pivots, and whether ``pivot`` is the first of them."""
    # Only pivots that this list's vectors have are told apart, numbered in their order.
    known, places = np.unique(pivots, return_inverse=True)
    has = np.zeros((len(pivots), -len(known) // 64 * -64), bool)
    np.put_along_axis(has, places.reshape(pivots.shape), True, axis=1)
    words = np.packbits(has, axis=1, bitorder="little").view("<u8")
    before = np.packbits(np.arange(has.shape[1]) < np.searchsorted(known, pivot), bitorder="little").view("<u8")
    count, first = 0, True
    for word, low in zip(words.T, before):
        both = word[rows, None] & word
        count = count + np.bitwise_count(both)
        first = first & (both & low == 0)
    return count, first


def spanning(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected set."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            root[start], reached = start, [start]
            while reached:
                new = np.flatnonzero(links[reached.pop()] & (root < 0))
                root[new] = start
                reached += new.tolist()
    return root


def near_vectors(vectors: DataFrame, least: float = 0.98, nearest: int = 12, shared: int = 4) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Reads vec_id, label and embedding. Returns for every row vec_id, n_links
    (other vectors linked directly), component_id (smallest vec_id reachable)
    and kept (it is that one). A row whose label is null, or whose vector is null,
    zero or has a null or non-finite part, links with nothing; so do vectors of
    different lengths. Equal vectors are compared once and count as often as they
    occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    distinct = (rows.where(usable("embedding") & F.col("label").isNotNull()).groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                .withColumn("size", F.size("embedding")))
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    known_pivots = pivots_for(largest)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            sizes = part.column("size").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = part.filter(pa.array(sizes == size))
                pivots = nearest_pivots(matrix(own.column("embedding")), nearest, known_pivots)
                yield pa.record_batch([*own.columns, pa.array(list(pivots.astype("i4")), pa.list_(pa.int32()))],
                                      names=[*own.schema.names, "pivots"])

    def compare(block: pa.Table) -> pa.Table:
        units, pivots = matrix(block["embedding"]), matrix(block["pivots"]).astype(int)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        part, first, copies = (block[c].to_numpy() for c in ("part", "first", "copies"))
        pivot, across = block["pivot"][0].as_py(), block["low"][0] != block["high"][0]
        links, every = np.zeros((len(units), len(units)), bool), np.arange(len(units))
        for at in range(0, len(units), TOGETHER):
            rows = slice(at, at + TOGETHER)
            count, own = shared_pivots(pivots, pivot, rows)
            candidates = (count >= shared) & own & (every[rows, None] < every)
            if across:
                candidates &= part[rows, None] != part
            one, other = np.nonzero(candidates)
            for low in range(0, len(one), PAIRS):
                a, b = one[low:low + PAIRS] + at, other[low:low + PAIRS]
                near = np.einsum("pd,pd->p", units[a], units[b]) >= least
                links[a[near], b[near]] = True
        links |= links.T
        linked = links.any(axis=1)
        return pa.table({"first": first[linked], "root": first[spanning(links)][linked], "links": (links @ copies)[linked]})

    described = distinct.mapInArrow(describe, distinct.select("*", F.array(F.lit(0)).alias("pivots")).schema)
    lists = described.withColumn("pivot", F.explode("pivots")).withColumn("list", F.struct("label", "size", "pivot"))
    found = stored(paired_parts(stored(lists), "list", "first", MOST).groupBy("list", "low", "high")
                   .applyInArrow(compare, "first long, root long, links long"))
    groups = components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("first").agg(F.sum("links").alias("links"))
    known = (distinct.join(counted, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
