"""Compress vectors to short codes: one codebook entry for each part of a vector.

Components become whole numbers, so every distance is exact. The codebooks are
fitted by Lloyd's rounds over all vectors with active entries: only entries that
the last round moved are active. A part whose assigned entry stayed still has
that entry's distance stored, and no other entry at rest can have become nearer;
it is compared with the active entries alone. Other parts are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tasks import Latest, slices

SCALE = 4096
LARGEST = 1 << 28  # largest whole component whose squared distances fit into 64 bits, summed over 32 components
ROWS = 4096  # vectors compared at a time


class Compressed(NamedTuple):
    rows: DataFrame
    codebooks: np.ndarray  # parts x entries x components of a part


def numbers(column: pa.Array, kind: str) -> np.ndarray:
    """Binary cells of equal length as the rows of an integer matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def cells(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], pa.binary())


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``parts`` to each of ``entries``."""
    found = np.zeros((len(parts), len(entries)), np.int64)
    for at in range(parts.shape[1]):
        found += (parts[:, at, None] - entries[None, :, at]) ** 2
    return found


def assign(parts: np.ndarray, entries: np.ndarray, active: np.ndarray, code: np.ndarray,
           far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and its squared distance for each row, the lower entry on ties.

    ``code`` and ``far`` are those of the round before, ``active`` tells which
    entries have moved since. With all entries active, neither is read.
    """
    code, far = code.copy(), far.copy()
    moved = active[code]
    if moved.any():
        every = distances(parts[moved], entries)
        code[moved] = every.argmin(axis=1)
        far[moved] = every.min(axis=1)
    still, ids = ~moved, np.flatnonzero(active)
    if still.any() and len(ids):
        some = distances(parts[still], entries[ids])
        best, near = ids[some.argmin(axis=1)], some.min(axis=1)
        better = (near < far[still]) | ((near == far[still]) & (best < code[still]))
        code[still] = np.where(better, best, code[still])
        far[still] = np.where(better, near, far[still])
    return code, far


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Keep vec_id and label; ``parts`` holds the whole components, codes and distances start at 0."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ROWS):
            column = part.column(2)
            sizes = np.unique(np.diff(column.offsets.to_numpy()))
            if len(sizes) > 1:
                raise ValueError("all vectors must have the same length")
            values = np.floor(SCALE * column.flatten().to_numpy()).reshape(len(column), -1)
            if np.abs(values).max(initial=0) > LARGEST:
                raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
            yield pa.record_batch([part.column(0), part.column(1), cells(values.astype("<i4"))],
                                  names=["vec_id", "label", "parts"])

    return rows.mapInArrow(run, rows.select("vec_id", "label").schema.add("parts", "binary"))


def assigned(rows: DataFrame, codebooks: np.ndarray, active: np.ndarray) -> DataFrame:
    """``rows`` with ``codes`` (a byte for each part) and ``far`` (its squared distance) brought up to date."""
    schema = rows.select("vec_id", "label", "parts").schema.add("codes", "binary").add("far", "binary")
    count, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            parts = numbers(batch.column(2), "<i4").astype(np.int64).reshape(-1, count, width)
            if batch.num_columns > 3:
                codes, far = numbers(batch.column(3), "u1"), numbers(batch.column(4), "<i8")
            else:
                codes, far = np.zeros((len(parts), count), np.uint8), np.zeros((len(parts), count), np.int64)
            found = [assign(parts[:, i], codebooks[i], active[i], codes[:, i], far[:, i]) for i in range(count)]
            yield pa.record_batch([*batch.columns[:3], cells(np.stack([c for c, _ in found], axis=1).astype("u1")),
                                   cells(np.stack([f for _, f in found], axis=1).astype("<i8"))], names=schema.names)

    return rows.mapInArrow(run, schema)


def moved_codebooks(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of the mean of its parts; unused entries stay."""
    count, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count * entries, width + 1), np.int64)
        for batch in slices(batches, ROWS):
            parts = numbers(batch.column(0), "<i4").astype(np.int64).reshape(-1, count, width)
            at = numbers(batch.column(1), "u1") + entries * np.arange(count)
            np.add.at(sums[:, :width], at, parts)
            np.add.at(sums[:, width], at, 1)
        used = np.flatnonzero(sums[:, width])
        yield pa.record_batch([pa.array(used), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=["entry", "sums"])

    totals = (rows.select("parts", "codes").mapInArrow(run, "entry long, sums array<long>")
              .groupBy("entry").agg(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width + 1)]))
    moved = codebooks.reshape(-1, width).copy()
    for entry, *sums, used in totals.collect():  # at most one row for each entry
        moved[entry] = [int(s) // int(used) for s in sums]
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Compressed:
    """Fit codebooks to ``vectors`` (vec_id, embedding, label) and give every vector its codes.

    Each component becomes floor(4096 x), and a vector is cut into equal parts.
    The codebooks start as the vectors with the smallest vec_ids. Returns vec_id,
    label, ``codes`` (a byte for each part) and ``error`` (the squared distances
    added up), with the codebooks.

    Vectors that are null or hold null or non-finite components are left out.
    Repeated rows each get their codes. Fewer vectors than entries make smaller
    codebooks, and an empty table gives an empty result and empty codebooks.
    Vectors of unequal length, a length that the parts don't divide, and
    components beyond 65,536 raise an error. Other columns are not read.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    latest = Latest()
    rows = latest.store(whole_vectors(vectors))
    first = [np.frombuffer(r.parts, "<i4") for r in rows.orderBy("vec_id", "parts").select("parts").limit(entries).collect()]
    size = len(first[0]) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    active = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds if first else 0):
        rows = latest.store(assigned(rows, codebooks, active))
        moved = moved_codebooks(rows, codebooks)
        active, codebooks = (moved != codebooks).any(axis=2), moved
        if not active.any():
            break  # later rounds would change nothing
    done = assigned(rows, codebooks, active) if first else rows.selectExpr("*", "parts codes", "parts far")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            yield pa.record_batch([*batch.columns[:3], pa.array(numbers(batch.column(3), "<i8").sum(axis=1))],
                                  names=["vec_id", "label", "codes", "error"])

    done = done.select("vec_id", "label", "codes", "far")
    return Compressed(done.mapInArrow(total, done.drop("far").schema.add("error", "long")), codebooks)
