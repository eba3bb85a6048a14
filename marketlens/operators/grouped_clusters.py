"""Principal components and k-means for several groups of rows, fitted side by side.

Every pass over the rows serves all groups: tasks add up small matrices for each
group that they meet, and Spark sums them. The number of passes doesn't depend on
the number of groups, and only sums, components and centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Models = dict[str, np.ndarray]
SAMPLE = 2000  # rows of each group, more or less, that the first centres are chosen from
STARTS = 5
MOST_PASSES = 300
DIGITS = 9  # centres are rounded, so that the order in which sums are added doesn't matter


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Each group of a batch with its rows' positions and values."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)
            groups = batch.column("name").dictionary_encode()
            for at, name in enumerate(groups.dictionary.to_pylist()):
                rows = np.flatnonzero(groups.indices.to_numpy() == at)
                yield name, rows, values[rows]


def _sums(rows: DataFrame, width: int, measure: Callable[[str, np.ndarray], np.ndarray]) -> Models:
    """For each group, the sum of the matrices (``width`` columns) that ``measure`` makes of its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Models = {}
        for name, _, values in _blocks(batches):
            found[name] = measure(name, values) + found.get(name, 0.0)
        for name, total in found.items():
            yield pa.record_batch([pa.array([name] * len(total)), pa.array(range(len(total)), pa.int32()),
                                   pa.array(total.tolist(), pa.list_(pa.float64()))], names=["name", "line", "sums"])

    lines = (rows.select("name", "values").mapInArrow(run, "name string, line int, sums array<double>")
             .groupBy("name", "line").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).collect())
    totals: dict[str, list] = {}
    for name, _, *sums in sorted(lines):
        totals.setdefault(name, []).append(sums)
    return {name: np.array(found) for name, found in totals.items()}


def fit_components(rows: DataFrame, width: int, most: int) -> tuple[dict[str, int], Models]:
    """Centred, unscaled principal components of each group of ``rows`` (name, values).

    Returns each group's number of rows, and a matrix that takes the values and a
    one to the scores on at most ``most`` components.
    """
    def products(_: str, values: np.ndarray) -> np.ndarray:
        values = np.column_stack([values, np.ones(len(values))])
        return values.T @ values

    sizes, models = {}, {}
    for name, total in _sums(rows, width + 1, products).items():
        size = sizes[name] = int(total[-1, -1])
        mean = total[-1, :-1] / size
        _, vectors = np.linalg.eigh(total[:-1, :-1] / size - np.outer(mean, mean))
        kept = vectors[:, ::-1][:, :most]
        models[name] = np.vstack([kept, -mean @ kept])
    return sizes, models


def project(rows: DataFrame, models: Models) -> DataFrame:
    """``rows`` with ``values`` replaced by their scores on the group's components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(batch.num_rows, object)
            for name, at, values in _blocks([batch]):
                for row, line in zip(at, values @ models[name][:-1] + models[name][-1]):
                    scores[row] = line
            yield batch.set_column(batch.schema.get_field_index("values"), "values", pa.array(scores, pa.list_(pa.float64())))

    return rows.mapInArrow(run, rows.schema)


def nearest(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of each row's nearest centre, the lower one on ties."""
    return ((values[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


def _totals(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum of the rows nearest each centre, and in the last column their number."""
    mine = np.arange(len(centres))[:, None] == nearest(values, centres)
    return mine.astype(float) @ np.column_stack([values, np.ones(len(values))])


def _moved(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Centres moved to the mean of their rows; those without rows stay."""
    used = totals[:, -1:] > 0
    return np.where(used, np.round(totals[:, :-1] / np.where(used, totals[:, -1:], 1), DIGITS), centres)


def first_centres(values: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Centres fitted to a sample: the best of a few k-means++ starts. Fewer than ``k`` if rows are alike."""
    best, least = values[:1], np.inf
    for _ in range(STARTS):
        centres = values[random.integers(len(values))][None]
        while len(centres) < k:
            far = ((values[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1)
            if far.sum() < 10.0 ** -DIGITS:
                break
            centres = np.vstack([centres, values[random.choice(len(values), p=far / far.sum())]])
        for _ in range(MOST_PASSES):
            before, centres = centres, _moved(centres, _totals(values, centres))
            if np.array_equal(before, centres):
                break
        error = ((values - centres[nearest(values, centres)]) ** 2).sum()
        if error < least:
            best, least = centres, error
    return best


def fit_centres(rows: DataFrame, sizes: dict[str, int], key: str, k: int, seed: int) -> Models:
    """k-means centres of each group of ``rows`` (key, name, values).

    The first centres come from a sample of about ``SAMPLE`` rows of each group,
    chosen by the hash of ``key``. They then move over all rows until they rest.
    """
    share = F.create_map(*[F.lit(x) for name, size in sizes.items() for x in (name, SAMPLE / size)])
    drawn = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) < F.element_at(share, F.col("name")) * float(1 << 30)
    sample: dict[str, list] = {}
    for _, name, values in sorted(rows.where(drawn).select(key, "name", "values").collect()):
        sample.setdefault(name, []).append(values)
    centres = {name: first_centres(np.array(values), k, np.random.default_rng(seed)) for name, values in sample.items()}
    moving = dict(centres)
    for _ in range(MOST_PASSES):
        if not moving:
            break

        def measure(name: str, values: np.ndarray, at: Models = moving) -> np.ndarray:
            return _totals(values, at[name])

        width = next(iter(moving.values())).shape[1]
        totals = _sums(rows.where(F.col("name").isin(list(moving))), width + 1, measure)
        found = {name: _moved(c, totals[name]) for name, c in moving.items()}
        moving = {name: c for name, c in found.items() if not np.array_equal(c, centres[name])}
        centres |= found
    return centres


def label(rows: DataFrame, centres: Models) -> DataFrame:
    """``rows`` with ``cluster``, the nearest of the group's centres, in place of ``values``."""
    schema = rows.drop("values").schema.add("cluster", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.int32)
            for name, at, values in _blocks([batch]):
                found[at] = nearest(values, centres[name])
            yield pa.record_batch([*[batch.column(c) for c in schema.names[:-1]], pa.array(found)], names=schema.names)

    return rows.mapInArrow(run, schema)
