"""Relational building blocks written as DataFrame plans.

Per-key selection is done with aggregates over structs rather than
``row_number`` windows wherever the semantics allow: an aggregate combines
partially on the map side, so a key holding a third of all rows still
spreads over every task instead of landing in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the result does
    not depend on partitioning. Implemented as ``max(struct(order, rest))``.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any grouping key (what a pandas group-by does)."""
    return df.dropna(subset=list(keys))


def group_sums(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Sum each measure per group; nulls add nothing and an all-null group gives 0.

    ``measures`` maps a column to its output type (``BIGINT``, ``DECIMAL(28,2)``...).
    """
    aggs = [F.coalesce(F.sum(c), F.lit(0).cast(t)).cast(t).alias(c) for c, t in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def seeded_order_key(key: Column | str, seed: int) -> Column:
    """A pseudo-random but reproducible sort key: a hash of the seed and the row key.

    It depends only on the key text and the seed, never on partitioning or
    row order, so a split built on it is the same on every run.
    """
    col = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), col.cast("string"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row that sorts first on ``order``
    (ascending expressions; see :func:`descending_time` and :func:`nulls_last`).

    A grouped ``min`` over a struct: it combines on the map side, so one key
    holding a large share of the rows never lands whole in a single task.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in payload])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def nulls_last(c: Column | str) -> Column:
    """Sort key putting null values after every other value."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull()


def descending_time(c: Column | str) -> Column:
    """Ascending sort key ordering timestamps from latest down (null stays null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lit(0) - F.unix_micros(col.cast("timestamp"))


def descending_number(c: Column | str) -> Column:
    """Ascending sort key ordering numbers from largest down."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lit(0) - col


def descending_date(c: Column | str) -> Column:
    """Ascending sort key ordering dates from latest down."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lit(0) - F.unix_date(col)
