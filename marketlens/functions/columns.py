"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_or_zero(c: Column | str, dtype: str | None = None) -> Column:
    """SUM that skips nulls and gives 0 for a group holding only nulls."""
    total = F.sum(_col(c))
    if dtype:
        return F.coalesce(total, F.lit(0).cast(dtype)).cast(dtype)
    return F.coalesce(total, F.lit(0))


def strip_prefix(c: Column | str, n: int = 6) -> Column:
    """Drop the first ``n`` characters; shorter text becomes empty, null stays null."""
    return F.substr(_col(c), F.lit(n + 1))


def day_from_file_name(c: Column | str) -> Column:
    """The ``yyyymmdd`` date embedded in a landed file name, else null."""
    digits = F.regexp_extract(_col(c), r"(\d{8})", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def first_non_null(*cols: Column | str) -> Column:
    return F.coalesce(*[_col(c) for c in cols])


def null_safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 or either side is null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


def sum_or_zero(value: Column | str, kind: str) -> Column:
    """Sum as type ``kind``, 0 where there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def safe_ratio(num: Column | str, den: Column | str, on_zero: float = 0.0) -> Column:
    """num / den as a double; ``on_zero`` when den is 0 (covers x/0 and 0/0)."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d == 0, F.lit(on_zero)).otherwise(n / d)


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` places, after scaling by 10**digits.

    This is the rounding of NumPy and pandas (0.125 -> 0.12, 0.545 -> 0.55 because
    0.545 * 100 is just above 54.5); SQL ROUND rounds half up instead.
    """
    scale = float(10 ** digits)
    scaled = _col(c).cast("double") * F.lit(scale)
    return F.rint(scaled) / F.lit(scale) if digits else F.rint(scaled)


def clamp(c: Column | str, lo: Column | float | None = None, hi: Column | float | None = None) -> Column:
    """Clip to [lo, hi]; a null value stays null (unlike greatest/least, which skip nulls)."""
    x = _col(c)
    out = x
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(x.isNull(), None).when(x < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(x.isNull(), None).when(out > hi_c, hi_c).otherwise(out)
    return out


def signed_power(c: Column | str, p: float = 0.33) -> Column:
    """sign(x) * |x| ** p, keeping the sign of negative values."""
    x = _col(c).cast("double")
    return F.signum(x) * F.pow(F.abs(x), F.lit(p))


def nps_class(score: Column | str) -> Column:
    """0-6 Detractor, 7-8 Passive, 9-10 Promoter; anything else null."""
    s = _col(score)
    return (F.when(s.between(0, 6), "Detractor")
            .when(s.between(7, 8), "Passive")
            .when(s.between(9, 10), "Promoter"))


def to_snake(value: str) -> str:
    """Lower-case text with every run of other characters replaced by '_'."""
    return re.sub(r"[^a-z0-9]+", "_", value.lower()).strip("_")
