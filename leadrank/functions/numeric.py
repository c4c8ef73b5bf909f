"""Numeric helpers: NaN handling, safe ratios, right-closed bands and a portable hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """Double column with NaN turned into SQL NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when either side is null or the divisor is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def right_closed_band(c: Column | str, start: int, stop: int, step: int) -> tuple[Column, Column]:
    """Band bounds ``(lo, hi]`` for edges start, start+step, ..., stop.

    Values at or below ``start`` or above ``stop`` fall in no band (null).
    """
    c = F.col(c) if isinstance(c, str) else c
    inside = (c > start) & (c <= stop)
    lo = F.when(inside, F.lit(start) + (F.ceil((c - start) / F.lit(step)) - 1) * step)
    lo = lo.cast("long")
    return lo, (lo + step).cast("long")


def band_label(lo: Column, hi: Column) -> Column:
    """Text label of a right-closed band, e.g. '(20, 25]'."""
    return F.when(lo.isNotNull(), F.concat(F.lit("("), lo.cast("string"), F.lit(", "), hi.cast("string"), F.lit("]")))


def seeded_hash(seed: int | str, key: Column | str) -> Column:
    """A reproducible 32-bit hash of ``seed:key``: the first 8 hex digits of the md5.

    It depends only on the seed and the key, never on partitioning or row order,
    and other engines can recompute it, which makes samples and splits checkable.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def bin_index(x: Column, edges: list[float]) -> Column:
    """The number of cut points that ``x`` lies above."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return total
