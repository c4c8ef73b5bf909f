"""Label normalisation and the fixed encodings of the customer attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical labels of the three categorical attributes.
GENDER_LABELS = ("Male", "Female")
VEHICLE_AGE_LABELS = ("< 1 Year", "1-2 Year", "> 2 Years")
DAMAGE_LABELS = ("Yes", "No")

# Fixed numeric codes: gender Female 1 / Male 0, damage Yes 1 / No 0,
# vehicle age 1, 2, 3 from the newest to the oldest vehicle.
GENDER_CODES = {"Female": 1, "Male": 0}
DAMAGE_CODES = {"Yes": 1, "No": 0}
VEHICLE_AGE_CODES = {"< 1 Year": 1, "1-2 Year": 2, "> 2 Years": 3}


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _match(key: Column, labels: tuple[str, ...], fold) -> Column:
    """Map ``key`` onto the label whose folded form equals it; anything else is null."""
    expr = None
    for label in labels:
        cond = key == F.lit(fold(label))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def normalize_gender(c: Column | str) -> Column:
    """'Male' or 'Female' after trimming and ignoring case; other labels become null."""
    c = F.col(c) if isinstance(c, str) else c
    return _match(F.lower(_strip(c)), GENDER_LABELS, str.lower)


def normalize_damage(c: Column | str) -> Column:
    """'Yes' or 'No' after trimming and ignoring case; other labels become null."""
    c = F.col(c) if isinstance(c, str) else c
    return _match(F.lower(_strip(c)), DAMAGE_LABELS, str.lower)


def normalize_vehicle_age(c: Column | str) -> Column:
    """One of the three vehicle-age labels, ignoring case and all white space."""
    c = F.col(c) if isinstance(c, str) else c

    def fold(s: str) -> str:
        return "".join(s.split()).lower()

    return _match(F.lower(F.regexp_replace(c, r"\s+", "")), VEHICLE_AGE_LABELS, fold)


def encode(c: Column | str, codes: dict[str, int]) -> Column:
    """Replace a canonical label by its integer code; unmapped labels give null."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, code in codes.items():
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def decode(c: Column | str, codes: dict[str, int]) -> Column:
    """The canonical label of an integer code; the reverse of ``encode``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, code in codes.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
