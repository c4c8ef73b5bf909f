"""Reproducible splits, folds and samples.

Every assignment is a function of a seed and the row's key only: rows are
ordered by a seeded hash of the key (the key breaks hash ties), so
repartitioning, row order or unrelated rows never change it beyond what exact
part sizes require.  Folds are dealt with the exact distributed ranking, so
no class or fold is gathered into one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.functions.numeric import seeded_hash
from leadrank.operators.ranking import running_totals
from leadrank.sources.state import stored


def train_validation_split(df: DataFrame, seed: int = 7, validation: float = 0.2, key: str = "id") -> DataFrame:
    """Add ``part`` = 'validation' for exactly ceil(validation * n) rows, else 'train'.

    The validation rows are those first in (hash(seed, key), key) order.  Counts of hashes tell which row is the last of
    them, so the table is written once and never put in order.
    """
    rows = stored(df.withColumn("__h", F.coalesce(seeded_hash(seed, key), F.lit(-1))), "hashed")
    # exact arithmetic, so 0.2 * 15 gives 3, not 4
    quota = math.ceil(rows.count() * Fraction(str(validation)))
    if not quota:
        return rows.withColumn("part", F.lit("train")).drop("__h")
    last, left, near = [], quota, rows
    for by in (F.shiftright("__h", 16), F.col("__h"), F.col(key)):
        for value, count in sorted(near.groupBy(by.alias("value")).agg(F.count(F.lit(1))).collect()):
            if count >= left:
                break
            left -= count
        last.append(value)
        near = near.where(by.eqNullSafe(F.lit(value)))
    if left < count:  # rows with one key lie on both sides of the limit
        rows = running_totals(rows, [F.col("__h").asc(), F.col(key).asc()], rank_col="__r", totals=False)
        inside = F.col("__r") <= quota
    else:
        inside = (F.col("__h") < last[1]) | (F.col("__h") == last[1]) & F.coalesce(F.col(key) <= F.lit(last[2]), F.lit(True))
    return rows.withColumn("part", F.when(inside, "validation").otherwise("train")).drop("__h", "__r")


def stratified_folds(df: DataFrame, folds: int = 5, seed: int = 7, label: str = "response", key: str = "id") -> DataFrame:
    """Add ``fold`` in 0..folds-1 so that within each label value fold sizes differ by at most one."""
    hashed = df.withColumn("__h", seeded_hash(seed, key))
    ranked = running_totals(hashed, [F.col("__h").asc(), F.col(key).asc()], [label], {}, rank_col="__r", totals=False)
    return ranked.withColumn("fold", F.pmod(F.col("__r") - 1, F.lit(folds)).cast("int")).drop("__h", "__r")


def repeated_stratified_folds(
    df: DataFrame, folds: int = 10, repeats: int = 3, seed: int = 1, label: str = "response", key: str = "id"
) -> DataFrame:
    """One row per (row, repeat) with a stratified ``fold``; each repeat hashes with its own number."""
    rep = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    rep = rep.withColumn("repeat", F.col("repeat").cast("int"))
    salted = F.concat(F.col("repeat").cast("string"), F.lit(":"), F.col(key).cast("string"))
    hashed = rep.withColumn("__h", seeded_hash(seed, salted))
    ranked = running_totals(
        hashed, [F.col("__h").asc(), F.col(key).asc()], ["repeat", label], {}, rank_col="__r", totals=False
    )
    return ranked.withColumn("fold", F.pmod(F.col("__r") - 1, F.lit(folds)).cast("int")).drop("__h", "__r")


def with_repeated_folds(
    df: DataFrame, folds: int = 10, repeats: int = 3, seed: int = 1, label: str = "response", key: str = "id"
) -> DataFrame:
    """The folds of ``repeated_stratified_folds`` beside each row: ``fold_0`` for the first repeat, and so on.

    Only keys and labels are repeated and put in order; the other columns stay single.  Keys are unique.
    """
    dealt = repeated_stratified_folds(df.select(key, label), folds, repeats, seed, label, key)
    own = [F.max(F.when(F.col("repeat") == r, F.col("fold"))).alias(f"fold_{r}") for r in range(repeats)]
    dealt = dealt.groupBy(F.col(key).alias("__key")).agg(*own)
    return df.join(dealt, F.col(key).eqNullSafe(F.col("__key"))).drop("__key")


def sample_rows(df: DataFrame, n: int, seed: int = 7, key: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the first in seeded-hash order."""
    return df.withColumn("__h", seeded_hash(seed, key)).orderBy("__h", key).limit(n).drop("__h")
