"""How far two samples of the same attributes lie apart, from counts per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.functions.numeric import nan_to_null
from leadrank.operators.ranking import running_totals


def side_counts(base: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of both samples per (attribute, value).

    Text values are in ``label`` and all others in ``number``; both are null for missing values (null or NaN), which
    every attribute has a row for.  ``base`` and ``other`` are the counts.
    """
    types = dict(base.dtypes)

    def values(df: DataFrame, side: str) -> DataFrame:
        pairs = []
        for c in columns:
            text = types[c] == "string"
            number = F.lit(None).cast("double") if text else nan_to_null(F.col(c).cast("double"))
            label = F.col(c) if text else F.lit(None).cast("string")
            pairs.append(F.struct(F.lit(c).alias("attribute"), number.alias("number"), label.alias("label")))
        counts = [F.lit(int(side == name)).cast("long").alias(name) for name in ("base", "other")]
        return df.select(F.inline(F.array(*pairs)), *counts)

    every = base.sparkSession.createDataFrame([(c,) for c in columns], "attribute string").selectExpr(
        "attribute", "cast(null as double) number", "cast(null as string) label", "0L base", "0L other"
    )
    rows = values(base, "base").unionByName(values(other, "other")).unionByName(every)
    return rows.groupBy("attribute", "number", "label").agg(F.sum("base").alias("base"), F.sum("other").alias("other"))


def compare_sides(counts: DataFrame) -> DataFrame:
    """One row per attribute of ``side_counts``.

    ``base_rows``, ``other_rows``, ``base_missing``, ``other_missing``; ``unseen``, the other side's rows whose value the
    base lacks; ``step``, the largest difference between the two cumulative distributions; and ``share``, half the sum of
    the differences between the values' shares.  Both distances are null when a side has no values.
    """
    known = F.col("number").isNotNull() | F.col("label").isNotNull()
    split = counts.select(
        "attribute",
        "number",
        "label",
        *[F.when(known, F.col(c)).otherwise(0).alias(c) for c in ("base", "other")],
        *[F.when(known, 0).otherwise(F.col(c)).cast("long").alias(f"{c}_null") for c in ("base", "other")],
    )
    order = [F.col("number").asc_nulls_first(), F.col("label").asc_nulls_first()]
    run = running_totals(split, order, ["attribute"], {"base_upto": F.col("base"), "other_upto": F.col("other")})

    def part(count: str, side: str):
        return F.col(count) / F.nullif(F.col(f"{side}_upto_total"), F.lit(0))

    return run.groupBy("attribute").agg(
        F.max("base_upto_total").alias("base_rows"),
        F.sum("base_null").alias("base_missing"),
        F.max("other_upto_total").alias("other_rows"),
        F.sum("other_null").alias("other_missing"),
        F.sum(F.when(F.col("base") == 0, F.col("other")).otherwise(0)).alias("unseen"),
        F.max(F.abs(part("base_upto", "base") - part("other_upto", "other"))).alias("step"),
        (F.sum(F.abs(part("base", "base") - part("other", "other"))) / 2).alias("share"),
    )
