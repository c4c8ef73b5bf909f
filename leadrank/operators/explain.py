"""What each attribute of a customer adds to a model's score, as Shapley values against a typical customer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.operators.ranking import running_totals


def typical_values(rows: DataFrame, frequent: Sequence[str], middle: Sequence[str]) -> dict[str, object]:
    """The most frequent value of each column in ``frequent`` (on ties the smallest), and the lower median of ``middle``.

    The median is the smallest value that at least half of the values do not exceed.  Nulls and NaN are skipped; a column
    without any value gives None.
    """
    columns = [*frequent, *middle]
    text = {c for c, t in rows.select(*columns).dtypes if t == "string"}
    cell = lambda c: F.struct(
        F.lit(c).alias("column"),
        (F.col(c) if c in text else F.lit(None).cast("string")).alias("text"),
        (F.lit(None) if c in text else F.nanvl(F.col(c).cast("double"), F.lit(None))).cast("double").alias("number"),
    )
    values = rows.select(F.explode(F.array(*map(cell, columns))).alias("v")).select("v.*").where("text IS NOT NULL OR number IS NOT NULL")
    counts = values.groupBy("column", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    most = counts.where(F.col("column").isin(*frequent)).groupBy("column").agg(F.min(F.struct(-F.col("n"), "text", "number")).alias("v"))
    upto = running_totals(counts.where(F.col("column").isin(*middle)), [F.col("number").asc()], ["column"], {"upto": F.col("n")})
    half = upto.where(2 * F.col("upto") >= F.col("upto_total")).groupBy("column").agg(F.min("number").alias("number"))
    found = most.select("column", "v.text", "v.number").unionByName(half.withColumn("text", F.lit(None).cast("string"))).collect()
    return dict.fromkeys(columns) | {r["column"]: r["text"] if r["column"] in text else r["number"] for r in found}


def shapley_values(rows: DataFrame, typical: Mapping[str, object], score: Callable[[DataFrame], DataFrame], key: str = "id") -> DataFrame:
    """``key``, score, base_score, and for every attribute in ``typical`` what it adds to the score.

    Attributes are switched from the typical values to the row's own, in every possible order; an attribute's value is the
    mean change at its switch.  All orders only pass through 2^n mixtures of both, so each row is scored once for each of
    them.  ``score`` adds the column score to rows with ``key`` and the attributes.  The values add up to score - base_score.
    """
    names, n = list(typical), len(typical)
    mixture = F.explode(F.sequence(F.lit(0), F.lit(2**n - 1)))
    own = lambda i: F.col("mixture").bitwiseAND(F.lit(1 << i)) != 0
    types = dict(rows.dtypes)
    mixed = rows.select(key, *names, *[F.col(c).alias(f"own_{c}") for c in names], mixture.alias("mixture"))
    mixed = mixed.withColumns({c: F.when(own(i), F.col(c)).otherwise(F.lit(typical[c]).cast(types[c])) for i, c in enumerate(names)})
    scored = score(mixed).select(key, "mixture", "score", *[f"own_{c}" for c in names])

    others = F.bit_count("mixture")
    weight = F.array(*[F.lit(factorial(s) * factorial(n - 1 - s) / factorial(n)) for s in range(n)])

    def added(i: int) -> Column:
        switched = F.element_at(weight, F.when(own(i), others).otherwise(others + 1))
        return F.sum(F.col("score") * F.when(own(i), switched).otherwise(-switched))

    same = lambda c: F.first(f"own_{c}").eqNullSafe(F.lit(typical[c]).cast(types[c]))
    at = lambda m: F.max(F.when(F.col("mixture") == m, F.col("score")))
    # the mixtures of a row lie together, so each task adds them up before the exchange
    total = scored.groupBy(key).agg(
        at(2**n - 1).alias("score"),
        at(0).alias("base_score"),
        *[F.when(same(c), F.lit(0.0)).otherwise(added(i)).alias(c) for i, c in enumerate(names)],
    )
    return total.withColumns({c: F.when(F.col("score").isNotNull(), F.col(c)) for c in names})
