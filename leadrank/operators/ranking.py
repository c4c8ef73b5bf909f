"""Exact global ranking and running sums without a single-task window.

A window with no partition key, or one keyed by a handful of models, sends all
of a group's rows through one task.  Instead the rows are range-partitioned on
the full sort key (group columns, then the order, which must end in a unique
tie-breaker such as ``id``), so every task holds one contiguous slice of the
global order and heavy ties are spread by the tie-breaker.  The slices are
written, because the sampled range bounds must not change between the two
reads that follow; a small table of per-slice counts and sums is prefix-summed
and joined back, and a window inside each slice adds those offsets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.session import shuffle_partitions
from leadrank.sources.state import stored

_PID = "__slice"
#: Rows that one task sorts, about; larger tables are cut into more slices.
SLICE_ROWS = 1_000_000


def slices(spark: SparkSession, rows: int) -> int:
    """Into how many parts to deal so many rows: the session's usual number, or more where parts would grow too large."""
    return max(shuffle_partitions(spark), math.ceil(rows / SLICE_ROWS))


def dealt(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """Deal the rows of ``df``, about so many, out to tasks by some columns.

    The parts of a large table get a fixed number.  Otherwise Spark merges them until they are large in bytes, and since
    rows of a few numbers pack well, one task would then hold more and more of them as the table grows.
    """
    return df.repartition(slices(df.sparkSession, rows), *by) if rows > SLICE_ROWS else df.repartition(*by)


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    rank_col: str = "rank",
    totals: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` and running ``sums`` within ``partition_by`` groups.

    ``order`` lists the sort expressions (``F.desc('score')``, ``F.asc('id')``)
    and must order rows uniquely within a group.  For every name in ``sums`` the
    output has the running total of that expression up to and including the
    row; with ``totals`` it also has ``rows_total`` and ``<name>_total``, the
    group's whole count and sums.
    """
    spark = df.sparkSession
    sums = dict(sums or {})
    groups = list(partition_by)

    staged = df.withColumns({f"__v_{k}": v for k, v in sums.items()}) if sums else df
    staged = stored(staged, "unordered")
    rows = staged.count()
    n = num_partitions or slices(spark, rows)
    key = [F.col(c).asc_nulls_first() for c in groups] + list(order)
    sliced = stored(staged.repartitionByRange(n, *key).withColumn(_PID, F.spark_partition_id()), "slices")

    stats = sliced.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in sums]
    )
    spec = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = spec.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__o_rank")]
    offsets += [F.coalesce(F.sum(f"__t_{k}").over(before), F.lit(0)).alias(f"__o_{k}") for k in sums]
    if totals:
        offsets.append(F.sum("__n").over(spec).alias("rows_total"))
        offsets += [F.sum(f"__t_{k}").over(spec).alias(f"{k}_total") for k in sums]
    renamed = [F.col(c).alias(f"__g_{c}") for c in groups]
    stats = stats.select(F.col(_PID).alias("__p"), *renamed, *offsets)

    cond = [sliced[_PID] == stats["__p"]] + [sliced[c].eqNullSafe(stats[f"__g_{c}"]) for c in groups]
    joined = sliced.join(stats, cond, "inner").drop("__p", *[f"__g_{c}" for c in groups])
    if rows > SLICE_ROWS:
        joined = dealt(joined, rows, _PID, *groups)

    within = Window.partitionBy(_PID, *groups).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {rank_col: (F.row_number().over(within) + F.col("__o_rank")).cast("long")}
    for k in sums:
        added[k] = F.sum(f"__v_{k}").over(upto) + F.col(f"__o_{k}")
    out = joined.withColumns(added)
    drop = [_PID, "__o_rank"] + [f"__o_{k}" for k in sums] + [f"__v_{k}" for k in sums]
    return out.drop(*drop)


def rank_by_score(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    score: str = "score",
    key: str = "id",
    label: str | None = "response",
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows by score descending, then key ascending; rank 1 is the top.

    With a ``label`` the output also has ``hits`` (running count of label 1),
    ``rows_total`` and ``hits_total`` (the group's positives).
    """
    order = [F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last()]
    sums = {"hits": F.when(F.col(label) == 1, 1).otherwise(0).cast("long")} if label else {}
    return running_totals(df, order, partition_by, sums, rank_col=rank_col)


#: Rows that are ordered to find one rank; wider brackets are narrowed by histograms first.
BRACKET_ROWS = 20_000
BRACKET_BINS = 4096
#: Stands for infinity, which no histogram can cut.
FARTHEST = 1e300


def rows_at(
    df: DataFrame,
    wanted: Callable[[int, int], Sequence[tuple[str, int]]],
    partition_by: Sequence[str] = (),
    score: str = "score",
    key: str = "id",
    label: str = "response",
) -> DataFrame:
    """The rows of ``rank_by_score`` at some places only, found without ordering the others.

    ``wanted`` gets a group's rows and hits and names places: ("rank", r) is the r-th row, ("hits", h) the one with the h-th
    hit; a place that the group does not have gives no row.  A histogram of the scores that also counts hits shows which bin
    holds the place.  That bin is cut up again, in the end by ``key`` where scores are equal, until few rows are left to
    order.  Scores aren't null.  There are few groups: a histogram for each reaches the driver.
    """
    groups = list(partition_by)
    value = F.greatest(F.least(F.nanvl(F.col(score).cast("double"), F.lit(FARTHEST)), F.lit(FARTHEST)), F.lit(-FARTHEST))
    rows = df.select(*groups, key, F.col(score), value.alias("__s"), F.when(F.col(label) == 1, 1).otherwise(0).alias("__hit"))
    rows = rows.checkpoint(eager=True)
    ends = [f(c).alias(f"{n}_{c}") for c in ("__s", key) for n, f in (("low", F.min), ("high", F.max))]
    brackets = []
    for g in rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.sum("__hit").alias("h"), *ends).collect():
        if g["n"]:
            own = {"low": g["low___s"], "high": g["high___s"], "first": g[f"low_{key}"], "last": g[f"high_{key}"]}
            group = {f"__g{i}": g[c] for i, c in enumerate(groups)}
            totals = {"rows_total": g["n"], "hits_total": g["h"], "before": 0, "hits_before": 0, "inside": g["n"]}
            places = [(by, int(p)) for by, p in wanted(g["n"], g["h"]) if 1 <= p <= (g["n"] if by == "rank" else g["h"])]
            brackets += [{**group, **own, **totals, "by": by, "place": p} for by, p in places]
    kinds = {f"__g{i}": dict(df.dtypes)[c] for i, c in enumerate(groups)} | {"low": "double", "high": "double", "first": "long", "last": "long"}
    kinds |= {c: "long" for c in ("rows_total", "hits_total", "before", "hits_before", "inside")} | {"by": "string", "place": "long", "number": "int"}
    for i, b in enumerate(brackets):
        b["number"] = i
    schema = ", ".join(f"{c} {kind}" for c, kind in kinds.items())

    def held(some: list[dict]) -> DataFrame:
        table = F.broadcast(df.sparkSession.createDataFrame([tuple(b[c] for c in kinds) for b in some], schema))
        inside = F.col("__s").between(F.col("low"), F.col("high")) & F.col(key).between(F.col("first"), F.col("last"))
        for i, c in enumerate(groups):
            inside &= F.col(c).eqNullSafe(F.col(f"__g{i}"))
        return rows.join(table, inside)

    while wide := [b for b in brackets if b["inside"] > BRACKET_ROWS and (b["low"] < b["high"] or b["first"] < b["last"])]:
        down = (F.col("high") - F.col("__s")) / (F.col("high") - F.col("low"))
        up = (F.col(key) - F.col("first")) / (F.col("last") - F.col("first"))
        part = F.coalesce(F.when(F.col("low") < F.col("high"), down).otherwise(up), F.lit(0.0))
        part = F.least(F.floor(part * BRACKET_BINS), F.lit(BRACKET_BINS - 1)).alias("bin")
        bins: dict[int, list] = {}
        for r in held(wide).groupBy("number", part).agg(F.count(F.lit(1)).alias("n"), F.sum("__hit").alias("h"), *ends).orderBy("number", "bin").collect():
            bins.setdefault(r["number"], []).append(r)
        for b in wide:
            for r in bins[b["number"]]:
                if (b["before"] + r["n"] if b["by"] == "rank" else b["hits_before"] + r["h"]) >= b["place"]:
                    b.update(low=r["low___s"], high=r["high___s"], first=r[f"low_{key}"], last=r[f"high_{key}"], inside=r["n"])
                    break
                b["before"] += r["n"]
                b["hits_before"] += r["h"]
    order = Window.partitionBy("number").orderBy(F.desc("__s"), F.asc(key))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = held(brackets).withColumns(
        {"rank": F.row_number().over(order) + F.col("before"), "hits": F.sum("__hit").over(upto) + F.col("hits_before")}
    )
    at = F.when(F.col("by") == "rank", F.col("rank") == F.col("place")).otherwise((F.col("hits") == F.col("place")) & (F.col("__hit") == 1))
    return found.where(at).select(*groups, key, score, "rank", "hits", "rows_total", "hits_total").distinct()
