"""Column profiles: counts, moments, order statistics, histograms, density and correlation.

Statistics over many columns are computed in one wide aggregation (one scan,
map-side partial aggregates) and turned into one row per column with
``inline``.  Order statistics come from ``leadrank.operators.quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadrank.operators.quantiles import exact_quantiles


def _as_long(df: DataFrame, rows: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where each column is null (or NaN, for floating columns)."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    exprs = []
    for i, c in enumerate(columns):
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        exprs.append(F.count_if(cond).alias(f"n{i}"))
    wide = df.agg(*exprs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)]
    return _as_long(wide, rows)


def _moment_aggs(columns: Sequence[str]) -> list[Column]:
    out = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        out += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.skewness(x).alias(f"g1_{i}"),
            F.kurtosis(x).alias(f"g2_{i}"),
        ]
    return out


def corrected_skew(n: Column, g1: Column, std: Column) -> Column:
    """Bias-corrected skewness G1 = g1 * sqrt(n(n-1)) / (n-2); null for n < 3, 0 when constant."""
    nd = n.cast("double")
    return F.when(n < 3, F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise(
        g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)
    )


def corrected_kurtosis(n: Column, g2: Column, std: Column) -> Column:
    """Bias-corrected excess kurtosis ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); null for n < 4, 0 when constant."""
    nd = n.cast("double")
    return F.when(n < 4, F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise(
        ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3))
    )


def moments(df: DataFrame, columns: Sequence[str], medians: Mapping[str, float | None] | None = None) -> DataFrame:
    """One row per column: rows, mean, population std, min, max, range, corrected skew and kurtosis.

    With ``medians`` the exact medians computed elsewhere are attached as a column.
    """
    wide = df.agg(*_moment_aggs(columns))
    rows = []
    for i, c in enumerate(columns):
        n, std = F.col(f"n{i}"), F.col(f"std{i}")
        fields = [
            F.lit(c).alias("attribute"),
            n.alias("rows"),
            F.col(f"mean{i}").alias("mean"),
            std.alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
            (F.col(f"max{i}") - F.col(f"min{i}")).alias("range"),
            corrected_skew(n, F.col(f"g1_{i}"), std).alias("skew"),
            corrected_kurtosis(n, F.col(f"g2_{i}"), std).alias("kurtosis"),
        ]
        if medians is not None:
            fields.append(F.lit(medians.get(c)).cast("double").alias("median"))
        rows.append(F.struct(*fields))
    return _as_long(wide, rows)


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Moments plus exact medians of each column."""
    df = df.select(*columns).checkpoint(eager=True)
    q = exact_quantiles(df, columns, [0.5], stored=True)
    return moments(df, columns, {c: q[c][0.5] for c in columns})


def approx_profile(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """rows, mean, population std and approximate quartiles in a single pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"std{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("attribute"),
            F.col(f"n{i}").alias("rows"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"q{i}")[0].alias("q1"),
            F.col(f"q{i}")[1].alias("median"),
            F.col(f"q{i}")[2].alias("q3"),
        )
        for i, c in enumerate(columns)
    ]
    return _as_long(wide, rows)


def column_kinds(df: DataFrame) -> DataFrame:
    """Each column's kind from its declared type: integer, float or categorical."""
    kinds = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            kind = "integer"
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            kind = "float"
        else:
            kind = "categorical"
        kinds.append((f.name, kind))
    return df.sparkSession.createDataFrame(kinds, "column string, kind string")


def schema_table(df: DataFrame) -> DataFrame:
    """Position (from 1), name and Spark SQL type name of every column."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string")


def column_reduce(
    df: DataFrame,
    reducers: Mapping[str, Callable[[Column], Column]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply every reducer to every column in one aggregation; one row per column.

    A reducer maps a column to an aggregate expression: a built-in such as
    ``F.count`` or ``F.approx_count_distinct``, a lambda around them, or a
    grouped-aggregate ``pandas_udf`` when no built-in expresses it.  Results of
    one reducer must share a type across the columns it is applied to.
    """
    columns = list(columns or df.columns)
    names = list(reducers)
    aggs = [reducers[r](F.col(c)).alias(f"r{j}_{i}") for i, c in enumerate(columns) for j, r in enumerate(names)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("attribute"), *[F.col(f"r{j}_{i}").alias(r) for j, r in enumerate(names)])
        for i, c in enumerate(columns)
    ]
    return _as_long(wide, rows)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, value as text), null being its own value, with each value's share."""
    from pyspark.sql import Window

    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = df.select(F.explode(pairs).alias("p")).groupBy("p.column", "p.value").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column"))
    return counts.withColumn("share", F.col("rows") / total)


def crosstab_counts(df: DataFrame, columns: Sequence[str], by: str = "response") -> DataFrame:
    """Rows per (attribute, value as text, ``by``) that occur."""
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.explode(pairs).alias("p"), F.col(by))
        .groupBy("p.attribute", "p.value", by)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def group_non_null(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Non-null count of each column per value of ``by`` (NaN counts as null)."""
    types = dict(df.dtypes)

    def present(c):
        cond = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(c)
        return F.count_if(cond)

    wide = df.groupBy(by).agg(*[present(c).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("non_null")) for i, c in enumerate(columns)]
    return wide.select(by, F.inline(F.array(*rows)))


def fixed_histogram(df: DataFrame, columns: Sequence[str], bins: int = 25) -> DataFrame:
    """``bins`` equal-width bins per column over [min, max], empty bins included.

    Bin b covers [lo + b*w, lo + (b+1)*w) and the last also holds the maximum; a
    constant column spans value - 0.5 to value + 0.5.  The bounds come from one
    small aggregation, the counts from one pass that bins every column at once.
    """
    bounds = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                    *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    spark = df.sparkSession
    edges = {}
    for i, c in enumerate(columns):
        lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (lo, (hi - lo) / bins)
    if not edges:
        return spark.createDataFrame([], "attribute string, bin int, bin_lo double, bin_hi double, rows bigint")
    items = []
    for c, (lo, w) in edges.items():
        x = F.col(c).cast("double")
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
        items.append(F.when(x.isNotNull(), F.struct(F.lit(c).alias("attribute"), b.alias("bin"))))
    binned = df.select(F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("s"))
    counts = binned.groupBy("s.attribute", "s.bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(c, b, lo + b * w, lo + (b + 1) * w) for c, (lo, w) in edges.items() for b in range(bins)],
        "attribute string, bin int, bin_lo double, bin_hi double",
    )
    return grid.join(counts, ["attribute", "bin"], "left").select(
        "attribute", "bin", "bin_lo", "bin_hi", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def auto_histogram(df: DataFrame, column: str, max_bins: int = 50) -> DataFrame:
    """Histogram with a Freedman-Diaconis bin count, as counts and density.

    h = 2 IQR n^(-1/3); bins = min(ceil(range / h), max_bins), or
    min(ceil(sqrt(n)), max_bins) when h is 0; at least one bin.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    stats = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    schema = "bin int, bin_lo double, bin_hi double, rows bigint, density double"
    if not n:
        return spark.createDataFrame([], schema)
    q = exact_quantiles(df, [column], [0.25, 0.75])[column]
    iqr = q[0.75] - q[0.25]
    h = 2.0 * iqr * math.pow(n, -1.0 / 3.0)
    bins = min(math.ceil((hi - lo) / h), max_bins) if h > 0 else min(math.ceil(math.sqrt(n)), max_bins)
    bins = max(int(bins), 1)
    w = (hi - lo) / bins
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)) if w > 0 else F.lit(0)
    counts = df.where(x.isNotNull()).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(i, lo + i * w, lo + (i + 1) * w) for i in range(bins)], "bin int, bin_lo double, bin_hi double")
    out = grid.join(counts, "bin", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    dens = F.col("rows") / (F.lit(float(n)) * (F.col("bin_hi") - F.col("bin_lo")))
    return out.select("bin", "bin_lo", "bin_hi", "rows", F.when(F.col("bin_hi") > F.col("bin_lo"), dens).alias("density"))


def kernel_density(df: DataFrame, value: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian density of ``value`` per group, each curve scaled by its group's share.

    Bandwidth h = sample std * n^(-1/5); ``points`` evenly spaced x from
    min - 3h to max + 3h.  A group of one row or of equal values has no
    bandwidth and a null density.  Every task adds its values to one row of
    ``points`` sums per group, so what is exchanged does not depend on the values.
    """
    from pyspark.sql import Window

    rows = df.where(F.col(value).isNotNull() & F.col(by).isNotNull()).select(by, F.col(value).cast("double").alias("v"))
    grid = rows.groupBy(by).agg(
        F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.stddev_samp("v").alias("sd")
    )
    grid = grid.withColumn("n_all", F.sum("n").over(Window.partitionBy(F.lit(1))))
    h = F.coalesce("sd", F.lit(0.0)) * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    grid = grid.withColumn("h", h).withColumn("start", F.col("lo") - 3 * F.col("h"))
    grid = grid.withColumn("step", (F.col("hi") + 3 * F.col("h") - F.col("start")) / (points - 1))
    names = [by, "n_all", "h", "start", "step"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            frame = batch.to_pandas()
            for key, own in frame.groupby(names, dropna=False):
                values, counts = np.unique(own["v"].to_numpy(), return_counts=True)
                x = key[3] + key[4] * np.arange(points)
                total = sums.setdefault(key, np.zeros(points))
                for i in range(0, len(values) if key[2] > 0 else 0, 1024):
                    z = (x[:, None] - values[i : i + 1024]) / key[2]
                    total += np.exp(-z * z / 2) @ counts[i : i + 1024]
        if sums:
            columns = [pa.array(c) for c in zip(*sums)] + [pa.array([t.tolist() for t in sums.values()], pa.list_(pa.float64()))]
            yield pa.record_batch(columns, [*names, "kernels"])

    kind = dict(df.dtypes)[by]
    sums = rows.join(grid, by).select(*names, "v").mapInArrow(add, f"`{by}` {kind}, n_all long, h double, start double, step double, kernels array<double>")
    per_point = sums.select(*names, F.posexplode("kernels").alias("point", "kernel"))
    scale = F.lit(math.sqrt(2 * math.pi)) * F.first("n_all") * F.nullif(F.first("h"), F.lit(0.0))
    return per_point.groupBy(by, "point").agg(
        F.first(F.col("start") + F.col("point") * F.col("step")).alias("x"), (F.sum("kernel") / scale).alias("density")
    )


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-null.

    r = population covariance / (population std of x * of y), computed on the
    complete pairs; null when either std is 0 or fewer than 2 rows.  Rows are
    grouped by which columns they lack, so one set of moments per group serves
    all pairs; the driver merges these groups, of which only the few that occur
    in the data exist.
    """
    k = len(columns)
    x = [F.col(c).cast("double") for c in columns]
    lacks = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in x])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    groups = df.groupBy(lacks.alias("lacks")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in x]).alias("means"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariances"),
    ).collect()
    rows = []
    for at, (i, j) in enumerate(pairs):
        parts = [(g["n"], g["means"][i], g["means"][j]) for g in groups if g["lacks"][i] == g["lacks"][j] == "0"]
        n = sum(p[0] for p in parts)
        r = None
        if n >= 2:
            mx, my = (sum(p[0] * p[s] for p in parts) / n for s in (1, 2))

            def moment(a: int, b: int, ma: float, mb: float) -> float:
                place = pairs.index((min(a, b), max(a, b)))
                own = [g for g in groups if g["lacks"][i] == g["lacks"][j] == "0"]
                return sum(g["n"] * (g["covariances"][place] + (g["means"][a] - ma) * (g["means"][b] - mb)) for g in own)

            sxx, syy = moment(i, i, mx, mx), moment(j, j, my, my)
            if sxx > 0 and syy > 0:
                r = 1.0 if i == j else max(-1.0, min(1.0, moment(i, j, mx, my) / math.sqrt(sxx) / math.sqrt(syy)))
        rows += [(columns[i], columns[j], r)] + [(columns[j], columns[i], r)] * (i != j)
    return df.sparkSession.createDataFrame(rows, "x string, y string, r double")


def kendall_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Kendall tau-b for every ordered pair of low-cardinality code columns.

    Rows are first counted per (pair, code x, code y) cell; tau-b then follows
    from pairs of cells: sum n1 n2 sx sy / sqrt(sum n1 n2 |sx| * sum n1 n2 |sy|)
    with sx = sign(x1 - x2).  The cell table is as large as the product of the
    code cardinalities, so the self-join stays tiny whatever the row count.
    """
    items = []
    for a in columns:
        for b in columns:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            items.append(
                F.when(
                    both,
                    F.struct(
                        F.lit(a).alias("x"),
                        F.lit(b).alias("y"),
                        F.col(a).cast("double").alias("a"),
                        F.col(b).cast("double").alias("b"),
                    ),
                )
            )
    cells = (
        df.select(F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("s"))
        .groupBy("s.x", "s.y", "s.a", "s.b")
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )
    other = cells.select(
        F.col("x").alias("x2"), F.col("y").alias("y2"), F.col("a").alias("a2"), F.col("b").alias("b2"), F.col("n").alias("n2")
    )
    pairs = cells.join(other, (cells["x"] == other["x2"]) & (cells["y"] == other["y2"]))
    sa = F.signum(F.col("a") - F.col("a2"))
    sb = F.signum(F.col("b") - F.col("b2"))
    w = F.col("n") * F.col("n2")
    out = pairs.groupBy("x", "y").agg(
        F.sum(w * sa * sb).alias("num"), F.sum(w * F.abs(sa)).alias("dx"), F.sum(w * F.abs(sb)).alias("dy")
    )
    tau = F.when((F.col("dx") > 0) & (F.col("dy") > 0), F.col("num") / F.sqrt(F.col("dx") * F.col("dy")))
    return out.select("x", "y", tau.alias("tau_b"))
