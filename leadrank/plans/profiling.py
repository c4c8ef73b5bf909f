"""Profiling and exploration jobs over the customer table.

Shape, schema, nulls, moments, medians, histograms, densities, correlations,
grouped counts and the evidence behind the project's business hypotheses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.functions.labels import DAMAGE_CODES, GENDER_CODES, VEHICLE_AGE_CODES, encode
from leadrank.functions.numeric import band_label, right_closed_band, seeded_hash
from leadrank.operators import profile as P
from leadrank.operators.customers import (
    CUSTOMER_COLUMNS,
    NUMERIC_COLUMNS,
    clean_customer_table,
    customer_table,
    distinct_by_key,
    labelled,
    normalize_labels,
)
from leadrank.plans.sql import CLEAN_CUSTOMERS_CTE, CUSTOMERS_CTE, USERS_INSURANCE_CTE
from leadrank.sources.tables import read_table

AGE_THRESHOLD = 30
PREMIUM_THRESHOLD = 40000
BAND_START, BAND_STOP, BAND_STEP = 20, 80, 5
BOOTSTRAP_RESAMPLES = 1000
SAMPLE_SIZE = 10
SAMPLE_SEED = 7


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    users, insurance, vehicle = (read_table(spark, data_dir, n) for n in ("users", "insurance", "vehicle"))
    return customer_table(users, insurance, vehicle)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    users, insurance, vehicle = (read_table(spark, data_dir, n) for n in ("users", "insurance", "vehicle"))
    return clean_customer_table(users, insurance, vehicle)


def users_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_table(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "insurance"))


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# ---------------------------------------------------------------- shape, schema, nulls


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the customer table."""
    df = customers(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("int"))


TABLE_SHAPE_SQL = f"WITH {CUSTOMERS_CTE} SELECT count(*) AS rows, CAST(12 AS INTEGER) AS columns FROM customers"


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and Spark SQL type of each customer-table column."""
    return P.schema_table(customers(spark, data_dir))


_TYPES = {c: ("double" if c in ("region_code", "policy_sales_channel", "annual_premium") else "bigint") for c in NUMERIC_COLUMNS}
_TYPES.update({c: "string" for c in ("gender", "vehicle_age", "vehicle_damage")})

SCHEMA_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}', '{_TYPES[c]}')" for i, c in enumerate(CUSTOMER_COLUMNS)
) + ") AS t(position, \"column\", type)"


def numeric_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each customer-table column is integer, float or categorical, by declared type."""
    return P.column_kinds(customers(spark, data_dir))


_KINDS = {"bigint": "integer", "double": "float", "string": "categorical"}
NUMERIC_COLUMN_LIST_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', '{_KINDS[_TYPES[c]]}')" for c in CUSTOMER_COLUMNS
) + ") AS t(\"column\", kind)"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per customer-table column, join misses included."""
    return P.null_counts(customers(spark, data_dir))


NULL_COUNTS_SQL = f"WITH {CUSTOMERS_CTE}\n" + _union_sql(
    [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM customers" for c in CUSTOMER_COLUMNS]
)


# ---------------------------------------------------------------- moments


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median of each numeric column."""
    return P.numeric_profile(customers(spark, data_dir), NUMERIC_COLUMNS).select("attribute", "mean", "median")


def dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population std, min, max and range of each numeric column."""
    return P.moments(customers(spark, data_dir), NUMERIC_COLUMNS).select("attribute", "std", "min", "max", "range")


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of each numeric column."""
    return P.moments(customers(spark, data_dir), NUMERIC_COLUMNS).select("attribute", "skew", "kurtosis")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """std, min, max, range, mean, median, skew and kurtosis per numeric column."""
    prof = P.numeric_profile(customers(spark, data_dir), NUMERIC_COLUMNS)
    return prof.select("attribute", "std", "min", "max", "range", "mean", "median", "skew", "kurtosis")


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, mean, std and approximate quartiles of each numeric column in one pass."""
    return P.approx_profile(customers(spark, data_dir), NUMERIC_COLUMNS)


def _moment_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    n = f"count({x})"
    return (
        f"SELECT '{c}' AS attribute, {n} AS n, avg({x}) AS mean, stddev_pop({x}) AS std, min({x}) AS min, "
        f"max({x}) AS max, max({x}) - min({x}) AS range, median({x}) AS median, "
        f"CASE WHEN {n} < 3 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0.0 ELSE skewness({x}) END AS skew, "
        f"CASE WHEN {n} < 4 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0.0 ELSE kurtosis({x}) END AS kurtosis "
        f"FROM customers"
    )


_MOMENTS = f"WITH {CUSTOMERS_CTE},\nm AS (\n" + _union_sql([_moment_sql(c) for c in NUMERIC_COLUMNS]) + "\n)\n"
CENTRAL_TENDENCY_SQL = _MOMENTS + "SELECT attribute, mean, median FROM m"
DISPERSION_SQL = _MOMENTS + "SELECT attribute, std, min, max, range FROM m"
SKEW_KURTOSIS_SQL = _MOMENTS + "SELECT attribute, skew, kurtosis FROM m"
NUMERIC_PROFILE_SQL = _MOMENTS + "SELECT attribute, std, min, max, range, mean, median, skew, kurtosis FROM m"


# ---------------------------------------------------------------- previews and samples


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five customers by id, every column unchanged."""
    return customers(spark, data_dir).orderBy("id").limit(n)


HEAD_ROWS_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers ORDER BY id LIMIT 5"


def transpose_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five customers by id, one row per column and one text column per customer."""
    from pyspark.sql import Window

    df = customers(spark, data_dir)
    top = df.orderBy("id").limit(n)
    top = top.withColumn("__pos", F.row_number().over(Window.orderBy("id")))
    cells = F.array(
        *[F.struct(F.lit(i).alias("ord"), F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for i, c in enumerate(df.columns)]
    )
    long = top.select("__pos", F.explode(cells).alias("s")).select("__pos", "s.ord", "s.column", "s.v")
    wide = long.groupBy("ord", "column").pivot("__pos", list(range(1, n + 1))).agg(F.first("v"))
    return wide.orderBy("ord").select("column", *[F.col(str(i)).alias(f"c{i}") for i in range(1, n + 1)])


TRANSPOSE_PREVIEW_SQL = (
    f"WITH {CUSTOMERS_CTE},\ntop AS (SELECT *, row_number() OVER (ORDER BY id) AS pos FROM (SELECT * FROM customers ORDER BY id LIMIT 5))\n"
    + _union_sql(
        [
            f"SELECT '{c}' AS \"column\", "
            + ", ".join(f"max(CASE WHEN pos = {i} THEN CAST({c} AS VARCHAR) END) AS c{i}" for i in range(1, 6))
            + " FROM top"
            for c in CUSTOMER_COLUMNS
        ]
    )
)


def sample_customers(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, customers) distinct customers, chosen by a seeded hash of the id.

    The choice depends only on the seed and the ids, so repartitioning or
    reordering the input does not change it; Spark keeps a per-partition top n
    and merges only those.
    """
    df = customers(spark, data_dir)
    return df.withColumn("__h", seeded_hash(seed, "id")).orderBy("__h", "id").limit(n).drop("__h")


SAMPLE_CUSTOMERS_SQL = f"""WITH {CUSTOMERS_CTE}
SELECT * FROM customers
ORDER BY CAST(('0x' || substr(md5('7:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT), id
LIMIT 10"""


# ---------------------------------------------------------------- grouped summaries


def group_sum_vintage_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total vintage days and customers per age."""
    df = users_insurance(spark, data_dir).where(F.col("age").isNotNull())
    return df.groupBy("age").agg(
        F.coalesce(F.sum("vintage"), F.lit(0)).cast("long").alias("vintage_sum"), F.count(F.lit(1)).alias("rows")
    )


GROUP_SUM_VINTAGE_BY_AGE_SQL = f"""WITH {USERS_INSURANCE_CTE}
SELECT age, CAST(coalesce(sum(vintage), 0) AS BIGINT) AS vintage_sum, count(*) AS rows
FROM ui WHERE age IS NOT NULL GROUP BY age"""


def group_mean_premium_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual premium and customers per age."""
    df = users_insurance(spark, data_dir).where(F.col("age").isNotNull())
    return df.groupBy("age").agg(F.avg("annual_premium").alias("mean_premium"), F.count(F.lit(1)).alias("rows"))


GROUP_MEAN_PREMIUM_BY_AGE_SQL = f"""WITH {USERS_INSURANCE_CTE}
SELECT age, avg(annual_premium) AS mean_premium, count(*) AS rows
FROM ui WHERE age IS NOT NULL GROUP BY age"""


def group_count_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts of the other eleven columns per canonical gender."""
    from leadrank.functions.labels import normalize_gender

    df = customers(spark, data_dir).withColumn("gender", normalize_gender("gender")).where(F.col("gender").isNotNull())
    others = [c for c in CUSTOMER_COLUMNS if c != "gender"]
    return P.group_non_null(df, "gender", others)


GROUP_COUNT_BY_GENDER_SQL = (
    f"WITH {CLEAN_CUSTOMERS_CTE},\ng AS (SELECT c.*, k.gender AS g FROM customers c JOIN clean k ON c.id = k.id WHERE k.gender IS NOT NULL)\n"
    + _union_sql(
        [f"SELECT g AS gender, '{c}' AS \"column\", count({c}) AS non_null FROM g GROUP BY g" for c in CUSTOMER_COLUMNS if c != "gender"]
    )
)

VALUE_COUNT_COLUMNS = [
    "gender",
    "vehicle_age",
    "vehicle_damage",
    "driving_license",
    "previously_insured",
    "response",
    "region_code",
    "policy_sales_channel",
]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of each categorical or code column, with each value's share."""
    return P.value_counts(clean_customers(spark, data_dir), VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = (
    f"WITH {CLEAN_CUSTOMERS_CTE},\nt AS (SELECT count(*) AS n FROM clean)\n"
    + _union_sql(
        [
            f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS rows, count(*) / max(t.n)::DOUBLE AS share "
            f"FROM clean, t GROUP BY CAST({c} AS VARCHAR)"
            for c in VALUE_COUNT_COLUMNS
        ]
    )
)

CROSSTAB_COLUMNS = ["gender", "vehicle_age", "vehicle_damage", "previously_insured", "driving_license"]


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (attribute, value, response) among labelled customers."""
    return P.crosstab_counts(labelled(clean_customers(spark, data_dir)), CROSSTAB_COLUMNS)


CROSSTAB_COUNTS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}\n" + _union_sql(
    [
        f"SELECT '{c}' AS attribute, CAST({c} AS VARCHAR) AS value, response, count(*) AS rows "
        f"FROM clean WHERE response IS NOT NULL GROUP BY CAST({c} AS VARCHAR), response"
        for c in CROSSTAB_COLUMNS
    ]
)


def segment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response counts and rates either side of age 30 and premium 40,000."""
    from pyspark.sql import Window

    df = labelled(users_insurance(spark, data_dir))
    segs = F.array(
        F.when(
            F.col("age").isNotNull(),
            F.struct(F.lit("age").alias("attribute"), F.when(F.col("age") <= AGE_THRESHOLD, "<= 30").otherwise("> 30").alias("side")),
        ),
        F.when(
            F.col("annual_premium").isNotNull(),
            F.struct(
                F.lit("annual_premium").alias("attribute"),
                F.when(F.col("annual_premium") <= PREMIUM_THRESHOLD, "<= 40000").otherwise("> 40000").alias("side"),
            ),
        ),
    )
    counts = (
        df.select(F.explode(F.filter(segs, lambda s: s.isNotNull())).alias("s"), "response")
        .groupBy("s.attribute", "s.side", "response")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    seg = Window.partitionBy("attribute", "side")
    rate = F.sum(F.when(F.col("response") == 1, F.col("rows")).otherwise(0)).over(seg) / F.sum("rows").over(seg)
    return counts.withColumn("rate", rate)


SEGMENT_RESPONSE_SQL = f"""WITH {USERS_INSURANCE_CTE},
s AS (
  SELECT 'age' AS attribute, CASE WHEN age <= 30 THEN '<= 30' ELSE '> 30' END AS side, response
  FROM ui WHERE response IS NOT NULL AND age IS NOT NULL
  UNION ALL
  SELECT 'annual_premium', CASE WHEN annual_premium <= 40000 THEN '<= 40000' ELSE '> 40000' END, response
  FROM ui WHERE response IS NOT NULL AND annual_premium IS NOT NULL
),
c AS (SELECT attribute, side, response, count(*) AS rows FROM s GROUP BY attribute, side, response)
SELECT attribute, side, response, rows,
       sum(CASE WHEN response = 1 THEN rows ELSE 0 END) OVER (PARTITION BY attribute, side)
         / sum(rows) OVER (PARTITION BY attribute, side)::DOUBLE AS rate
FROM c"""


def _per_age_means(spark: SparkSession, data_dir: str) -> DataFrame:
    df = users_insurance(spark, data_dir).where(F.col("age").isNotNull())
    means = df.groupBy("age").agg(F.avg("vintage").alias("mean_vintage")).where(F.col("mean_vintage").isNotNull())
    lo, hi = right_closed_band(F.col("age"), BAND_START, BAND_STOP, BAND_STEP)
    return means.withColumns({"lo": lo, "hi": hi}).where(F.col("lo").isNotNull()).withColumn("band", band_label(F.col("lo"), F.col("hi")))


def binned_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-age mean vintage per five-year age band (20, 25] ... (75, 80]."""
    means = _per_age_means(spark, data_dir)
    return means.groupBy("band", "lo", "hi").agg(
        F.avg("mean_vintage").alias("mean_of_means"), F.count(F.lit(1)).alias("ages")
    )


_BANDS_SQL = f"""WITH {USERS_INSURANCE_CTE},
a AS (SELECT age, avg(vintage) AS mv FROM ui WHERE age IS NOT NULL GROUP BY age HAVING avg(vintage) IS NOT NULL),
b AS (SELECT age, mv, CAST(20 + (ceil((age - 20) / 5.0) - 1) * 5 AS BIGINT) AS lo FROM a WHERE age > 20 AND age <= 80)"""

BINNED_GROUP_MEAN_SQL = _BANDS_SQL + """
SELECT '(' || CAST(lo AS VARCHAR) || ', ' || CAST(lo + 5 AS VARCHAR) || ']' AS band, lo, lo + 5 AS hi,
       avg(mv) AS mean_of_means, count(*) AS ages
FROM b GROUP BY lo"""


def bootstrap_mean_ci(
    spark: SparkSession, data_dir: str, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """95% bootstrap interval of each band's mean of per-age mean vintage.

    A band holds at most five integer ages, so its values fit in one small
    array.  m values allow m^m draws with replacement.  The means of all of them
    are sorted, ``resamples`` are taken at even distances, and the interval is
    the 2.5th and 97.5th percentile of those.
    """
    means = _per_age_means(spark, data_dir)
    bands = means.groupBy("band").agg(F.array_sort(F.collect_list("mean_vintage")).alias("vals")).withColumn("m", F.size("vals"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    # a draw's number, written with m digits to the base m, names its values
    every = F.sequence(F.lit(0).cast("long"), F.pow(F.col("m").cast("double"), F.col("m").cast("double")).cast("long") - 1)
    picked = lambda number: F.transform(
        F.sequence(F.lit(0), F.col("m") - 1), lambda j: F.get("vals", F.floor(number / F.pow(F.col("m").cast("double"), j.cast("double"))).cast("long") % F.col("m"))
    )
    draws = bands.select("band", "m", total("vals").alias("total"), F.array_sort(F.transform(every, lambda i: total(picked(i)))).alias("sums"))
    spread = F.transform(F.sequence(F.lit(0), F.lit(resamples - 1)), lambda b: F.get("sums", F.floor((b + 0.5) / resamples * F.size("sums")).cast("int")))
    resampled = draws.select("band", "m", "total", F.explode(spread).alias("s"))
    return resampled.groupBy("band").agg(
        (F.first("total") / F.first("m")).alias("mean"),
        (F.percentile(F.col("s"), 0.025) / F.first("m")).alias("ci_low"),
        (F.percentile(F.col("s"), 0.975) / F.first("m")).alias("ci_high"),
    )


# ---------------------------------------------------------------- distributions and correlation


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-five equal-width bins for every numeric column, empty bins included."""
    return P.fixed_histogram(customers(spark, data_dir), NUMERIC_COLUMNS, 25)


def _hist_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"""SELECT '{c}' AS attribute, b.bin, e.lo + b.bin * e.w AS bin_lo, e.lo + (b.bin + 1) * e.w AS bin_hi,
       (SELECT count(*) FROM customers WHERE {x} IS NOT NULL
          AND least(floor(({x} - e.lo) / e.w), 24) = b.bin) AS rows
FROM (SELECT CASE WHEN min({x}) = max({x}) THEN min({x}) - 0.5 ELSE min({x}) END AS lo,
             CASE WHEN min({x}) = max({x}) THEN 1.0 / 25 ELSE (max({x}) - min({x})) / 25 END AS w
      FROM customers HAVING count({x}) > 0) e,
     (SELECT CAST(range AS INTEGER) AS bin FROM range(25)) b"""


HISTOGRAM_FIXED_SQL = f"WITH {CUSTOMERS_CTE}\n" + _union_sql([_hist_sql(c) for c in NUMERIC_COLUMNS])


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual-premium histogram with a Freedman-Diaconis bin count, as counts and density."""
    return P.auto_histogram(users_insurance(spark, data_dir), "annual_premium", 50)


HISTOGRAM_AUTO_SQL = f"""WITH {USERS_INSURANCE_CTE},
s AS (
  SELECT count(annual_premium) AS n, min(annual_premium) AS lo, max(annual_premium) AS hi,
         2.0 * (quantile_cont(annual_premium, 0.75) - quantile_cont(annual_premium, 0.25))
             * pow(count(annual_premium), -1.0 / 3.0) AS h
  FROM ui
),
k AS (
  SELECT n, lo, hi, greatest(1, CASE WHEN h > 0 THEN least(ceil((hi - lo) / h), 50)
                                      ELSE least(ceil(sqrt(n)), 50) END) AS bins
  FROM s WHERE n > 0
),
w AS (SELECT n, lo, hi, CAST(bins AS INTEGER) AS bins, (hi - lo) / bins AS w FROM k),
g AS (SELECT CAST(range AS INTEGER) AS bin, lo + range * w AS bin_lo, lo + (range + 1) * w AS bin_hi, n
      FROM w, range(0, (SELECT bins FROM w))),
c AS (
  SELECT CAST(least(floor((annual_premium - w.lo) / w.w), w.bins - 1) AS INTEGER) AS bin, count(*) AS rows
  FROM ui, w WHERE annual_premium IS NOT NULL GROUP BY 1
)
SELECT g.bin, g.bin_lo, g.bin_hi, coalesce(c.rows, 0) AS rows,
       coalesce(c.rows, 0) / (g.n * (g.bin_hi - g.bin_lo)) AS density
FROM g LEFT JOIN c ON g.bin = c.bin"""


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of annual premium per gender, scaled by each gender's share."""
    from leadrank.functions.labels import normalize_gender

    df = users_insurance(spark, data_dir).withColumn("gender", normalize_gender("gender"))
    return P.kernel_density(df, "annual_premium", "gender", 200)


KERNEL_DENSITY_SQL = f"""WITH {USERS_INSURANCE_CTE},
r AS (
  SELECT CASE lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) WHEN 'male' THEN 'Male'
              WHEN 'female' THEN 'Female' END AS gender, annual_premium AS v
  FROM ui
),
f AS (SELECT * FROM r WHERE gender IS NOT NULL AND v IS NOT NULL),
g AS (
  SELECT gender, count(*) AS n, min(v) AS lo, max(v) AS hi,
         stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM f GROUP BY gender
),
t AS (SELECT count(*) AS big_n FROM f),
p AS (
  SELECT g.*, CAST(range AS INTEGER) AS point,
         (lo - 3 * h) + range * ((hi + 3 * h - (lo - 3 * h)) / 199) AS x
  FROM g, range(200)
)
SELECT p.gender, p.point, p.x,
       sum(exp(-(((p.x - f.v) / p.h) * ((p.x - f.v) / p.h)) / 2)) / (sqrt(2 * pi()) * max(t.big_n) * p.h) AS density
FROM p JOIN f ON p.gender = f.gender, t
GROUP BY p.gender, p.point, p.x, p.h"""


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return P.pearson_matrix(customers(spark, data_dir), NUMERIC_COLUMNS)


def _pearson_sql(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    w = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    sx = f"stddev_pop({x}) FILTER (WHERE {w})"
    sy = f"stddev_pop({y}) FILTER (WHERE {w})"
    ok = f"count(*) FILTER (WHERE {w}) >= 2 AND {sx} > 0 AND {sy} > 0"
    val = "1.0::DOUBLE" if a == b else f"greatest(-1.0, least(1.0, covar_pop({x}, {y}) FILTER (WHERE {w}) / ({sx} * {sy})))"
    return f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN {ok} THEN {val} END AS r FROM customers"


PEARSON_MATRIX_SQL = f"WITH {CUSTOMERS_CTE}\n" + _union_sql(
    [_pearson_sql(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS]
)

KENDALL_COLUMNS = ["gender", "vehicle_age", "vehicle_damage"]


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b between the codes of gender, vehicle age and vehicle damage."""
    users, vehicle = read_table(spark, data_dir, "users"), read_table(spark, data_dir, "vehicle")
    df = normalize_labels(distinct_by_key(users).join(distinct_by_key(vehicle), "id", "left"))
    coded = df.select(
        encode("gender", GENDER_CODES).alias("gender"),
        encode("vehicle_age", VEHICLE_AGE_CODES).alias("vehicle_age"),
        encode("vehicle_damage", DAMAGE_CODES).alias("vehicle_damage"),
    )
    return P.kendall_matrix(coded, KENDALL_COLUMNS)


def _kendall_sql(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS x, '{b}' AS y,
  CASE WHEN sum(c1.n * c2.n * abs(sign(c1.a - c2.a))) > 0 AND sum(c1.n * c2.n * abs(sign(c1.b - c2.b))) > 0
       THEN sum(c1.n * c2.n * sign(c1.a - c2.a) * sign(c1.b - c2.b))
            / sqrt(sum(c1.n * c2.n * abs(sign(c1.a - c2.a))) * sum(c1.n * c2.n * abs(sign(c1.b - c2.b)))) END AS tau_b
FROM (SELECT {a} AS a, {b} AS b, count(*)::DOUBLE AS n FROM coded WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2) c1,
     (SELECT {a} AS a, {b} AS b, count(*)::DOUBLE AS n FROM coded WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2) c2
HAVING count(*) > 0"""


KENDALL_MATRIX_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE},
coded AS (
  SELECT CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS gender,
         CASE vehicle_age WHEN '< 1 Year' THEN 1 WHEN '1-2 Year' THEN 2 WHEN '> 2 Years' THEN 3 END AS vehicle_age,
         CASE vehicle_damage WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS vehicle_damage
  FROM clean
)
""" + _union_sql([_kendall_sql(a, b) for a in KENDALL_COLUMNS for b in KENDALL_COLUMNS])


def column_reduce(spark: SparkSession, data_dir: str, reducers=None) -> DataFrame:
    """Apply caller-supplied reducers to every customer-table column in one pass.

    By default: non-null count, approximate distinct count, and the smallest
    and largest value as text.
    """
    reducers = reducers or {
        "non_null": F.count,
        "approx_distinct": F.approx_count_distinct,
        "min": lambda c: F.min(c).cast("string"),
        "max": lambda c: F.max(c).cast("string"),
    }
    return P.column_reduce(customers(spark, data_dir), reducers)


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, response rates and premiums per segment of the seven business hypotheses."""
    df = labelled(clean_customers(spark, data_dir))
    c = F.col

    def seg(h: int, value):
        return F.when(value.isNotNull(), F.struct(F.lit(h).alias("hypothesis"), value.alias("segment")))

    segs = F.array(
        seg(1, c("previously_insured").cast("string")),
        seg(2, c("vehicle_damage")),
        seg(3, F.when(c("age").isNotNull(), F.when(c("age") <= AGE_THRESHOLD, "<= 30").otherwise("> 30"))),
        seg(4, c("vehicle_age")),
        seg(5, c("gender")),
        seg(6, F.when(c("annual_premium").isNotNull(), F.when(c("annual_premium") > PREMIUM_THRESHOLD, "> 40000").otherwise("<= 40000"))),
        seg(7, c("vehicle_damage")),
    )
    rows = df.select(F.explode(F.filter(segs, lambda s: s.isNotNull())).alias("s"), "response", "annual_premium")
    out = rows.groupBy("s.hypothesis", "s.segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(c("response") == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum("annual_premium").alias("premium_sum"),
        F.avg("annual_premium").alias("premium_mean"),
    )
    return out.select("hypothesis", "segment", "rows", "positives", (c("positives") / c("rows")).alias("rate"), "premium_sum", "premium_mean")


HYPOTHESIS_REPORT_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE},
l AS (SELECT * FROM clean WHERE response IS NOT NULL),
s AS (
  SELECT 1 AS hypothesis, CAST(previously_insured AS VARCHAR) AS segment, response, annual_premium FROM l WHERE previously_insured IS NOT NULL
  UNION ALL SELECT 2, vehicle_damage, response, annual_premium FROM l WHERE vehicle_damage IS NOT NULL
  UNION ALL SELECT 3, CASE WHEN age <= 30 THEN '<= 30' ELSE '> 30' END, response, annual_premium FROM l WHERE age IS NOT NULL
  UNION ALL SELECT 4, vehicle_age, response, annual_premium FROM l WHERE vehicle_age IS NOT NULL
  UNION ALL SELECT 5, gender, response, annual_premium FROM l WHERE gender IS NOT NULL
  UNION ALL SELECT 6, CASE WHEN annual_premium > 40000 THEN '> 40000' ELSE '<= 40000' END, response, annual_premium FROM l WHERE annual_premium IS NOT NULL
  UNION ALL SELECT 7, vehicle_damage, response, annual_premium FROM l WHERE vehicle_damage IS NOT NULL
)
SELECT CAST(hypothesis AS INTEGER) AS hypothesis, segment, count(*) AS rows,
       CAST(sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) / count(*)::DOUBLE AS rate,
       sum(annual_premium) AS premium_sum, avg(annual_premium) AS premium_mean
FROM s GROUP BY hypothesis, segment"""
