"""Feature preparation jobs: encodings, scalers, target encodings, fitted state, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.functions.labels import normalize_gender
from leadrank.operators import splits as S
from leadrank.operators.customers import labelled
from leadrank.operators.features import (
    MODEL_FEATURES,
    ROBUST_COLUMNS,
    FeatureState,
    feature_stage as encode_stage,
    fit_encodings,
    with_encoding,
    with_ratios,
)
from leadrank.operators.quantiles import exact_quantiles
from leadrank.plans.profiling import clean_customers, users_insurance
from leadrank.plans.sql import CLEAN_CUSTOMERS_CTE, USERS_INSURANCE_CTE

SPLIT_SEED = 7
FOLD_SEED = 7
FOLDS = 5
REPEAT_SEED = 1
REPEAT_FOLDS = 10
REPEATS = 3


def feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric codes for gender, damage and vehicle age, plus the two premium ratios."""
    df = encode_stage(clean_customers(spark, data_dir))
    return df.select(
        "id", "gender", "vehicle_damage", "vehicle_age", "age", "vintage", "annual_premium",
        "anual_premium_per_age", "premium_per_day",
    )


_RATIO_SQL = """CASE WHEN age <> 0 THEN annual_premium / age END AS anual_premium_per_age,
       CASE WHEN vintage <> 0 THEN annual_premium / vintage END AS premium_per_day"""

FEATURE_STAGE_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE}
SELECT id,
       CAST(CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS INTEGER) AS gender,
       CAST(CASE vehicle_damage WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS vehicle_damage,
       CAST(CASE vehicle_age WHEN '< 1 Year' THEN 1 WHEN '1-2 Year' THEN 2 WHEN '> 2 Years' THEN 3 END AS INTEGER) AS vehicle_age,
       age, vintage, annual_premium,
       {_RATIO_SQL}
FROM clean"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and vintage of every customer scaled to [0, 1] by the min and max over all customers."""
    df = users_insurance(spark, data_dir)
    b = df.agg(F.min("age").alias("a0"), F.max("age").alias("a1"), F.min("vintage").alias("v0"), F.max("vintage").alias("v1")).first()

    def scaled(c, lo, hi):
        if lo is None:
            return F.lit(None).cast("double")
        span = float(hi - lo) or 1.0
        return (F.col(c) - F.lit(lo)).cast("double") / F.lit(span)

    return df.select("id", scaled("age", b["a0"], b["a1"]).alias("age"), scaled("vintage", b["v0"], b["v1"]).alias("vintage"))


MINMAX_SCALE_SQL = f"""WITH {USERS_INSURANCE_CTE},
b AS (SELECT min(age) AS a0, max(age) AS a1, min(vintage) AS v0, max(vintage) AS v1 FROM ui)
SELECT id,
       (age - a0) / CASE WHEN a1 = a0 THEN 1.0 ELSE (a1 - a0)::DOUBLE END AS age,
       (vintage - v0) / CASE WHEN v1 = v0 THEN 1.0 ELSE (v1 - v0)::DOUBLE END AS vintage
FROM ui, b"""


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium and both premium ratios centred on their medians and divided by their IQRs."""
    df = with_ratios(users_insurance(spark, data_dir))
    q = exact_quantiles(df, ROBUST_COLUMNS, [0.25, 0.5, 0.75])

    def scaled(c):
        lo, mid, hi = q[c][0.25], q[c][0.5], q[c][0.75]
        if mid is None:
            return F.lit(None).cast("double")
        span = (hi - lo) or 1.0
        return (F.col(c) - F.lit(mid)) / F.lit(span)

    return df.select("id", *[scaled(c).alias(c) for c in ROBUST_COLUMNS])


def _robust_sql(source: str) -> str:
    parts = []
    for c in ROBUST_COLUMNS:
        parts.append(
            f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.5) AS {c}_q2, quantile_cont({c}, 0.75) AS {c}_q3"
        )
    return f"q AS (SELECT {', '.join(parts)} FROM {source})"


def _robust_expr(c: str) -> str:
    return f"({c} - {c}_q2) / CASE WHEN {c}_q3 = {c}_q1 THEN 1.0 ELSE {c}_q3 - {c}_q1 END"


ROBUST_SCALE_SQL = f"""WITH {USERS_INSURANCE_CTE},
r AS (SELECT id, annual_premium, {_RATIO_SQL} FROM ui),
{_robust_sql('r')}
SELECT id, {', '.join(_robust_expr(c) + ' AS ' + c for c in ROBUST_COLUMNS)}
FROM r, q"""


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, region and channel replaced by the mean response of labelled customers in the category."""
    df = users_insurance(spark, data_dir).withColumn("gender", normalize_gender("gender"))
    encodings = fit_encodings(df)
    for column in ("gender", "region_code", "policy_sales_channel"):
        df = with_encoding(df, encodings, column)
    return df.select("id", "gender", "region_code", "policy_sales_channel")


TARGET_ENCODE_SQL = f"""WITH {USERS_INSURANCE_CTE},
g AS (SELECT id, CASE lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) WHEN 'male' THEN 'Male'
                      WHEN 'female' THEN 'Female' END AS gender, region_code, policy_sales_channel, response FROM ui),
eg AS (SELECT gender, avg(response) AS m FROM g WHERE response IS NOT NULL AND gender IS NOT NULL GROUP BY gender),
er AS (SELECT region_code, avg(response) AS m FROM g WHERE response IS NOT NULL AND region_code IS NOT NULL GROUP BY region_code),
ec AS (SELECT policy_sales_channel, avg(response) AS m FROM g WHERE response IS NOT NULL AND policy_sales_channel IS NOT NULL GROUP BY policy_sales_channel)
SELECT g.id, eg.m AS gender, er.m AS region_code, ec.m AS policy_sales_channel
FROM g LEFT JOIN eg ON g.gender = eg.gender LEFT JOIN er ON g.region_code = er.region_code
       LEFT JOIN ec ON g.policy_sales_channel = ec.policy_sales_channel"""


def fit_feature_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit scalers and target encodings on labelled customers and save them as a table.

    The saved table also carries the fallback encoding (mean response of all
    fit rows) under kind 'prior'; the returned rows are the scaler and
    encoding rows.
    """
    from leadrank.sources.state import save_state_table

    model = FeatureState().fit(clean_customers(spark, data_dir))
    path = save_state_table(spark, model, out_dir)
    return spark.read.parquet(path).where(F.col("kind") != "prior")


FIT_FEATURE_STATE_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE},
l AS (SELECT *, {_RATIO_SQL} FROM clean WHERE response IS NOT NULL)
SELECT 'age' AS feature, 'minmax' AS kind, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS DOUBLE) AS code,
       CAST(min(age) AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS mid, CAST(max(age) AS DOUBLE) AS hi,
       CAST(NULL AS DOUBLE) AS mean, count(age) AS rows FROM l
UNION ALL
SELECT 'vintage', 'minmax', NULL, NULL, min(vintage), NULL, max(vintage), NULL, count(vintage) FROM l
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}', 'robust', NULL, NULL, quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), NULL, count({c}) FROM l"
    for c in ROBUST_COLUMNS
) + """
UNION ALL
SELECT 'gender', 'target', gender, NULL, NULL, NULL, NULL, avg(response), count(*) FROM l WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'region_code', 'target', NULL, region_code, NULL, NULL, NULL, avg(response), count(*) FROM l WHERE region_code IS NOT NULL GROUP BY region_code
UNION ALL
SELECT 'policy_sales_channel', 'target', NULL, policy_sales_channel, NULL, NULL, NULL, avg(response), count(*) FROM l
WHERE policy_sales_channel IS NOT NULL GROUP BY policy_sales_channel"""


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer as the six model features, with state fitted on labelled customers."""
    df = clean_customers(spark, data_dir)
    model = FeatureState().fit(df)
    return model.transform(df).select("id", *MODEL_FEATURES)


PREPARE_FEATURES_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE},
x AS (SELECT *, {_RATIO_SQL} FROM clean),
l AS (SELECT * FROM x WHERE response IS NOT NULL),
mm AS (SELECT min(age) AS a0, max(age) AS a1 FROM l),
{_robust_sql('l')},
ch AS (SELECT policy_sales_channel AS c, avg(response) AS m FROM l WHERE policy_sales_channel IS NOT NULL GROUP BY 1),
pr AS (SELECT avg(response) AS prior FROM l)
SELECT x.id,
       coalesce(ch.m, pr.prior) AS policy_sales_channel,
       CASE x.vehicle_damage WHEN 'Yes' THEN 1.0::DOUBLE WHEN 'No' THEN 0.0::DOUBLE END AS vehicle_damage,
       (x.age - a0) / CASE WHEN a1 = a0 THEN 1.0 ELSE (a1 - a0)::DOUBLE END AS age,
       {', '.join(_robust_expr(c).replace(f'({c} -', f'(x.{c} -') + ' AS ' + c for c in ROBUST_COLUMNS)}
FROM x LEFT JOIN ch ON x.policy_sales_channel = ch.c, mm, q, pr"""


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers split 80/20 by a seeded hash of the id, exactly ceil(0.2 n) validation rows."""
    rows = labelled(users_insurance(spark, data_dir)).select("id", "response")
    return S.train_validation_split(rows, SPLIT_SEED, 0.2)


_HASH = "CAST(('0x' || substr(md5('{seed}:' || {text}), 1, 8)) AS BIGINT)"

TRAIN_VALIDATION_SPLIT_SQL = f"""WITH {USERS_INSURANCE_CTE},
h AS (
  SELECT id, response,
         row_number() OVER (ORDER BY {_HASH.format(seed=7, text='CAST(id AS VARCHAR)')}, id) AS r,
         count(*) OVER () AS n
  FROM ui WHERE response IS NOT NULL
)
SELECT id, response, CASE WHEN r <= (n + 4) // 5 THEN 'validation' ELSE 'train' END AS part FROM h"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers in five shuffled folds that keep the class ratio."""
    rows = labelled(users_insurance(spark, data_dir)).select("id", "response")
    return S.stratified_folds(rows, FOLDS, FOLD_SEED)


STRATIFIED_FOLDS_SQL = f"""WITH {USERS_INSURANCE_CTE}
SELECT id, response,
       CAST((row_number() OVER (PARTITION BY response ORDER BY {_HASH.format(seed=7, text='CAST(id AS VARCHAR)')}, id) - 1) % 5 AS INTEGER) AS fold
FROM ui WHERE response IS NOT NULL"""


def repeated_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers in ten stratified folds, three times with different shuffles."""
    rows = labelled(users_insurance(spark, data_dir)).select("id", "response")
    return S.repeated_stratified_folds(rows, REPEAT_FOLDS, REPEATS, REPEAT_SEED).select("id", "repeat", "response", "fold")


REPEATED_STRATIFIED_FOLDS_SQL = f"""WITH {USERS_INSURANCE_CTE},
r AS (SELECT id, response, CAST(rep AS INTEGER) AS repeat FROM ui, range(3) t(rep) WHERE response IS NOT NULL)
SELECT id, repeat, response,
       CAST((row_number() OVER (PARTITION BY repeat, response
             ORDER BY {_HASH.format(seed=1, text="CAST(repeat AS VARCHAR) || ':' || CAST(id AS VARCHAR)")}, id) - 1) % 10 AS INTEGER) AS fold
FROM r"""
