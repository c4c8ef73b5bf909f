"""Jobs that watch the data and the model: source checks, input and score drift, calibration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.functions.labels import normalize_damage, normalize_gender, normalize_vehicle_age
from leadrank.operators.customers import labelled
from leadrank.operators.drift import compare_sides, side_counts
from leadrank.operators.metrics import labelled_scores
from leadrank.operators.quantiles import exact_quantiles
from leadrank.operators.ranking import rank_by_score
from leadrank.plans.extract import dataset_key
from leadrank.plans.profiling import clean_customers
from leadrank.plans.requests import PARSE_REQUEST_RECORDS_SQL, clean_request_records
from leadrank.plans.sql import CLEAN_CUSTOMERS_CTE
from leadrank.plans.training import model_folder, score_rows
from leadrank.sources.state import output_path
from leadrank.sources.tables import SCHEMAS, read_table

BANDS = 10
PERCENTILES = tuple(range(10, 100, 10))
# Attributes whose values have an order that matters; the others are codes and labels.
ORDERED = ("age", "annual_premium", "vintage")
REQUEST_ATTRIBUTES = (
    "gender", "age", "driving_license", "region_code", "previously_insured",
    "vehicle_age", "vehicle_damage", "annual_premium", "policy_sales_channel", "vintage",
)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against the actual response rate in every tenth of each stored model's ranking."""
    scores = read_table(spark, data_dir, "model_scores").where(~F.isnan("score"))
    ranked = rank_by_score(labelled_scores(scores, read_table(spark, data_dir, "insurance")), ["model"])
    banded = ranked.withColumn("band", F.expr(f"cast(1 + ({BANDS} * (rank - 1)) div rows_total as int)"))
    out = banded.groupBy("model", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("response") == 1).alias("positives"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean"),
    )
    # rounding must not carry the mean of equal scores beyond them
    mean = F.greatest("min_score", F.least("max_score", "mean"))
    return out.select(
        "model", "band", "rows", "positives", "min_score", "max_score", mean.alias("mean_score"), (F.col("positives") / F.col("rows")).alias("response_rate")
    )


SCORE_CALIBRATION_SQL = """WITH e AS (
  SELECT s.model, s.id, s.score, i.response
  FROM (SELECT DISTINCT id, model, score FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)) s
  JOIN insurance i ON s.id = i.id WHERE i.response IS NOT NULL
),
b AS (
  SELECT *, 1 + (10 * (row_number() OVER (PARTITION BY model ORDER BY score DESC, id) - 1)) // count(*) OVER (PARTITION BY model) AS band
  FROM e
)
SELECT model, band, count(*) AS rows, count(*) FILTER (WHERE response = 1) AS positives, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, count(*) FILTER (WHERE response = 1) / count(*)::DOUBLE AS response_rate
FROM b GROUP BY model, band"""


def _valid(name: str) -> Column:
    """Whether a value that isn't missing can be used in training."""
    if name in ("gender", "vehicle_age", "vehicle_damage"):
        fold = {"gender": normalize_gender, "vehicle_age": normalize_vehicle_age, "vehicle_damage": normalize_damage}[name]
        return fold(name).isNotNull()
    if name in ("driving_license", "previously_insured", "response"):
        return F.col(name).isin(0, 1)
    if name in ("age", "vintage"):  # premiums are divided by them
        return F.col(name) > 0
    return F.col(name) >= 0 if name == "annual_premium" else F.lit(True)


def source_table_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per source table and attribute: distinct ids, repeated rows, missing and invalid values.

    For ``id``, missing are the users that a table lacks, and invalid its ids that no user has.  Every invalid value is
    set aside in a quarantine table (source, id, attribute).
    """
    users = read_table(spark, data_dir, "users").select("id").distinct().withColumn("is_user", F.lit(True))
    reports, quarantined = [], []
    for source in ("users", "insurance", "vehicle"):
        table = read_table(spark, data_dir, source)
        names = [c for c in table.columns if c != "id"]
        one = table.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in names])
        one = one.withColumn("is_user", F.lit(True)) if source == "users" else one.join(users, "id", "full")
        here = F.col("copies").isNotNull()
        missing = {"id": ~here}
        invalid = {"id": F.col("is_user").isNull()}
        for c in names:
            empty = F.col(c).isNull()
            if isinstance(SCHEMAS[source][c].dataType, type(SCHEMAS["model_scores"]["score"].dataType)):
                empty = empty | F.isnan(c)
            missing[c] = here & empty
            invalid[c] = here & ~empty & ~_valid(c)
        found = [F.array_compact(F.array(*[F.when(cond, F.lit(c)) for c, cond in kind.items()])) for kind in (missing, invalid)]
        checked = one.select("id", "copies", found[0].alias("missing"), found[1].alias("invalid")).checkpoint(eager=True)
        totals = checked.agg(
            F.count("copies").alias("rows"),
            F.coalesce(F.sum("copies") - F.count("copies"), F.lit(0)).alias("repeats"),
            *[F.count_if(F.array_contains(kind, c)).alias(f"{kind}_{c}") for kind in ("missing", "invalid") for c in missing],
        )
        lines = [
            F.struct(
                F.lit(source).alias("source"), F.lit(c).alias("attribute"), "rows", "repeats",
                F.col(f"missing_{c}").alias("missing"), F.col(f"invalid_{c}").alias("invalid"),
            )
            for c in missing
        ]
        reports.append(totals.select(F.inline(F.array(*lines))))
        quarantined.append(checked.select(F.lit(source).alias("source"), "id", F.explode("invalid").alias("attribute")))
    path = output_path(spark, f"quarantine/{dataset_key(data_dir)}", out_dir)
    reduce(DataFrame.unionByName, quarantined).write.parquet(path)
    return reduce(DataFrame.unionByName, reports)


_INVALID_SQL = {
    "gender": r"lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) NOT IN ('male', 'female')",
    "vehicle_damage": r"lower(regexp_replace(vehicle_damage, '^\s+|\s+$', '', 'g')) NOT IN ('yes', 'no')",
    "vehicle_age": r"lower(regexp_replace(vehicle_age, '\s+', '', 'g')) NOT IN ('<1year', '1-2year', '>2years')",
    "driving_license": "driving_license NOT IN (0, 1)",
    "previously_insured": "previously_insured NOT IN (0, 1)",
    "response": "response NOT IN (0, 1)",
    "age": "age <= 0",
    "vintage": "vintage <= 0",
    "annual_premium": "annual_premium < 0 AND NOT isnan(annual_premium)",
}


def _audit_sql() -> str:
    lines = []
    for source in ("users", "insurance", "vehicle"):
        counts = f"(SELECT count(DISTINCT id) FROM {source}) AS rows, (SELECT count(*) - count(DISTINCT id) FROM {source}) AS repeats"
        lines.append(
            f"SELECT '{source}' AS source, 'id' AS attribute, {counts},"
            f" (SELECT count(DISTINCT id) FROM users WHERE id NOT IN (SELECT id FROM {source})) AS missing,"
            f" (SELECT count(DISTINCT id) FROM {source} WHERE id NOT IN (SELECT id FROM users)) AS invalid"
        )
        for field in SCHEMAS[source].fields[1:]:
            c = field.name
            missing = f"{c} IS NULL" + (f" OR isnan({c})" if field.dataType.simpleString() == "double" else "")
            lines.append(
                f"SELECT '{source}', '{c}', {counts}, count(*) FILTER (WHERE {missing}), count(*) FILTER (WHERE {_INVALID_SQL.get(c, 'false')})"
                f" FROM (SELECT DISTINCT * FROM {source})"
            )
    return "\nUNION ALL\n".join(lines)


SOURCE_TABLE_AUDIT_SQL = _audit_sql()


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute, how the customers in scoring requests differ from the labelled ones that the model learns from.

    The distance of ages, premiums and vintages is the largest gap between the cumulative distributions, that of codes
    and labels half the sum of the differences between their shares.
    """
    base = labelled(clean_customers(spark, data_dir))
    compared = compare_sides(side_counts(base, clean_request_records(spark, data_dir), REQUEST_ATTRIBUTES))
    return compared.select(
        "attribute",
        "base_rows",
        "base_missing",
        F.col("other_rows").alias("request_rows"),
        F.col("other_missing").alias("request_missing"),
        "unseen",
        F.when(F.col("attribute").isin(*ORDERED), F.col("step")).otherwise(F.col("share")).alias("distance"),
    )


def _input_drift_sql() -> str:
    lines = []
    for side, table in enumerate(("base", "asked")):
        for c in REQUEST_ATTRIBUTES:
            text = c in ("gender", "vehicle_age", "vehicle_damage")
            number = "NULL::DOUBLE" if text else f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
            lines.append(f"SELECT {side} AS side, '{c}' AS attribute, {number} AS number, {c if text else 'NULL::VARCHAR'} AS label FROM {table}")
    rows = "\n  UNION ALL ".join(lines)
    ordered = ", ".join(f"'{c}'" for c in ORDERED)
    return f"""WITH {CLEAN_CUSTOMERS_CTE},
base AS (SELECT * FROM clean WHERE response IS NOT NULL),
parsed AS ({PARSE_REQUEST_RECORDS_SQL}),
asked AS (
  SELECT * REPLACE (
    CASE lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
    CASE lower(regexp_replace(vehicle_age, '\\s+', '', 'g'))
      WHEN '<1year' THEN '< 1 Year' WHEN '1-2year' THEN '1-2 Year' WHEN '>2years' THEN '> 2 Years' END AS vehicle_age,
    CASE lower(regexp_replace(vehicle_damage, '^\\s+|\\s+$', '', 'g')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS vehicle_damage)
  FROM parsed
),
long AS ({rows}),
n AS (
  SELECT attribute, number, label, count(*) FILTER (WHERE side = 0) AS b, count(*) FILTER (WHERE side = 1) AS q
  FROM long WHERE number IS NOT NULL OR label IS NOT NULL GROUP BY attribute, number, label
),
t AS (
  SELECT *, sum(b) OVER (PARTITION BY attribute) AS all_b, sum(q) OVER (PARTITION BY attribute) AS all_q,
         sum(b) OVER upto AS to_b, sum(q) OVER upto AS to_q
  FROM n WINDOW upto AS (PARTITION BY attribute ORDER BY number, label ROWS UNBOUNDED PRECEDING)
),
d AS (
  SELECT attribute, sum(CASE WHEN b = 0 THEN q ELSE 0 END) AS unseen,
         max(abs(to_b / nullif(all_b, 0)::DOUBLE - to_q / nullif(all_q, 0)::DOUBLE)) AS step,
         sum(abs(b / nullif(all_b, 0)::DOUBLE - q / nullif(all_q, 0)::DOUBLE)) / 2 AS share
  FROM t GROUP BY attribute
),
m AS (
  SELECT attribute,
         count(*) FILTER (WHERE side = 0 AND (number IS NOT NULL OR label IS NOT NULL)) AS base_rows,
         count(*) FILTER (WHERE side = 0 AND number IS NULL AND label IS NULL) AS base_missing,
         count(*) FILTER (WHERE side = 1 AND (number IS NOT NULL OR label IS NOT NULL)) AS request_rows,
         count(*) FILTER (WHERE side = 1 AND number IS NULL AND label IS NULL) AS request_missing
  FROM long GROUP BY attribute
)
SELECT m.*, coalesce(unseen, 0)::BIGINT AS unseen, CASE WHEN m.attribute IN ({ordered}) THEN step ELSE share END AS distance
FROM m LEFT JOIN d ON m.attribute = d.attribute"""


REQUEST_INPUT_DRIFT_SQL = _input_drift_sql()


def compare_scores(validation: DataFrame, requests: DataFrame, model: str) -> DataFrame:
    """Percentiles of two sets of scores and the largest gap between their distributions; null scores don't count."""
    sides = [df.select("score").where("score IS NOT NULL").checkpoint(eager=True) for df in (validation, requests)]
    gap = compare_sides(side_counts(*sides, ["score"])).first()
    before, after = (exact_quantiles(df, ["score"], [p / 100 for p in PERCENTILES], stored=True)["score"] for df in sides)
    rows = []
    for p in PERCENTILES:
        a, b = before[p / 100], after[p / 100]
        shift = None if a is None or b is None else b - a
        rows.append((model, p, gap["base_rows"], gap["other_rows"], a, b, shift, gap["step"]))
    schema = "model string, percentile int, validation_rows long, request_rows long, validation_score double, request_score double, shift double, distance double"
    return validation.sparkSession.createDataFrame(rows, schema)


def score_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the saved model's scores of request records shift against those it gave its own validation customers."""
    root = model_folder(spark, data_dir, out_dir)
    validation = spark.read.parquet(f"{root}/validation_scores")
    requests = score_rows(spark, root, clean_request_records(spark, data_dir))
    return compare_scores(validation, requests, root.rstrip("/").rsplit("/", 1)[-1])
