"""The call plan of a whole campaign: every customer not yet asked, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.operators.customers import labelled
from leadrank.operators.explain import shapley_values, typical_values
from leadrank.operators.ranking import running_totals
from leadrank.plans.extract import dataset_key
from leadrank.plans.profiling import clean_customers
from leadrank.plans.training import load_model
from leadrank.sources.state import output_path, write_table
from leadrank.sources.tables import read_table

MONTHLY_CALLS = 20000


def call_plan(scored: DataFrame, capacity: int = MONTHLY_CALLS) -> DataFrame:
    """Rank ``scored`` (id, score) and deal the ranks out to months of ``capacity`` calls.

    Customers without a score come last.  ``reach`` is the expected share of interested customers called so far: the
    scores up to this rank over all scores, or null when these add up to 0.  Scores are added as decimals, so the result
    doesn't depend on how rows are partitioned, and the last reach is exactly 1.
    """
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    exact = F.coalesce(F.col("score"), F.lit(0.0)).cast("decimal(20,18)")
    ranked = running_totals(scored, order, sums={"expected": exact})
    total = F.nullif(F.col("expected_total").cast("double"), F.lit(0.0))
    return ranked.select(
        (F.floor((F.col("rank") - 1) / F.lit(capacity)) + 1).cast("int").alias("month"),
        "rank",
        "id",
        "score",
        (F.col("expected").cast("double") / total).alias("reach"),
    )


def not_yet_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured customers whose answer is unknown."""
    open_ids = read_table(spark, data_dir, "insurance").where(F.col("response").isNull()).select("id")
    return clean_customers(spark, data_dir).join(open_ids, "id", "left_semi")


def monthly_call_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None, capacity: int = MONTHLY_CALLS) -> DataFrame:
    """Score every insured customer whose answer is unknown with the saved model; write the month of each one's call."""
    scored = load_model(spark, data_dir, out_dir).transform(not_yet_asked(spark, data_dir)).select("id", "score")
    return write_table(call_plan(scored, capacity), output_path(spark, f"call_plan/{dataset_key(data_dir)}", out_dir))


def explain_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why to call: how much each attribute of a customer not yet asked raises or lowers the saved model's score.

    The values are measured against the typical labelled customer, whose score is ``base_score``.
    """
    model = load_model(spark, data_dir, out_dir)
    known = labelled(clean_customers(spark, data_dir))
    typical = typical_values(known, ["policy_sales_channel", "vehicle_damage"], ["age", "annual_premium", "vintage"])
    return shapley_values(not_yet_asked(spark, data_dir), typical, model.transform)
