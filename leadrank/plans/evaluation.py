"""Jobs that evaluate stored model runs and answer the sales team's questions.

Each job takes a Spark session and the folder holding the source tables and
returns a DataFrame.  The labelled score set is always the stored scores, with
exact repeats once and null scores dropped, joined to the customers whose
response is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.operators import metrics as M
from leadrank.operators.blend import blend_scores
from leadrank.operators.ranking import dealt, rank_by_score, rows_at
from leadrank.plans.extract import dataset_key
from leadrank.plans.sql import RANKED_SCORES_CTE
from leadrank.sources.state import output_path, write_table
from leadrank.sources.tables import read_table

K = 0.3
BUDGETS = (20000, 40000)
TARGET = 0.8
CALL_LIST_MODEL = "boosted_trees"
CALL_LIST_BUDGET = 20000
TOP_N = 10


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.labelled_scores(read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "insurance"))


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_by_score(_labelled(spark, data_dir), ["model"])


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled scored row with its rank, running hits, precision and recall."""
    return M.score_ranking(_ranked(spark, data_dir))


SCORE_RANKING_SQL = f"""WITH {RANKED_SCORES_CTE}
SELECT model, id, score, response, rank, hits,
       hits / rank::DOUBLE AS precision,
       CASE WHEN p > 0 THEN hits / p::DOUBLE END AS recall
FROM r"""


def metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at the top 30% of each model's ranking."""
    at = M.metrics_at_k(rows_at(_labelled(spark, data_dir), M.place_at_k(K), ["model"]), k=K)
    return at.select("model", F.lit(K).alias("k"), "rows_read", "hits", "precision_at_k", "recall_at_k", "f1_at_k")


METRICS_AT_K_SQL = f"""WITH {RANKED_SCORES_CTE},
m AS (
  SELECT model, rank AS rows_read, hits, hits / rank::DOUBLE AS pr,
         CASE WHEN p > 0 THEN hits / p::DOUBLE END AS rc
  FROM r WHERE rank = least(CAST(floor(n * 0.3::DOUBLE) AS BIGINT) + 1, n)
)
SELECT model, 0.3::DOUBLE AS k, rows_read, hits, pr AS precision_at_k, rc AS recall_at_k,
       CASE WHEN pr + rc <> 0 THEN 2 * pr * rc / (pr + rc) END AS f1_at_k
FROM m"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per stored model run, ties counting one half."""
    return M.roc_auc(_labelled(spark, data_dir))


# Mann-Whitney form with mid-ranks: an independent statement of the same area.
ROC_AUC_SQL = f"""WITH {RANKED_SCORES_CTE},
mr AS (
  SELECT model, response,
         rank() OVER (PARTITION BY model ORDER BY score)
           + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS midrank
  FROM e
),
s AS (
  SELECT model, count(*) AS rows, CAST(sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
         sum(CASE WHEN response = 1 THEN midrank ELSE 0 END) AS rsum
  FROM mr GROUP BY model
)
SELECT model, rows, positives,
       CASE WHEN positives > 0 AND rows > positives
            THEN (rsum - positives * (positives + 1) / 2.0) / (positives::DOUBLE * (rows - positives)) END AS roc_auc
FROM s"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model: rows, positives, precision/recall/F1 at 30% and ROC AUC."""
    return M.leaderboard(_ranked(spark, data_dir), K)


MODEL_LEADERBOARD_SQL = f"""WITH {RANKED_SCORES_CTE},
m AS (
  SELECT model, n AS rows, p AS positives, hits / rank::DOUBLE AS pr,
         CASE WHEN p > 0 THEN hits / p::DOUBLE END AS rc
  FROM r WHERE rank = least(CAST(floor(n * 0.3::DOUBLE) AS BIGINT) + 1, n)
),
mr AS (
  SELECT model, response,
         rank() OVER (PARTITION BY model ORDER BY score)
           + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS midrank
  FROM e
),
a AS (
  SELECT model, count(*) AS rows, sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN response = 1 THEN midrank ELSE 0 END) AS rsum
  FROM mr GROUP BY model
)
SELECT m.model, m.rows, m.positives, pr AS precision_at_k, rc AS recall_at_k,
       CASE WHEN pr + rc <> 0 THEN 2 * pr * rc / (pr + rc) END AS f1_at_k,
       CASE WHEN pos > 0 AND a.rows > pos
            THEN (rsum - pos * (pos + 1) / 2.0) / (pos::DOUBLE * (a.rows - pos)) END AS roc_auc
FROM m JOIN a ON m.model = a.model"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model from finely binned scores, for very large scored sets."""
    return M.approx_roc_auc(_labelled(spark, data_dir))


def accuracy_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct yes/no calls per model when a score above 0.5 means interested."""
    return M.accuracy_at_threshold(_labelled(spark, data_dir), 0.5)


ACCURACY_AT_THRESHOLD_SQL = f"""WITH {RANKED_SCORES_CTE}
SELECT model, count(*) AS rows,
       CAST(sum(CASE WHEN (score > 0.5) = (response = 1) THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN (score > 0.5) = (response = 1) THEN 1 ELSE 0 END) / count(*)::DOUBLE AS accuracy
FROM e GROUP BY model"""


def top_n_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scored customers of each stored model run (labels not needed)."""
    scores = read_table(spark, data_dir, "model_scores").where(F.col("score").isNotNull()).dropDuplicates(["id", "model"])
    return M.top_n(scores, TOP_N).select("model", "rank", "id", "score")


TOP_N_SCORES_SQL = """WITH ms AS (SELECT DISTINCT id, model, score FROM model_scores WHERE score IS NOT NULL),
t AS (SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC, id) AS rank, id, score FROM ms)
SELECT model, rank, id, score FROM t WHERE rank <= 10"""


def no_skill_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled customer 0 and report the resulting ROC AUC (0.5)."""
    ins = read_table(spark, data_dir, "insurance").where(F.col("response").isNotNull())
    scored = ins.select("id", "response", F.lit(0.0).alias("score"))
    return M.roc_auc(scored, group=[])


NO_SKILL_BASELINE_SQL = """SELECT count(*) AS rows,
       CAST(sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CASE WHEN sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) > 0
             AND sum(CASE WHEN response = 1 THEN 0 ELSE 1 END) > 0 THEN 0.5::DOUBLE END AS roc_auc
FROM insurance WHERE response IS NOT NULL"""


def call_list(spark: SparkSession, data_dir: str, model: str = CALL_LIST_MODEL, budget: int = CALL_LIST_BUDGET) -> DataFrame:
    """Whom to call: the not-yet-asked customers with the highest scores of one model."""
    scores = read_table(spark, data_dir, "model_scores")
    ins = read_table(spark, data_dir, "insurance")
    cand = (
        scores.where((F.col("model") == model) & F.col("score").isNotNull())
        .select("id", "score")
        .dropDuplicates(["id"])
        .join(ins.where(F.col("response").isNull()).select("id"), "id", "left_semi")
    )
    ranked = rank_by_score(cand, [], label=None)
    return ranked.where(F.col("rank") <= budget).select("rank", "id", "score")


CALL_LIST_SQL = """WITH c AS (
  SELECT DISTINCT ms.id, ms.score FROM model_scores ms
  WHERE ms.model = 'boosted_trees' AND ms.score IS NOT NULL
    AND ms.id IN (SELECT id FROM insurance WHERE response IS NULL)
),
t AS (SELECT row_number() OVER (ORDER BY score DESC, id) AS rank, id, score FROM c)
SELECT rank, id, score FROM t WHERE rank <= 20000"""


def capture_at_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of interested customers reached per model with 20,000 and 40,000 calls."""
    return M.capture_at_budget(rows_at(_labelled(spark, data_dir), M.places_of_budgets(BUDGETS), ["model"]), BUDGETS)


CAPTURE_AT_BUDGET_SQL = f"""WITH {RANKED_SCORES_CTE},
b AS (SELECT * FROM (VALUES (20000), (40000)) AS t(budget))
SELECT r.model, CAST(b.budget AS BIGINT) AS budget, r.rank AS calls, r.hits, r.p AS positives,
       CASE WHEN r.p > 0 THEN r.hits / r.p::DOUBLE END AS capture
FROM r JOIN b ON r.rank = least(b.budget, r.n)"""


def calls_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest calls per model, in score order, that reach 80% of the interested customers."""
    return M.calls_for_target(rows_at(_labelled(spark, data_dir), M.place_of_target(TARGET), ["model"]), TARGET)


CALLS_FOR_TARGET_SQL = f"""WITH {RANKED_SCORES_CTE},
c AS (
  SELECT model, max(p) AS positives,
         min(CASE WHEN p > 0 AND hits >= 0.8::DOUBLE * p THEN rank END) AS calls,
         min(CASE WHEN p > 0 AND hits >= 0.8::DOUBLE * p THEN hits END) AS hits
  FROM r GROUP BY model
)
SELECT model, 0.8::DOUBLE AS target, calls, hits, positives,
       CASE WHEN positives > 0 THEN hits / positives::DOUBLE END AS share
FROM c"""


def cumulative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain curves per model and class: share of the class reached against share contacted."""
    return M.cumulative_gain(_labelled(spark, data_dir))


_CLASS_RANKS = f"""WITH {RANKED_SCORES_CTE},
b AS (
  SELECT model, id, response, 1 AS class, score AS key FROM e
  UNION ALL
  SELECT model, id, response, 0 AS class, 1.0::DOUBLE - score AS key FROM e
),
cr AS (
  SELECT model, CAST(class AS BIGINT) AS class,
         row_number() OVER (PARTITION BY model, class ORDER BY key DESC, id) AS rank,
         sum(CASE WHEN response = class THEN 1 ELSE 0 END) OVER (
             PARTITION BY model, class ORDER BY key DESC, id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits,
         count(*) OVER (PARTITION BY model, class) AS n,
         sum(CASE WHEN response = class THEN 1 ELSE 0 END) OVER (PARTITION BY model, class) AS c
  FROM b
)"""

CUMULATIVE_GAIN_SQL = _CLASS_RANKS + """
SELECT model, class, rank, rank / n::DOUBLE AS contacted, hits / c::DOUBLE AS gain FROM cr WHERE c > 0
UNION ALL
SELECT DISTINCT model, class, CAST(0 AS BIGINT) AS rank, 0.0::DOUBLE AS contacted, 0.0::DOUBLE AS gain
FROM cr WHERE c > 0"""


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift curves per model and class, one point per rank."""
    return M.lift_curve(_labelled(spark, data_dir))


LIFT_CURVE_SQL = _CLASS_RANKS + """
SELECT model, class, rank, rank / n::DOUBLE AS contacted, (hits / c::DOUBLE) / (rank / n::DOUBLE) AS lift
FROM cr WHERE c > 0"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model at every distinct score threshold, plus the origin."""
    return M.roc_curve(_labelled(spark, data_dir))


ROC_CURVE_SQL = f"""WITH {RANKED_SCORES_CTE},
c AS (
  SELECT model, score, sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN response = 1 THEN 0 ELSE 1 END) AS neg
  FROM e GROUP BY model, score
),
run AS (
  SELECT model, score,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY model) AS tp_total,
         sum(neg) OVER (PARTITION BY model) AS fp_total
  FROM c
)
SELECT model, score AS threshold,
       CASE WHEN fp_total > 0 THEN fp / fp_total::DOUBLE END AS fpr,
       CASE WHEN tp_total > 0 THEN tp / tp_total::DOUBLE END AS tpr
FROM run
UNION ALL
SELECT DISTINCT model, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN fp_total > 0 THEN 0.0::DOUBLE END AS fpr,
       CASE WHEN tp_total > 0 THEN 0.0::DOUBLE END AS tpr
FROM run"""


def segment_mean_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled customers by their segment's response rate; report metrics at 30%.

    The segment is (sales channel, vehicle damage), null keys forming their own
    segment.  The per-segment table is tiny, so the join back is a broadcast
    once adaptive execution has measured it, and the hot channel causes no skew.
    """
    from leadrank.operators.customers import clean_customer_table, labelled

    users, insurance, vehicle = (read_table(spark, data_dir, n) for n in ("users", "insurance", "vehicle"))
    rows = labelled(clean_customer_table(users, insurance, vehicle)).select(
        "id", "response", "policy_sales_channel", "vehicle_damage"
    )
    segments = rows.groupBy("policy_sales_channel", "vehicle_damage").agg(
        (F.sum("response") / F.count(F.lit(1))).alias("score")
    )
    seg = segments.select(
        F.col("policy_sales_channel").alias("s_channel"), F.col("vehicle_damage").alias("s_damage"), "score"
    )
    cond = rows["policy_sales_channel"].eqNullSafe(seg["s_channel"]) & rows["vehicle_damage"].eqNullSafe(seg["s_damage"])
    scored = rows.join(seg, cond, "inner").select("id", "response", "score")
    at = M.metrics_at_k(rows_at(scored, M.place_at_k(K)), group=[], k=K)
    return at.select("rows", "rows_read", "hits", "precision_at_k", "recall_at_k", "f1_at_k")


def _segment_sql() -> str:
    from leadrank.plans.sql import CLEAN_CUSTOMERS_CTE

    return f"""WITH {CLEAN_CUSTOMERS_CTE},
l AS (SELECT * FROM clean WHERE response IS NOT NULL),
s AS (
  SELECT policy_sales_channel AS ch, vehicle_damage AS dm, sum(response) / count(*)::DOUBLE AS score
  FROM l GROUP BY policy_sales_channel, vehicle_damage
),
x AS (
  SELECT l.id, l.response, s.score FROM l JOIN s
    ON l.policy_sales_channel IS NOT DISTINCT FROM s.ch AND l.vehicle_damage IS NOT DISTINCT FROM s.dm
),
r AS (
  SELECT id, response, row_number() OVER (ORDER BY score DESC, id) AS rank,
         CAST(sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) OVER (
              ORDER BY score DESC, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS hits,
         count(*) OVER () AS n,
         sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) OVER () AS p
  FROM x
),
m AS (
  SELECT n, rank, hits, hits / rank::DOUBLE AS pr, CASE WHEN p > 0 THEN hits / p::DOUBLE END AS rc
  FROM r WHERE rank = least(CAST(floor(n * 0.3::DOUBLE) AS BIGINT) + 1, n)
)
SELECT n AS rows, rank AS rows_read, hits, pr AS precision_at_k, rc AS recall_at_k,
       CASE WHEN pr + rc <> 0 THEN 2 * pr * rc / (pr + rc) END AS f1_at_k
FROM m"""


SEGMENT_MEAN_METRICS_AT_K_SQL = _segment_sql()


def segment_response_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate and lift of every (sales channel, vehicle damage) segment of labelled customers.

    rows, positives, rate = positives / rows, share = segment rows / all labelled rows, and
    lift = rate / overall rate (null without positives); null keys form their own segment.  It
    is the table behind the segment scorer and tells the sales team which channels to work.
    """
    from pyspark.sql import Window

    from leadrank.operators.customers import clean_customer_table, labelled

    users, insurance, vehicle = (read_table(spark, data_dir, n) for n in ("users", "insurance", "vehicle"))
    rows = labelled(clean_customer_table(users, insurance, vehicle))
    seg = rows.groupBy("policy_sales_channel", "vehicle_damage").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("response") == 1, 1).otherwise(0)).cast("long").alias("positives")
    )
    everyone = Window.partitionBy(F.lit(1))
    total_rows = F.sum("rows").over(everyone)
    total_pos = F.sum("positives").over(everyone)
    rate = F.col("positives") / F.col("rows")
    return seg.select(
        "policy_sales_channel",
        "vehicle_damage",
        "rows",
        "positives",
        rate.alias("rate"),
        (F.col("rows") / total_rows).alias("share"),
        F.when(total_pos > 0, rate / (total_pos / total_rows)).alias("lift"),
    )


def _segment_lift_sql() -> str:
    from leadrank.plans.sql import CLEAN_CUSTOMERS_CTE

    return f"""WITH {CLEAN_CUSTOMERS_CTE},
s AS (
  SELECT policy_sales_channel, vehicle_damage, count(*) AS rows,
         CAST(sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives
  FROM clean WHERE response IS NOT NULL GROUP BY policy_sales_channel, vehicle_damage
),
t AS (SELECT sum(rows) AS n, sum(positives) AS p FROM s)
SELECT policy_sales_channel, vehicle_damage, rows, positives, positives / rows::DOUBLE AS rate,
       rows / t.n::DOUBLE AS share,
       CASE WHEN t.p > 0 THEN (positives / rows::DOUBLE) / (t.p / t.n::DOUBLE) END AS lift
FROM s, t"""


SEGMENT_RESPONSE_LIFT_SQL = _segment_lift_sql()


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of stored runs, how much better one ranks the customers that both scored, and how sure that is."""
    return M.compare_pairs(_labelled(spark, data_dir).where(~F.isnan("score")))


# Win shares by mid-ranks, within the customers that a pair of models shares.
COMPARE_MODEL_RUNS_SQL = """WITH
s AS (SELECT DISTINCT id, model, score FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
b AS (
  SELECT x.model AS model_a, y.model AS model_b, x.id, x.score AS sa, y.score AS sb, CASE WHEN i.response = 1 THEN 1 ELSE 0 END AS pos
  FROM s x JOIN s y ON x.id = y.id AND x.model < y.model JOIN insurance i ON i.id = x.id WHERE i.response IS NOT NULL
),
r AS (
  SELECT *, sum(pos) OVER p AS np, sum(1 - pos) OVER p AS nn,
         rank() OVER (PARTITION BY model_a, model_b ORDER BY sa) + (count(*) OVER (PARTITION BY model_a, model_b, sa) - 1) / 2.0 AS all_a,
         rank() OVER (PARTITION BY model_a, model_b ORDER BY sb) + (count(*) OVER (PARTITION BY model_a, model_b, sb) - 1) / 2.0 AS all_b,
         rank() OVER (PARTITION BY model_a, model_b, pos ORDER BY sa) + (count(*) OVER (PARTITION BY model_a, model_b, pos, sa) - 1) / 2.0 AS own_a,
         rank() OVER (PARTITION BY model_a, model_b, pos ORDER BY sb) + (count(*) OVER (PARTITION BY model_a, model_b, pos, sb) - 1) / 2.0 AS own_b
  FROM b WINDOW p AS (PARTITION BY model_a, model_b)
),
w AS (
  SELECT model_a, model_b, pos, np,
         CASE WHEN pos = 1 THEN (all_a - own_a) / nullif(nn, 0) ELSE 1 - (all_a - own_a) / nullif(np, 0) END AS wa,
         CASE WHEN pos = 1 THEN (all_b - own_b) / nullif(nn, 0) ELSE 1 - (all_b - own_b) / nullif(np, 0) END AS wb
  FROM r
),
g AS (
  SELECT model_a, model_b, count(*) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
         avg(wa) FILTER (WHERE pos = 1) AS auc_a, avg(wb) FILTER (WHERE pos = 1) AS auc_b,
         sqrt(var_samp(wa - wb) FILTER (WHERE pos = 1) / sum(pos) + var_samp(wa - wb) FILTER (WHERE pos = 0) / sum(1 - pos)) AS std_error
  FROM w GROUP BY model_a, model_b
)
SELECT model_a, model_b, rows, positives, auc_a, auc_b, auc_a - auc_b AS difference, std_error,
       CASE WHEN std_error >= 1e-12 THEN (auc_a - auc_b) / std_error END AS z
FROM g"""


def blend_model_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one score per customer, learned from all stored runs, that ranks customers better than any of them."""
    scores = read_table(spark, data_dir, "model_scores").where(F.col("score").isNotNull() & ~F.isnan("score"))
    once = dealt(scores, scores.count(), "id").dropDuplicates(["id", "model"])
    blended = blend_scores(once, read_table(spark, data_dir, "insurance"))
    return write_table(blended, output_path(spark, f"blended_scores/{dataset_key(data_dir)}", out_dir))
