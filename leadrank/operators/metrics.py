"""Ranking metrics and campaign answers over scored, labelled rows.

Inputs are DataFrames with a group key (``model``), ``id``, ``score`` and a
0/1 ``response``.  Everything that needs an order uses the exact ranking of
``leadrank.operators.ranking``; everything else is a single aggregation with
map-side partial aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.operators.ranking import dealt, rank_by_score, running_totals


def labelled_scores(model_scores: DataFrame, insurance: DataFrame) -> DataFrame:
    """Stored scores with exact repeats counted once and null scores dropped,
    inner-joined on ``id`` to the insurance rows whose response is known.

    Partitioning by ``id`` first lets both the de-duplication on (id, model)
    and the join on id reuse one shuffle of the scores.
    """
    known = model_scores.where(F.col("score").isNotNull())
    scores = dealt(known, model_scores.count(), "id").dropDuplicates(["id", "model"])
    labels = insurance.where(F.col("response").isNotNull()).select("id", "response")
    return scores.join(labels, "id", "inner").select("model", "id", "score", "response")


def score_ranking(ranked: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Per ranked row: running hits, precision = hits/rank, recall = hits/positives."""
    return ranked.select(
        *group,
        "id",
        "score",
        "response",
        "rank",
        "hits",
        (F.col("hits") / F.col("rank")).alias("precision"),
        F.when(F.col("hits_total") > 0, F.col("hits") / F.col("hits_total")).alias("recall"),
    )


def rows_read_at(k: float, exact_k: bool = False):
    """Rows covered by reading a ranking at fraction ``k``.

    By default the read covers ``floor(n*k) + 1`` rows (the row at 0-based
    position ``floor(n*k)``), capped at n; ``exact_k`` reads ``floor(n*k)``.
    The product is taken in double arithmetic.
    """
    n = F.col("rows_total")
    base = F.floor(n.cast("double") * F.lit(float(k))).cast("long")
    read = base if exact_k else base + 1
    return F.least(read, n)


def place_at_k(k: float):
    """For ``rows_at``: the row that ``metrics_at_k`` reads."""
    return lambda rows, hits: [("rank", min(int(rows * k) + 1, rows))]


def places_of_budgets(budgets: Sequence[int]):
    """For ``rows_at``: the rows that ``capture_at_budget`` reads."""
    return lambda rows, hits: [("rank", min(b, rows)) for b in budgets]


def place_of_target(target: float):
    """For ``rows_at``: the row that ``calls_for_target`` reads; without positives, any."""
    return lambda rows, hits: [("hits", math.ceil(target * hits))] if hits else [("rank", rows)]


def f1(p, r):
    return F.when((p + r) != 0, 2 * p * r / (p + r))


def metrics_at_k(ranked: DataFrame, group: Sequence[str] = ("model",), k: float = 0.3, exact_k: bool = False) -> DataFrame:
    """Precision, recall and F1 at the top fraction ``k`` of each group's ranking."""
    at = ranked.where(F.col("rank") == rows_read_at(k, exact_k))
    precision = F.col("hits") / F.col("rank")
    recall = F.when(F.col("hits_total") > 0, F.col("hits") / F.col("hits_total"))
    return at.select(
        *group,
        F.col("rows_total").alias("rows"),
        F.col("hits_total").alias("positives"),
        F.col("rank").alias("rows_read"),
        "hits",
        precision.alias("precision_at_k"),
        recall.alias("recall_at_k"),
    ).withColumn("f1_at_k", f1(F.col("precision_at_k"), F.col("recall_at_k")))


def capture_at_budget(ranked: DataFrame, budgets: Sequence[int], group: Sequence[str] = ("model",)) -> DataFrame:
    """Share of positives reached when calling the top ``min(budget, rows)`` of each group."""
    calls = {b: F.least(F.lit(int(b)).cast("long"), F.col("rows_total")) for b in budgets}
    hit_any = None
    for c in calls.values():
        cond = F.col("rank") == c
        hit_any = cond if hit_any is None else (hit_any | cond)
    few = ranked.where(hit_any)
    per_budget = few.withColumn("budget", F.explode(F.array(*[F.lit(int(b)).cast("long") for b in budgets])))
    per_budget = per_budget.where(F.col("rank") == F.least(F.col("budget"), F.col("rows_total")))
    return per_budget.select(
        *group,
        "budget",
        F.col("rank").alias("calls"),
        "hits",
        F.col("hits_total").alias("positives"),
        F.when(F.col("hits_total") > 0, F.col("hits") / F.col("hits_total")).alias("capture"),
    )


def calls_for_target(ranked: DataFrame, target: float = 0.8, group: Sequence[str] = ("model",)) -> DataFrame:
    """Fewest top-ranked calls whose hits reach ``target`` of the group's positives.

    Hits never decrease with rank, so the first qualifying rank and its hits are
    both minima over the qualifying rows: one aggregation, no second pass.
    """
    reach = (F.col("hits_total") > 0) & (F.col("hits").cast("double") >= F.lit(float(target)) * F.col("hits_total"))
    out = ranked.groupBy(*group).agg(
        F.min(F.when(reach, F.col("rank"))).alias("calls"),
        F.min(F.when(reach, F.col("hits"))).alias("hits"),
        F.max("hits_total").alias("positives"),
    )
    return out.select(
        *group,
        F.lit(float(target)).alias("target"),
        "calls",
        "hits",
        "positives",
        F.when(F.col("positives") > 0, F.col("hits") / F.col("positives")).alias("share"),
    )


def class_rankings(scored: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Rank each group once per class: class 1 by score, class 0 by ``1 - score``.

    Returns ``rank``, ``hits`` (rows of the class so far), ``rows_total`` and
    ``hits_total`` (rows of the class) per (group, class).
    """
    both = scored.select(
        *group,
        "id",
        "response",
        F.explode(
            F.array(
                F.struct(F.lit(1).cast("long").alias("class"), F.col("score").alias("key")),
                F.struct(F.lit(0).cast("long").alias("class"), (F.lit(1.0) - F.col("score")).alias("key")),
            )
        ).alias("c"),
    ).select(*group, "id", "response", "c.class", "c.key")
    is_class = F.when(F.col("response") == F.col("class"), 1).otherwise(0).cast("long")
    order = [F.col("key").desc(), F.col("id").asc()]
    return running_totals(both, order, [*group, "class"], {"hits": is_class})


def cumulative_gain(scored: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Gain curve per group and class, with a (0, 0) start point per curve."""
    ranked = class_rankings(scored, group).where(F.col("hits_total") > 0)
    points = ranked.select(
        *group,
        "class",
        "rank",
        (F.col("rank") / F.col("rows_total")).alias("contacted"),
        (F.col("hits") / F.col("hits_total")).alias("gain"),
    )
    start = ranked.where(F.col("rank") == 1).select(
        *group, "class", F.lit(0).cast("long").alias("rank"), F.lit(0.0).alias("contacted"), F.lit(0.0).alias("gain")
    )
    return points.unionByName(start)


def lift_curve(scored: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Lift = gain / share contacted, one point per rank, per group and class."""
    ranked = class_rankings(scored, group).where(F.col("hits_total") > 0)
    contacted = F.col("rank") / F.col("rows_total")
    gain = F.col("hits") / F.col("hits_total")
    return ranked.select(*group, "class", "rank", contacted.alias("contacted"), (gain / contacted).alias("lift"))


def score_counts(scored: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Positives and negatives per distinct score of each group (pre-aggregated)."""
    pos = F.when(F.col("response") == 1, 1).otherwise(0)
    return scored.groupBy(*group, "score").agg(
        F.sum(pos).cast("long").alias("pos"), F.sum(1 - pos).cast("long").alias("neg")
    )


def _roc_running(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    counts = score_counts(scored, group)
    order = [F.col("score").desc()]
    return running_totals(counts, order, group, {"tp": F.col("pos"), "fp": F.col("neg")}, rank_col="step")


def roc_curve(scored: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """ROC points per group: one per distinct score threshold plus the (0, 0) start."""
    run = _roc_running(scored, group)
    fpr = F.when(F.col("fp_total") > 0, F.col("fp") / F.col("fp_total"))
    tpr = F.when(F.col("tp_total") > 0, F.col("tp") / F.col("tp_total"))
    points = run.select(*group, F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    start = run.where(F.col("step") == 1).select(
        *group,
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("fp_total") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("tp_total") > 0, F.lit(0.0)).alias("tpr"),
    )
    return points.unionByName(start)


def roc_auc(scored: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half.

    With ``pos`` and ``neg`` per distinct score and ``tp`` the positives at or
    above it, AUC = sum(neg * (tp - pos/2)) / (P * N).
    """
    run = _roc_running(scored, group)
    area = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos") / 2.0)
    out = run.groupBy(*group).agg(
        F.sum(area).alias("area"),
        F.max("tp_total").alias("positives"),
        F.max("fp_total").alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return out.select(*group, (F.col("positives") + F.col("negatives")).alias("rows"), "positives", auc.alias("roc_auc"))


def leaderboard(ranked: DataFrame, k: float = 0.3) -> DataFrame:
    """Per model of one ranking: rows, positives, precision, recall and F1 at ``k``, and exact ROC AUC.

    A score's last rank knows the positives at or above it, so the area needs no second ranking.
    """
    positive = F.col("response") == 1
    scores = ranked.groupBy("model", "score").agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"), F.max("hits").alias("tp")
    )
    area = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos") / 2.0)
    auc = scores.groupBy("model").agg((F.sum(area) / F.nullif(F.sum("pos").cast("double") * F.sum("neg"), F.lit(0.0))).alias("roc_auc"))
    return metrics_at_k(ranked, k=k).join(auc, "model").select(
        "model", "rows", "positives", "precision_at_k", "recall_at_k", "f1_at_k", "roc_auc"
    )


def approx_roc_auc(scored: DataFrame, group: Sequence[str] = ("model",), bins: int = 1 << 16) -> DataFrame:
    """ROC AUC from scores binned into ``bins`` equal-width bins over each group's range.

    Scores sharing a bin count as ties, so the error is at most half the share
    of (positive, negative) pairs whose different scores fall in one bin.  The
    binned table has at most ``bins`` rows per group, so the running sums over
    it run in an ordinary window.
    """
    from pyspark.sql import Window

    if not group:
        out = approx_roc_auc(scored.withColumn("__all", F.lit(0)), ["__all"], bins)
        return out.drop("__all")
    bounds = scored.groupBy(*group).agg(F.min("score").alias("__lo"), F.max("score").alias("__hi"))
    width = F.when(F.col("__hi") > F.col("__lo"), (F.col("__hi") - F.col("__lo")) / bins).otherwise(F.lit(1.0))
    b = F.least(F.floor((F.col("score") - F.col("__lo")) / width), F.lit(bins - 1)).cast("int")
    pos = F.when(F.col("response") == 1, 1).otherwise(0)
    binned = scored.join(bounds, list(group), "inner").groupBy(*group, b.alias("bin")).agg(F.sum(pos).cast("long").alias("pos"), F.sum(1 - pos).cast("long").alias("neg"))
    upto = Window.partitionBy(*group).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = binned.withColumn("tp", F.sum("pos").over(upto))
    area = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos") / 2.0)
    out = run.groupBy(*group).agg(
        F.sum(area).alias("area"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return out.select(
        *group, (F.col("positives") + F.col("negatives")).cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"), auc.alias("roc_auc"),
    )


def accuracy_at_threshold(scored: DataFrame, threshold: float = 0.5, group: Sequence[str] = ("model",)) -> DataFrame:
    """Share of rows where ``score > threshold`` agrees with ``response = 1``."""
    agree = ((F.col("score") > F.lit(float(threshold))) == (F.col("response") == 1)).cast("long")
    out = scored.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.sum(agree).alias("correct"))
    return out.select(*group, "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def top_n(df: DataFrame, n: int, group: Sequence[str] = ("model",), score: str = "score", key: str = "id") -> DataFrame:
    """The ``n`` highest-scored rows per group, ties broken by ``key``.

    Spark plans a per-partition group limit before the shuffle, so only ``n``
    rows per group and partition move.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(key).asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= n)


def ranked_labelled_scores(model_scores: DataFrame, insurance: DataFrame) -> DataFrame:
    """``labelled_scores`` ranked per model, with running hits and totals."""
    return rank_by_score(labelled_scores(model_scores, insurance), ["model"])


def compare_pairs(scored: DataFrame) -> DataFrame:
    """Whether one model ranks the customers that two of them scored better than the other: one row per pair of models.

    ``scored`` has model, id, score and response.  A customer's win share is the share of the customers of the other
    class that it is ranked rightly against, ties counting one half; its mean is the area under the ROC curve.  Both
    models see the same customers, so the error of the difference comes from each customer's own difference (DeLong's
    test).  Win shares are read off counts per distinct score, so no two customers are ever compared.
    """
    a, b = (scored.select("id", F.col("model").alias(f"model_{s}"), F.col("score").alias(f"score_{s}"), "response") for s in "ab")
    both = a.join(b.drop("response"), "id").where("model_a < model_b")
    positive = F.coalesce(F.col("response") == 1, F.lit(False))
    # customers with the same two scores and the same answer win alike
    alike = both.groupBy("model_a", "model_b", "score_a", "score_b", positive.alias("positive")).agg(F.count(F.lit(1)).alias("n"))
    alike = alike.checkpoint(eager=True)
    pair = ["model_a", "model_b"]
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])
    counts = (
        alike.select(*pair, "positive", "n", F.explode(sides).alias("s"))
        .groupBy(*pair, "s.side", "s.score")
        .agg(F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("pos"), F.sum(F.when(F.col("positive"), 0).otherwise(F.col("n"))).alias("neg"))
    )
    run = running_totals(counts, [F.col("score").asc()], [*pair, "side"], {"p": F.col("pos"), "q": F.col("neg")}, rank_col="step")
    wins = run.select(
        *pair,
        "side",
        "score",
        ((F.col("q") - F.col("neg") / 2) / F.nullif("q_total", F.lit(0))).alias("as_positive"),
        ((F.col("p_total") - F.col("p") + F.col("pos") / 2) / F.nullif("p_total", F.lit(0))).alias("as_negative"),
    )
    for s in "ab":
        own = wins.where(F.col("side") == s).select(*pair, F.col("score").alias(f"score_{s}"), "as_positive", "as_negative")
        won = F.when(F.col("positive"), F.col("as_positive")).otherwise(F.col("as_negative"))
        alike = alike.join(own, [*pair, f"score_{s}"]).withColumn(f"win_{s}", won).drop("as_positive", "as_negative")

    d, n = F.col("win_a") - F.col("win_b"), F.col("n")
    means = alike.groupBy(*pair, "positive").agg(
        F.sum("n").alias("m"), *[(F.sum(F.col(f"win_{s}") * n) / F.sum("n")).alias(f"auc_{s}") for s in "ab"], (F.sum(d * n) / F.sum("n")).alias("mean")
    )
    spread = alike.join(means.select(*pair, "positive", "m", "mean"), [*pair, "positive"]).groupBy(*pair, "positive").agg(
        (F.sum(n * (d - F.col("mean")) ** 2) / F.nullif(F.first("m") - 1, F.lit(0)) / F.first("m")).alias("variance")
    )
    of = lambda c, side: F.max(F.when(F.col("positive") == side, F.col(c)))
    total = means.join(spread, [*pair, "positive"]).groupBy(*pair).agg(
        F.sum("m").alias("rows"),
        F.coalesce(of("m", True), F.lit(0)).alias("positives"),
        *[of(f"auc_{s}", True).alias(f"auc_{s}") for s in "ab"],
        F.sqrt(of("variance", True) + of("variance", False)).alias("std_error"),
    )
    difference = F.col("auc_a") - F.col("auc_b")
    z = F.when(F.col("std_error") >= 1e-12, difference / F.col("std_error"))
    return total.select(*pair, "rows", "positives", "auc_a", "auc_b", difference.alias("difference"), "std_error", z.alias("z"))
