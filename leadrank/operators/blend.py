"""One score from the scores of several models, learned from known responses.

A logistic regression weighs the models.  Each gives it three columns: the log odds of its score, how far the score is from
the model's mean, and whether it scored the customer at all.  The labelled customers are dealt out to folds by a hash of
their id, and each is scored by the fit that left out its fold, so no customer's own answer shapes its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.functions.numeric import seeded_hash
from leadrank.operators.logistic import Fit, fit_many

FOLDS = 10
SEED = 7
#: Scores are read as if they were at least this far from 0 and 1.
EDGE = 1e-3
#: The inverse strength of the penalty on the weights.
C = 10.0


def blend_scores(scores: DataFrame, answers: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """id, response, models and score of every id in ``scores`` (id, model, score; one row per id and model).

    ``answers`` has id and response.  ``models`` counts the scores of an id; one that a model did not score gets that
    model's mean, and a column of its own says so.  Without a known response every score is one half.
    """
    models = [r[0] for r in scores.select("model").distinct().orderBy("model").collect()]
    wide = scores.groupBy("id").pivot("model", models).agg(F.first("score")) if models else scores.select("id")
    wide = wide.toDF("id", *[f"s{i}" for i in range(len(models))])
    given = [F.col(f"s{i}").isNotNull().cast("int") for i in range(len(models))]
    wide = wide.join(answers.select("id", "response"), "id", "left").withColumn("models", sum(given, F.lit(0)))
    fold = F.when(F.col("response").isNotNull(), F.pmod(seeded_hash(seed, "id"), F.lit(folds)).cast("int")).otherwise(folds)
    wide = wide.withColumn("fold", fold).checkpoint(eager=True)

    def odds(i: int) -> Column:
        inner = F.least(F.greatest(F.col(f"s{i}"), F.lit(EDGE)), F.lit(1 - EDGE))
        return F.ln(inner / (1 - inner))

    measured = [m for i in range(len(models)) for m in (odds(i), F.col(f"s{i}"))]
    sizes = wide.agg(F.count(F.lit(1)), *[f(m) for m in measured for f in (F.avg, F.stddev_pop)]).first()
    columns = {}
    for k, m in enumerate(measured):
        mean, deviation = sizes[1 + 2 * k] or 0.0, sizes[2 + 2 * k] or 1.0
        columns[f"x{k}"] = F.coalesce((m - F.lit(mean)) / F.lit(deviation), F.lit(0.0))
    columns |= {f"x{len(measured) + i}": F.col(f"s{i}").isNull().cast("double") for i in range(len(models))}

    rows = wide.withColumns(columns)
    known = rows.where(F.col("response").isNotNull()).withColumns({"label": (F.col("response") == 1).cast("double"), "repeat": F.lit(0)})
    # the last fit leaves out no labelled customer and scores all others
    weights = fit_many(known, list(columns), [Fit(C, 0, f) for f in range(folds + 1)])
    own = [F.element_at(F.array(*[F.lit(float(w)) for w in line]), F.col("fold") + 1) for line in weights]
    margin = sum((w * F.col(x) for w, x in zip(own, columns)), own[-1])
    # rounded, since the order in which tasks finish moves the last digits of a fit
    return rows.select("id", "response", "models", F.round(1 / (1 + F.exp(-margin)), 9).alias("score"))
