"""Model pipelines: score range, hold-out signal, save and reload, reruns, scoring consistency."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from leadrank.operators import metrics as M
from leadrank.operators.models import AdaBoostStumps, propensity_pipeline
from leadrank.plans import training as T
from leadrank.plans.profiling import clean_customers
from tests.helpers import scale_dir


@pytest.fixture(scope="module")
def parts(spark):
    split = T.labelled_split(spark, scale_dir("sf0.01"))
    return T._parts(split)


def _auc(scored):
    return M.roc_auc(scored.where(F.col("score").isNotNull()), group=[]).first()["roc_auc"]


@pytest.mark.parametrize("name,overrides", [("boosted_trees", {"maxIter": 10}), ("adaboost", {"rounds": 10}), ("logistic", {})])
def test_scores_are_probabilities_with_signal(parts, name, overrides):
    train, valid = parts
    scored = T.fit_and_score(name, train, valid, **overrides)
    stats = scored.agg(F.count("*").alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi"),
                       F.count("score").alias("scored")).first()
    assert stats["n"] == valid.count() == stats["scored"]
    assert 0.0 <= stats["lo"] and stats["hi"] <= 1.0
    assert _auc(scored) >= 0.75


def test_save_reload_scores_identically(spark, parts, tmp_path):
    train, valid = parts
    model = propensity_pipeline("boosted_trees", maxIter=5).fit(train)
    path = str(tmp_path / "model")
    model.write().save(path)
    again = PipelineModel.load(path)
    a = {r["id"]: r["score"] for r in model.transform(valid).select("id", "score").collect()}
    b = {r["id"]: r["score"] for r in again.transform(valid).select("id", "score").collect()}
    assert a == b


def test_adaboost_reruns_identically(parts):
    train, valid = parts
    a = {r["id"]: r["score"] for r in T.fit_and_score("adaboost", train, valid, rounds=5).collect()}
    b = {r["id"]: r["score"] for r in T.fit_and_score("adaboost", train, valid, rounds=5).collect()}
    assert a == b


def test_score_depends_only_on_the_row(spark, parts):
    train, _ = parts
    model = propensity_pipeline("boosted_trees", maxIter=5).fit(train)
    customers = clean_customers(spark, scale_dir("sf0.001"))
    whole = {r["id"]: r["score"] for r in model.transform(customers).select("id", "score").collect()}
    part = customers.where(F.col("id") % 3 == 0).repartition(5)
    some = {r["id"]: r["score"] for r in model.transform(part).select("id", "score").collect()}
    assert all(whole[i] == s for i, s in some.items())


def test_knn_scores_are_sevenths(spark):
    scores = T.knn_score(spark, scale_dir("sf0.001")).collect()
    assert scores and all(abs(r["score"] * 7 - round(r["score"] * 7)) < 1e-9 for r in scores)


def test_feature_importance_laws(spark):
    rows = T.feature_importance(spark, scale_dir("sf0.001")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    values = [r["importance"] for r in rows]
    assert all(v >= 0 for v in values) and values == sorted(values, reverse=True)
    assert {"vehicle_damage", "previously_insured"} & {r["feature"] for r in rows[:3]}


def test_adaboost_rounds_pass_over_counts_of_equal_rows(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id % 4D AS a", "id % 3D AS b", "cast(id % 4 = 0 OR id % 7 = 0 AS double) AS label")
    kept, whole = [], type(rows).checkpoint

    def checkpoint(df, *args, **kwargs):
        kept.append(whole(df, *args, **kwargs))
        return kept[-1]

    monkeypatch.setattr(type(rows), "checkpoint", checkpoint)
    model = AdaBoostStumps(inputCols=["a", "b"], rounds=3).fit(rows)
    assert [k.count() for k in kept] == [rows.distinct().count()]
    scores = {r["a"]: r["score"] for r in model.transform(rows).collect()}
    # the first stump holds all that the columns tell: a = 0 is always positive, the others in one case of seven
    assert scores[0.0] > 0.99 and all(scores[a] == pytest.approx(1 / 7, abs=0.02) for a in (1.0, 2.0, 3.0))
