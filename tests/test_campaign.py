"""Explained, blended, compared and refreshed customers on small rows, against results worked out in plain Python."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from leadrank.operators import ranking
from leadrank.operators.blend import blend_scores
from leadrank.operators.customers import refreshed_customers
from leadrank.operators.explain import shapley_values, typical_values
from leadrank.operators.metrics import compare_pairs, roc_auc
from leadrank.plans.evaluation import blend_model_scores


def test_typical_values(spark):
    rows = [(3.0, "Yes", 1), (3.0, "No", 2), (1.0, "No", 3), (1.0, "Yes", 9), (None, None, None), (float("nan"), None, None)]
    rows = spark.createDataFrame(rows, "channel double, damage string, age long").withColumn("empty", F.lit(None).cast("double"))
    assert typical_values(rows, ["channel", "damage"], ["age", "empty"]) == {"channel": 1.0, "damage": "No", "age": 2.0, "empty": None}


def test_shapley_values_equal_the_mean_over_all_orders(spark):
    typical = {"x": 1.0, "y": "No", "z": 2}
    people = [(1, 5.0, "Yes", 2), (2, 1.0, "No", 2), (3, None, "Yes", 7)]

    def value(x, y, z):
        return (x or 0.5) * (3 if y == "Yes" else 1) + z * z * (x or 0.5)

    formula = F.coalesce("x", F.lit(0.5)) * F.when(F.col("y") == "Yes", 3).otherwise(1) + F.col("z") * F.col("z") * F.coalesce("x", F.lit(0.5))
    rows = spark.createDataFrame(people, "id long, x double, y string, z long")
    got = {r["id"]: r for r in shapley_values(rows, typical, lambda d: d.withColumn("score", formula)).collect()}
    for id_, *own in people:
        want, orders = dict.fromkeys(typical, 0.0), list(itertools.permutations(range(3)))
        for order in orders:
            now = list(typical.values())
            for i in order:
                before, now[i] = value(*now), own[i]
                want[list(typical)[i]] += (value(*now) - before) / len(orders)
        assert [got[id_][c] for c in typical] == pytest.approx(list(want.values()))
        assert sum(got[id_][c] for c in typical) == pytest.approx(got[id_]["score"] - got[id_]["base_score"])
    assert [got[2][c] for c in typical] == [0, 0, 0]


def _scored(n: int, seed: int):
    """Made-up answers and the scores of three noisy models; the third one has not seen every customer."""
    draw = random.Random(seed)
    answers, scores = [], []
    for i in range(n):
        truth = draw.gauss(0, 1)
        answers.append((i, None if i % 9 == 0 else int(truth + draw.gauss(0, 1) > 1)))
        for m in "abc":
            if m != "c" or i % 5:
                scores.append((i, m, 1 / (1 + 2.718281828 ** -(truth + draw.gauss(0, 1)))))
    return answers, scores


def test_blend_beats_each_model_and_never_sees_the_own_answer(spark):
    answers, scores = _scored(6000, 1)
    scores = spark.createDataFrame(scores, "id long, model string, score double")
    table = lambda rows: spark.createDataFrame(rows, "id long, response long")
    got = {r["id"]: r for r in blend_scores(scores, table(answers)).collect()}
    assert len(got) == 6000 and all(0 <= r["score"] <= 1 for r in got.values())
    assert got[5]["models"] == 2 and got[6]["models"] == 3
    blended = spark.createDataFrame([("blend", i, r["score"]) for i, r in got.items()], "model string, id long, score double")
    every = blended.unionByName(scores).join(table(answers).where("response IS NOT NULL"), "id")
    area = {r["model"]: r["roc_auc"] for r in roc_auc(every).collect()}
    assert area.pop("blend") > max(area.values())
    answers[7] = (7, 1 - answers[7][1])
    assert next(r for r in blend_scores(scores, table(answers)).collect() if r["id"] == 7)["score"] == got[7]["score"]


def test_blend_of_large_tables_keeps_its_parts(spark, monkeypatch, tmp_path):
    """Merged parts would grow with the table, and with them what one task holds."""
    monkeypatch.setattr(ranking, "SLICE_ROWS", 1000)
    spark.range(4000).selectExpr("id", "'m' AS model", "(id * 7919) % 1009 / 1009D AS score").write.parquet(str(tmp_path / "model_scores.parquet"))
    answers = "id", "0L AS previously_insured", "1D AS annual_premium", "1L AS vintage", "cast(id % 3 = 0 AS long) AS response"
    spark.range(4000).selectExpr(*answers).write.parquet(str(tmp_path / "insurance.parquet"))
    blended = blend_model_scores(spark, str(tmp_path), str(tmp_path / "out"))
    assert blended.count() == 4000
    assert len(blended.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_blend_without_answers_or_scores(spark):
    scores = spark.createDataFrame([(1, "a", 0.2), (2, "a", 0.9)], "id long, model string, score double")
    nobody = spark.createDataFrame([], "id long, response long")
    assert {r["score"] for r in blend_scores(scores, nobody).collect()} == {0.5}
    assert blend_scores(scores.limit(0), nobody).count() == 0


def test_comparison_ignores_the_scale_of_scores_and_needs_both_classes(spark):
    rows = [("a", i, s, r) for i, (s, r) in enumerate([(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.2, 0)])]
    rows += [("b", i, s * s, r) for _, i, s, r in rows] + [("c", 0, 0.5, 0), ("c", 2, 0.5, 0)]
    got = {(r["model_a"], r["model_b"]): r for r in compare_pairs(spark.createDataFrame(rows, "model string, id long, score double, response long")).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    same, thin = got["a", "b"], got["a", "c"]
    assert same["auc_a"] == same["auc_b"] == pytest.approx(5.5 / 6) and same["difference"] == 0 and same["z"] is None
    assert (thin["rows"], thin["positives"], thin["auc_a"], thin["difference"], thin["std_error"]) == (2, 0, None, None, None)


def test_refresh_takes_the_newest_known_value(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    columns = "id long, gender string, age long, region_code double, policy_sales_channel double, previously_insured long, annual_premium double, vintage long"
    tail = ", driving_license long, vehicle_age string, vehicle_damage string"
    base = spark.createDataFrame(
        [(1, " male", 30, 5.0, 1.0, 0, 9.0, 10, 1, 1, "<1 Year", "yes"), (2, "Female", 40, 6.0, 1.0, 0, 9.0, 10, None, 1, None, "No")],
        columns + ", response long" + tail,
    )
    told = [
        (1, None, 31, float("nan"), None, None, None, None, None, None, None, day(3), 7, 0),
        (1, "MALE", 29, None, None, None, None, None, None, None, None, day(2), 8, 0),  # came later, but is older
        (2, "Maybe", 40, None, None, None, None, None, None, None, None, day(1), 1, 0),
        (3, "female", 50, None, None, None, None, None, None, "1-2 year", None, day(1), 2, 0),
        (3, None, 51, None, None, None, None, None, None, None, None, day(1), 2, 1),
        (None, "Male", 20, None, None, None, None, None, None, None, None, day(1), 3, 0),
    ]
    records = spark.createDataFrame(told, columns + tail + ", told_at timestamp, request_id long, record_index int")
    got = {r["id"]: r for r in refreshed_customers(base, records).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["gender"], got[1]["age"], got[1]["region_code"], got[1]["response"], got[1]["status"]) == ("Male", 31, 5.0, 1, "changed")
    assert got[1]["updated_at"] == day(3) and got[1]["vehicle_age"] == "< 1 Year"
    assert (got[2]["gender"], got[2]["status"]) == ("Female", "unchanged")
    assert (got[3]["gender"], got[3]["age"], got[3]["vehicle_age"], got[3]["response"], got[3]["status"]) == ("Female", 51, "1-2 Year", None, "new")
