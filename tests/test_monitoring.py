"""Call plans, drift and calibration on small rows, against results worked out in plain Python."""

import pytest

from leadrank.operators.drift import compare_sides, side_counts
from leadrank.plans.campaign import call_plan
from leadrank.plans.monitoring import compare_scores


def test_call_plan_fills_months_and_ends_at_full_reach(spark):
    scores = {5: 0.5, 3: 0.5, 9: 0.1, 1: None, 7: 0.7, 2: None, 8: 0.2}
    rows = spark.createDataFrame(list(scores.items()), "id long, score double").repartition(5)
    plan = sorted(call_plan(rows, capacity=3).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in plan] == [7, 3, 5, 8, 9, 1, 2]
    assert [r["rank"] for r in plan] == list(range(1, 8))
    assert [r["month"] for r in plan] == [1, 1, 1, 2, 2, 2, 3]
    assert [r["reach"] for r in plan] == pytest.approx([0.35, 0.6, 0.85, 0.95, 1, 1, 1])
    assert plan[-1]["reach"] == 1


def test_call_plan_without_any_score_has_no_reach(spark):
    plan = call_plan(spark.createDataFrame([(1, None), (2, 0.0)], "id long, score double")).collect()
    assert {r["id"]: r["reach"] for r in plan} == {1: None, 2: None}
    assert call_plan(spark.createDataFrame([], "id long, score double")).count() == 0


def test_sides_compare_by_value(spark):
    nan = float("nan")
    base = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (2.0, "b"), (nan, None)], "x double, s string")
    other = spark.createDataFrame([(2.0, "b"), (3.0, "c"), (None, "c")], "x double, s string")
    got = {r["attribute"]: r.asDict() for r in compare_sides(side_counts(base, other, ["x", "s"])).collect()}
    x, s = got["x"], got["s"]
    assert (x["base_rows"], x["base_missing"], x["other_rows"], x["other_missing"], x["unseen"]) == (3, 1, 2, 1, 1)
    assert x["step"] == pytest.approx(1 / 2)  # up to 2: all of the base, half of the other side
    assert (s["base_rows"], s["base_missing"], s["other_rows"], s["other_missing"], s["unseen"]) == (3, 1, 3, 0, 2)
    assert s["share"] == pytest.approx((2 / 3 + 0 + 2 / 3) / 2)
    nothing = compare_sides(side_counts(base, other.limit(0), ["x"])).first()
    assert nothing["other_rows"] == 0 and nothing["step"] is None and nothing["share"] is None


def test_score_percentiles_and_gap(spark):
    before = spark.createDataFrame([(i / 10,) for i in range(11)] + [(None,)], "score double")
    after = spark.createDataFrame([(0.5 + i / 20,) for i in range(11)], "score double")
    rows = compare_scores(before, after, "run").orderBy("percentile").collect()
    assert [r["percentile"] for r in rows] == list(range(10, 100, 10))
    assert [r["validation_score"] for r in rows] == pytest.approx([p / 100 for p in range(10, 100, 10)])
    assert [r["shift"] for r in rows] == pytest.approx([0.5 - p / 200 for p in range(10, 100, 10)])
    assert {(r["validation_rows"], r["request_rows"]) for r in rows} == {(11, 11)}
    assert rows[0]["distance"] == pytest.approx(5 / 11)
    empty = compare_scores(before, after.limit(0), "run").first()
    assert empty["request_score"] is None and empty["shift"] is None and empty["distance"] is None
