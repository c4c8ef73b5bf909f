"""Exact ranking, metrics at k, budgets, curves and AUC on small hand-checked tables."""

import pytest
from pyspark.sql import functions as F

from leadrank.operators import metrics as M
from leadrank.operators import ranking
from leadrank.operators.ranking import rank_by_score, rows_at

# Ten scored rows with ties at 0.8 and 0.5.
GOLDEN = [
    (1, 0.9, 1), (2, 0.8, 1), (3, 0.8, 0), (4, 0.7, 1), (5, 0.6, 0),
    (6, 0.5, 0), (7, 0.5, 1), (8, 0.3, 0), (9, 0.2, 0), (10, 0.1, 0),
]


@pytest.fixture
def golden(spark):
    return spark.createDataFrame([("m", i, s, r) for i, s, r in GOLDEN], "model string, id long, score double, response long")


def test_running_hits(golden):
    ranked = rank_by_score(golden, ["model"]).orderBy("rank").collect()
    assert [r["id"] for r in ranked] == list(range(1, 11))
    assert [r["hits"] for r in ranked] == [1, 2, 2, 3, 3, 3, 4, 4, 4, 4]
    assert all(r["rows_total"] == 10 and r["hits_total"] == 4 for r in ranked)


def test_metrics_at_k_reads_one_row_further(golden):
    at = M.metrics_at_k(rank_by_score(golden, ["model"]), k=0.3).first()
    assert at["rows_read"] == 4
    assert at["precision_at_k"] == pytest.approx(0.75)
    assert at["recall_at_k"] == pytest.approx(0.75)
    assert at["f1_at_k"] == pytest.approx(0.75)
    exact = M.metrics_at_k(rank_by_score(golden, ["model"]), k=0.3, exact_k=True).first()
    assert exact["rows_read"] == 3
    assert exact["precision_at_k"] == pytest.approx(2 / 3)
    assert exact["recall_at_k"] == pytest.approx(0.5)


def test_k_one_is_clamped_and_k_product_is_double(spark):
    rows = [("m", i, 1.0 - i / 100, i % 2) for i in range(100)]
    df = spark.createDataFrame(rows, "model string, id long, score double, response long")
    ranked = rank_by_score(df, ["model"])
    assert M.metrics_at_k(ranked, k=1.0).first()["rows_read"] == 100
    # int(100 * 0.29) is 28 in double arithmetic, so 29 rows are read
    assert M.metrics_at_k(ranked, k=0.29).first()["rows_read"] == 29


def test_calls_for_target_and_capture(golden):
    ranked = rank_by_score(golden, ["model"])
    calls = M.calls_for_target(ranked, 0.8).first()
    assert calls["calls"] == 7 and calls["hits"] == 4 and calls["share"] == pytest.approx(1.0)
    cap = {r["budget"]: r for r in M.capture_at_budget(ranked, [5, 50]).collect()}
    assert cap[5]["capture"] == pytest.approx(0.75)
    assert cap[50]["calls"] == 10 and cap[50]["capture"] == pytest.approx(1.0)


def test_lift_and_gain(golden):
    lift = {(r["class"], r["rank"]): r["lift"] for r in M.lift_curve(golden).collect()}
    assert lift[(1, 4)] == pytest.approx(1.875)
    assert lift[(1, 10)] == pytest.approx(1.0) and lift[(0, 10)] == pytest.approx(1.0)
    gain = M.cumulative_gain(golden).where("class = 1").orderBy("rank").collect()
    values = [r["gain"] for r in gain]
    assert values[0] == 0.0 and values[-1] == pytest.approx(1.0)
    assert values == sorted(values)


def test_roc_points_and_auc(golden):
    pts = M.roc_curve(golden).collect()
    counts = sorted((round(r["fpr"] * 6), round(r["tpr"] * 4)) for r in pts)
    assert counts == sorted([(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 4), (4, 4), (5, 4), (6, 4)])
    auc = M.roc_auc(golden).first()
    assert auc["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    approx = M.approx_roc_auc(golden).first()
    assert approx["roc_auc"] == pytest.approx(0.833333, abs=0.01)


def test_ties_and_single_class(spark):
    tied = spark.createDataFrame([("m", i, 0.5, i % 2) for i in range(1, 9)], "model string, id long, score double, response long")
    assert M.roc_auc(tied).first()["roc_auc"] == pytest.approx(0.5)
    ranked = rank_by_score(tied, ["model"]).orderBy("rank").collect()
    assert [r["id"] for r in ranked] == list(range(1, 9))
    one = spark.createDataFrame([("m", i, i / 10, 1) for i in range(1, 5)], "model string, id long, score double, response long")
    assert M.roc_auc(one).first()["roc_auc"] is None


def test_ranking_ignores_partitioning(spark):
    rows = [("a" if i % 3 else "b", i, float(i % 7) / 7, int(i % 5 == 0)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "model string, id long, score double, response long")
    base = {(r["model"], r["id"]): (r["rank"], r["hits"]) for r in rank_by_score(df, ["model"]).collect()}
    shuffled = df.repartition(13, F.rand(5))
    other = {(r["model"], r["id"]): (r["rank"], r["hits"]) for r in rank_by_score(shuffled, ["model"], ).collect()}
    assert base == other
    for model in ("a", "b"):
        ranks = sorted(v[0] for k, v in base.items() if k[0] == model)
        assert ranks == list(range(1, len(ranks) + 1))


def test_top_n_and_accuracy(golden):
    top = M.top_n(golden, 3).orderBy("rank").collect()
    assert [r["id"] for r in top] == [1, 2, 3]
    acc = M.accuracy_at_threshold(golden, 0.5).first()
    # score > 0.5 predicts 1 for ids 1-5; correct: 1, 2, 4 and 6, 8, 9, 10 -> 7
    assert acc["correct"] == 7 and acc["accuracy"] == pytest.approx(0.7)


def test_no_positives_and_empty_budget(spark):
    neg = spark.createDataFrame([("m", i, i / 10, 0) for i in range(1, 6)], "model string, id long, score double, response long")
    ranked = rank_by_score(neg, ["model"])
    calls = M.calls_for_target(ranked, 0.8).first()
    assert calls["calls"] is None and calls["hits"] is None and calls["share"] is None and calls["positives"] == 0
    at = M.metrics_at_k(ranked, k=0.3).first()
    assert at["recall_at_k"] is None and at["f1_at_k"] is None
    assert M.capture_at_budget(ranked, [3]).first()["capture"] is None
    top0 = rank_by_score(neg, [], label=None).where(F.col("rank") <= 0)
    assert top0.count() == 0


def test_empty_input(spark):
    empty = spark.createDataFrame([], "model string, id long, score double, response long")
    assert rank_by_score(empty, ["model"]).count() == 0
    assert M.roc_auc(empty).count() == 0


def test_single_places_equal_the_full_ranking(spark, monkeypatch):
    """Brackets are narrowed by score and, among equal scores, by id; infinite and undefined scores have their place too."""
    monkeypatch.setattr(ranking, "BRACKET_ROWS", 5)
    monkeypatch.setattr(ranking, "BRACKET_BINS", 7)
    odd = [float("inf"), float("-inf"), float("nan"), -0.0]
    rows = [("a", i, (i * 37 % 101) / 101, i % 3 % 2) for i in range(400)] + [("ties", i * i, 0.5, i % 2) for i in range(300)]
    rows += [("odd", i, odd[i % 4] if i < 8 else float(i), 0) for i in range(40)] + [("one", 7, 0.1, 1)]
    df = spark.createDataFrame(rows, "model string, id long, score double, response long").where("NOT isnan(score) OR id < 3")
    places = lambda n, h: [("rank", r) for r in (1, 2, n // 3, n) if r] + [("hits", x) for x in (1, h // 2, h) if x]
    got = {(r.model, r.rank): tuple(r)[3:] for r in rows_at(df, places, ["model"]).collect()}
    ranked = {(r.model, r.rank): (r.id, r.rank, r.hits, r.rows_total, r.hits_total, r.response) for r in rank_by_score(df, ["model"]).collect()}
    want = set()
    for model in {m for m, _ in ranked}:
        own = sorted((v for (m, _), v in ranked.items() if m == model), key=lambda v: v[1])
        for by, place in places(len(own), own[0][4]):
            if place > (len(own) if by == "rank" else own[0][4]):
                continue  # the group has no such place
            row = next(v for v in own if (v[1] == place if by == "rank" else v[2] == place))
            want.add((model, row[1]))
            assert got[(model, row[1])] == row[1:5]
    assert set(got) == want


def test_large_score_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    """The rows that one task joins and orders stay few, and the ranking stays the same."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scores = spark.range(4000).selectExpr("'m' AS model", "id", "(id * 7919) % 1009 / 1009D AS score")
    answers = spark.range(4000).selectExpr("id", "cast(id % 3 = 0 AS double) AS response")
    ranked = lambda: sorted(map(tuple, M.ranked_labelled_scores(scores, answers).select("id", "rank", "hits", "hits_total").collect()))
    want = ranked()
    monkeypatch.setattr(ranking, "SLICE_ROWS", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert M.labelled_scores(scores, answers).rdd.getNumPartitions() == 40 > usual
        assert ranked() == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_parts_of_large_score_tables_are_not_merged(spark, monkeypatch):
    """Merged parts would grow with the table, and with them what one task holds."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(ranking, "SLICE_ROWS", 1000)
    scores = spark.range(4000).selectExpr("'m' AS model", "id", "(id * 7919) % 1009 / 1009D AS score")
    answers = spark.range(4000).selectExpr("id", "cast(id % 3 = 0 AS long) AS response")
    assert M.labelled_scores(scores, answers).rdd.getNumPartitions() == usual
    assert M.ranked_labelled_scores(scores, answers).rdd.getNumPartitions() == usual
