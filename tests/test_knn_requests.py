"""Exact k-NN against brute force, and request payload parsing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadrank.operators import knn
from leadrank.operators.knn import knn_score
from leadrank.sources.requests import parse_records, with_parsed_body
from leadrank.sources.state import stored


def _brute(ref, qry, k):
    rx = np.array([r[1:3] for r in ref], float)
    ids = np.array([r[0] for r in ref])
    ys = np.array([r[3] for r in ref], float)
    out = {}
    for qid, a, b in qry:
        d = np.sqrt(((rx - np.array([a, b])) ** 2).sum(axis=1))
        out[qid] = ys[np.lexsort((ids, d))[:k]].mean()
    return out


@pytest.mark.parametrize("levels", [None, 1, 3])
def test_knn_matches_brute_force_with_ties_and_a_hot_spot(spark, levels):
    rng = np.random.default_rng(0)
    ref = [(i, float(rng.normal()), float(rng.normal() * 3), int(rng.random() < 0.3)) for i in range(1, 601)]
    # a third of the references at one location, and a grid of equal coordinates
    ref += [(1000 + i, 0.5, 0.5, i % 2) for i in range(300)]
    ref += [(2000 + i, float(i % 5), float(i // 5), 1) for i in range(25)]
    qry = [(10000 + i, float(rng.normal()), float(rng.normal() * 3)) for i in range(150)]
    qry += [(20000, 0.5, 0.5), (20001, 2.0, 2.0), (20002, 40.0, -40.0)]
    rdf = spark.createDataFrame(ref, "id long, a double, b double, response long")
    qdf = spark.createDataFrame(qry, "id long, a double, b double")
    got = {r["id"]: r["score"] for r in knn_score(rdf, qdf, ["a", "b"], 7, levels=levels).collect()}
    want = _brute(ref, qry, 7)
    assert set(got) == set(want)
    for q, v in want.items():
        assert got[q] == pytest.approx(v), q


def _many_cells(spark, monkeypatch, approximate):
    """Scores of clustered queries in many small cells, some of them shared by several tasks, and the exact ones."""
    monkeypatch.setattr(knn, "CELL_ROWS", 100)
    monkeypatch.setattr(knn, "QUERY_ROWS", 20)
    rng = np.random.default_rng(1)
    ref = [(i, float(x), float(np.exp(y)), int(x > 0)) for i, (x, y) in enumerate(rng.normal(size=(1500, 2)))]
    qry = [(i, float(x / 4), float(np.exp(y))) for i, (x, y) in enumerate(rng.normal(size=(300, 2)))]
    rdf = spark.createDataFrame(ref, "id long, a double, b double, response long")
    found = knn_score(rdf, spark.createDataFrame(qry, "id long, a double, b double"), ["a", "b"], 5, approximate=approximate)
    return {r["id"]: r["score"] for r in found.collect()}, _brute(ref, qry, 5)


def test_queries_find_neighbours_in_other_small_cells(spark, monkeypatch):
    got, want = _many_cells(spark, monkeypatch, False)
    assert got == pytest.approx(want)


def test_search_writes_no_copy_of_the_references(spark, monkeypatch):
    written = []

    def counted(df, name):
        table = stored(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(knn, "stored", counted)
    ref = spark.range(2000).selectExpr("id", "double(id % 50) a", "double(id % 7) b", "id % 2 response")
    got = knn_score(ref, spark.createDataFrame([(1, 3.0, 3.0)], "id long, a double, b double"), ["a", "b"], 3).collect()
    # ids 3, 353 and 703 lie exactly there
    assert [tuple(r) for r in got] == [(1, 1.0)]
    assert sum(written) < 10


def test_approximate_search_in_small_cells_hardly_differs(spark, monkeypatch):
    got, want = _many_cells(spark, monkeypatch, True)
    assert set(got) == set(want)
    assert np.mean([abs(got[q] - v) < 1e-9 for q, v in want.items()]) >= 0.9


# Payloads below are made up for the test.
BODIES = [
    (1, '{"id": 5, "gender": "Male", "age": "34", "vintage": 10, "id.1": 5, "response": 1}'),
    (2, '[{"id": 6, "age": 40}, 7, {"id": 8, "age": "old"}, {}]'),
    (3, "{}"),
    (4, "[]"),
    (5, ""),
    (6, None),
    (7, '[{"id": 9'),
    (8, "42"),
]


@pytest.fixture
def requests_df(spark):
    rows = [(rid, "2026-03-01 00:00:00", None, body) for rid, body in BODIES]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "request_id long, received_at string, sent_at string, body string")
    return df.withColumns({"received_at": F.to_timestamp("received_at"), "sent_at": F.to_timestamp("sent_at")})


def test_payload_kinds(requests_df):
    kinds = {r["request_id"]: r["kind"] for r in with_parsed_body(requests_df).collect()}
    assert kinds == {1: "object", 2: "array", 3: "empty", 4: "empty", 5: "empty", 6: "empty", 7: "malformed", 8: "malformed"}


def test_records(requests_df):
    recs = {(r["request_id"], r["record_index"]): r for r in parse_records(requests_df).collect()}
    assert sorted(recs) == [(1, 0), (2, 0), (2, 2), (2, 3)]
    assert recs[(1, 0)]["age"] == 34 and recs[(1, 0)]["gender"] == "Male"
    assert recs[(2, 2)]["age"] is None and recs[(2, 2)]["id"] == 8
    assert recs[(2, 3)]["id"] is None
