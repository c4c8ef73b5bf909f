"""Trees and linear models on binned or shared rows: worked-out values, other implementations, reproducible fits."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from leadrank.operators import trees as T
from leadrank.operators.models import propensity_pipeline
from leadrank.plans import training
from tests.helpers import scale_dir


def summary(bins, rows, positives):
    return T.Summary(np.array(bins, np.uint8), np.array(rows, float), np.array(positives, float), np.zeros(len(rows), int))


def test_leaf_values_of_a_worked_example():
    """Ten rows, half of them positive: 1 of 6 on the left, 4 of 4 on the right."""
    data = summary([[0, 1, 1], [0, 0, 1]], [6, 3, 1], [1, 3, 1])
    first, second = [tree for tree, start in T.boost(data, 2, 1, 0.5, 5.0)]
    assert (first.column[0], first.cut[0]) == (0, 0)
    # a row's gradient is its label less 1/2, its curvature 1/4
    left, right = 0.5 * (1 - 3) / (6 / 4 + 5), 0.5 * (4 - 2) / (4 / 4 + 5)
    assert first.leaves == pytest.approx([left, right])
    p, q = (1 / (1 + math.exp(-m)) for m in (left, right))
    assert second.leaves == pytest.approx([0.5 * (1 - 6 * p) / (6 * p * (1 - p) + 5), 0.5 * (4 - 4 * q) / (4 * q * (1 - q) + 5)])


def test_best_split_matches_a_search_over_all_cuts():
    random = np.random.default_rng(0)
    bins, positives = random.integers(0, 7, (3, 200)), random.integers(0, 3, 200).astype(float)
    rows = positives + random.integers(0, 3, 200) + 1.0
    worth = lambda at: positives[at].sum() ** 2 / rows[at].sum() if at.any() else 0.0
    best = max(((worth(b <= cut) + worth(b > cut), -c, -cut) for c, b in enumerate(bins) for cut in range(6)), key=lambda x: x[0])
    tree, leaf, gained = T.grow(bins, positives, rows, 1)
    assert (tree.column[0], tree.cut[0]) == (-best[1], -best[2])
    assert gained.sum() == pytest.approx(best[0] - worth(rows > 0))
    assert (leaf == tree.leaf_of(bins)).all()


def test_random_cuts_differ_and_stay_inside_each_node():
    low, high = np.arange(10.0)[None], np.arange(1.0, 11.0)[None]
    held = np.zeros((1, 2, 10))
    held[0, 0, 2:6] = 1
    held[0, 1, 7] = 1
    cuts = [T.random_cuts(1, low, high, np.random.default_rng(i))(held) for i in range(40)]
    assert all((c.sum(2) == 1).all() for c in cuts)
    assert {int(c[0, 0].argmax()) for c in cuts} == {2, 3, 4}
    assert {int(c[0, 1].argmax()) for c in cuts} == {7}


def test_summary_halves_its_bins_to_stay_small(spark, monkeypatch):
    rows = spark.range(3000).select(F.rand(1).alias("a"), F.rand(2).alias("b"), (F.col("id") % 5 == 0).cast("double").alias("label"))
    monkeypatch.setattr(T, "CELLS", 100)
    blocks, edges = T.summarise(rows.checkpoint(), ["a", "b"], "label")
    found = T.side_by_side(blocks, 2, lambda i, d: pd.DataFrame({"fit": [i], "cells": [len(d.rows)], "rows": [d.rows.sum()], "pos": [d.positives.sum()]}), "fit int, cells int, rows double, pos double")
    assert sorted(tuple(r) for r in found.collect()) == [(i, 64, 3000.0, 600.0) for i in (0, 1)]
    assert all(len(e) == 7 for e in edges.values())


def test_penalised_trees_save_reload_and_rank(spark, tmp_path):
    train, valid = training._parts(training.labelled_split(spark, scale_dir("sf0.01")))
    model = propensity_pipeline("boosted_trees_tuned", rounds=20).fit(train)
    model.write().save(str(tmp_path / "model"))
    scored = model.transform(valid).select("id", "response", "score").toPandas().set_index("id").sort_index()
    again = PipelineModel.load(str(tmp_path / "model")).transform(valid.repartition(7)).select("id", "score").toPandas().set_index("id").sort_index()
    refitted = propensity_pipeline("boosted_trees_tuned", rounds=20).fit(train.repartition(5)).transform(valid).select("id", "score").toPandas().set_index("id").sort_index()
    assert (again.score == scored.score).all() and np.allclose(refitted.score, scored.score)
    assert scored.score.between(0, 1).all()
    ranks = scored.score.rank()
    positive = scored.response == 1
    auc = (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    assert auc > 0.8 and abs(scored.score.mean() - positive.mean()) < 0.02


def test_stumps_hold_half_the_log_odds_of_their_sides():
    data = T.Summary(np.array([[0, 1], [0, 0]]), np.array([10.0, 10.0]), np.array([2.0, 8.0]), np.zeros(2, int))
    first, second = T.stumps(data, 2)
    assert (first.column[0], first.cut[0]) == (0, 0)
    assert first.leaves == pytest.approx([0.5 * np.log(0.25), 0.5 * np.log(4)])
    assert second.leaves == pytest.approx([0, 0], abs=1e-9)  # both sides are now even


def test_cross_validation_compares_five_models_on_the_same_folds(spark):
    got = {r["model"]: r for r in training.cross_validate_models(spark, scale_dir("sf0.001")).collect()}
    assert set(got) == {"knn", "logistic", "random_forest", "adaboost", "boosted_trees"}
    for name, r in got.items():
        assert r["folds"] == 5 and all(0 <= r[c] <= 1 for c in ("precision_at_k", "recall_at_k", "f1_at_k"))
        assert name == "knn" or r["precision_at_k"] > 0.16  # about 12% of the customers respond


def test_bins_are_halved_until_the_summary_fits(spark, monkeypatch):
    rows = spark.createDataFrame([(float(i), float(i % 2)) for i in range(256)], "a double, label double")
    monkeypatch.setattr(T, "CELLS", 20)
    blocks, edges = T.summarise(rows, ["a"], "label")
    read = lambda i, d: pd.DataFrame({"bin": d.bins[0].astype(int), "rows": d.rows})
    cells = dict(map(tuple, T.side_by_side(blocks, 1, read, "bin int, rows double").collect()))
    want = np.bincount(np.searchsorted(edges["a"], np.arange(256.0)))
    assert 10 < len(cells) <= 20 and [cells[i] for i in range(len(cells))] == list(want)


def test_leaves_and_splits_of_a_large_summary_match_plain_sums():
    random = np.random.default_rng(5)
    bins = random.integers(0, 12, (3, 20_000)).astype(np.uint8)
    positive = (random.random(bins.shape[1]) < (bins[0] + bins[1] * (bins[2] > 5)) / 30).astype(float)
    rows = np.ones(bins.shape[1])
    tree, leaf, _ = T.grow(bins, positive, rows, 4)
    node = np.zeros(bins.shape[1], int)
    worth = lambda side: positive[side].sum() ** 2 / side.sum() if side.any() else 0.0
    for level in range(4):
        for n in range(1 << level):
            own, i = node == n, (1 << level) - 1 + n
            gains = {(c, t): worth(own & (bins[c] <= t)) + worth(own & (bins[c] > t)) for c in range(3) for t in range(12)}
            assert gains[tree.column[i], tree.cut[i]] == pytest.approx(max(gains.values()))
        first = (1 << level) - 1 + node
        node = 2 * node + (bins[tree.column[first], np.arange(len(node))] > tree.cut[first])
    assert (leaf == node).all() and (tree.leaf_of(bins) == node).all()
    assert tree.reached.shape == (3, 256)  # a leaf takes one look-up for each column
    assert tree.leaves == pytest.approx(np.bincount(node, positive, 16) / np.bincount(node, minlength=16))
