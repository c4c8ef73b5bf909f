"""Model jobs: train, compare, save, reload and score propensity models.

All jobs that compare models use one split of the labelled customers (a
seeded hash of the id puts exactly ceil(0.2 n) of them in validation), fit
feature state and model on the training part only, and score the validation
part.  Fitted pipelines are saved under the job output folder, keyed by the
source folder, so the batch, JSON and streaming scorers apply the same model.
"""

from __future__ import annotations

import json
import math
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.operators import metrics as M
from leadrank.operators import splits as S
from leadrank.operators.customers import labelled
from leadrank.operators.features import MODEL_FEATURES, FeatureState, feature_stage
from leadrank.operators.knn import knn_score as knn
from leadrank.operators.logistic import Fit, fit_many
from leadrank.operators.models import ADABOOST_ROUNDS, IMPUTED, LOGISTIC_C, RANDOM_FOREST, propensity_pipeline, with_label
from leadrank.operators.ranking import rank_by_score
from leadrank.operators.trees import Summary, Tree, boost, forest, grow, random_cuts, side_by_side, stumps, summarise
from leadrank.plans.extract import dataset_key
from leadrank.plans.profiling import clean_customers
from leadrank.sources.state import latest, output_path, output_root, register, stored, write_table

SPLIT_SEED = 7
K = 0.3
KNN_NEIGHBOURS = 7
CV_NEIGHBOURS = 5
CV_FOLDS = 5
CV_SEED = 7
CV_BOOSTED_TREES = {"rounds": 100, "depth": 6, "rate": 0.1, "penalty": 3.0}
PARALLEL_FITS = 4
#: The ensemble that ranks attributes; its trees are dealt out to so many tasks.
RANDOM_TREES, RANDOM_TREE_DEPTH, RANDOM_TREE_TASKS = 100, 8, 20
BUDGETS = (20000, 40000)
TARGET = 0.8


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers with ``part`` (train/validation) and a double ``label``, read from a table written once."""
    return with_label(S.train_validation_split(labelled(clean_customers(spark, data_dir)), SPLIT_SEED, 0.2))


def _parts(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split.where(F.col("part") == "train"), split.where(F.col("part") == "validation")


def _scored(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("id", "response", "score")


def fit_and_score(name: str, train: DataFrame, valid: DataFrame, seed: int = 0, **overrides) -> DataFrame:
    """Fit one named pipeline on ``train`` and score ``valid``: id, response, score."""
    return _scored(propensity_pipeline(name, seed, **overrides).fit(train), valid)


def knn_fit_and_score(train: DataFrame, valid: DataFrame, k: int) -> DataFrame:
    """k-NN on the imputed features of a fitted feature state: id, response, score."""
    prep = Pipeline(stages=[FeatureState(), Imputer(inputCols=MODEL_FEATURES, outputCols=IMPUTED, strategy="mean")]).fit(train)
    ref = prep.transform(train).select("id", "response", *IMPUTED)
    qry = prep.transform(valid).select("id", "response", *IMPUTED)
    scores = knn(ref, qry, IMPUTED, k)
    return qry.select("id", "response").join(scores, "id", "left")


def _registry(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return os.path.join(out_dir or output_root(spark), "propensity", dataset_key(data_dir), "registry")


def train_and_save(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Fit the deployed boosted-tree pipeline on the training part; save it in a new folder and return that.

    Beside the model lie its feature state and the scores that the reloaded model gives the validation part.  The folder
    is registered, so scoring jobs find the latest saved model.
    """
    split = labelled_split(spark, data_dir)
    train, valid = _parts(split)
    model = propensity_pipeline("boosted_trees_tuned").fit(train)
    root = output_path(spark, f"propensity/{dataset_key(data_dir)}", out_dir)
    model.write().save(f"{root}/model")
    model.stages[0].state(spark).write.parquet(f"{root}/feature_state")
    _scored(PipelineModel.load(f"{root}/model"), valid).write.parquet(f"{root}/validation_scores")
    register(spark, _registry(spark, data_dir, out_dir), "propensity_model", root)
    return root


def model_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Folder of the latest saved propensity model of this data set, trained first when none is saved."""
    root = latest(spark, _registry(spark, data_dir, out_dir), "propensity_model")
    return train_and_save(spark, data_dir, out_dir) if root is None else root


def load_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> PipelineModel:
    """The pipeline in ``model_folder``."""
    return PipelineModel.load(f"{model_folder(spark, data_dir, out_dir)}/model")


def score_rows(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with the pipeline saved in ``folder``."""
    return PipelineModel.load(f"{folder}/model").transform(rows)


def train_propensity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the deployed model on 80% of labelled customers; score the held-out 20% with the reloaded model."""
    return spark.read.parquet(f"{train_and_save(spark, data_dir, out_dir)}/validation_scores")


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) trained on 80%, scoring the held-out 20%."""
    train, valid = _parts(labelled_split(spark, data_dir))
    return fit_and_score("logistic", train, valid)


def random_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 forest of 100 trees trained on 80%, scoring the held-out 20%."""
    train, valid = _parts(labelled_split(spark, data_dir))
    return fit_and_score("random_forest", train, valid)


def adaboost_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 rounds of real AdaBoost of stumps trained on 80%, scoring the held-out 20%."""
    train, valid = _parts(labelled_split(spark, data_dir))
    return fit_and_score("adaboost", train, valid)


def boosted_trees_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-6 gradient-boosted trees with default settings trained on 80%, scoring the held-out 20%."""
    train, valid = _parts(labelled_split(spark, data_dir))
    return fit_and_score("boosted_trees", train, valid)


def knn_score(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Unlabelled customers scored by the share of positives among their 7 nearest labelled customers."""
    # the fit and both sides of the search read the joined table, so it is written once
    df = stored(clean_customers(spark, data_dir).drop("previously_insured", "driving_license", "vehicle_age"), "customers")
    state = FeatureState().fit(df)
    feats = state.transform(df).select("id", "response", *MODEL_FEATURES).dropna(subset=MODEL_FEATURES)
    ref = feats.where(F.col("response").isNotNull())
    qry = feats.where(F.col("response").isNull())
    return knn(ref, qry, MODEL_FEATURES, KNN_NEIGHBOURS, approximate=approximate)


def approx_knn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 7-NN scores: a search that leaves a query's own cell only for what lies well within its radius."""
    return knn_score(spark, data_dir, approximate=True)


def _report(scored: DataFrame) -> DataFrame:
    """Per model: rows, positives, metrics at 30% and ROC AUC of scored validation rows."""
    return M.leaderboard(rank_by_score(scored.where(F.col("score").isNotNull()), ["model"]), K)


def holdout_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five classifiers and the tuned boosted trees on one split; compare them on validation."""
    train, valid = _parts(labelled_split(spark, data_dir))
    runs = [knn_fit_and_score(train, valid, KNN_NEIGHBOURS).withColumn("model", F.lit("knn")).checkpoint(eager=True)]
    for name in ("logistic", "random_forest", "adaboost", "boosted_trees", "boosted_trees_tuned"):
        runs.append(fit_and_score(name, train, valid).withColumn("model", F.lit(name)).checkpoint(eager=True))
    scored = runs[0]
    for r in runs[1:]:
        scored = scored.unionByName(r)
    return _report(scored)


def campaign_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Capture at 20,000 and 40,000 calls and calls to reach 80% on the deployed model's validation ranking."""
    root = train_and_save(spark, data_dir, out_dir)
    ranked = rank_by_score(spark.read.parquet(f"{root}/validation_scores"), [])
    ranked.select("rank", "id", "score", "response", "hits", "rows_total", "hits_total").write.parquet(f"{root}/validation_ranking")
    ranked = spark.read.parquet(f"{root}/validation_ranking")
    cap = M.capture_at_budget(ranked, BUDGETS, group=[])
    calls = M.calls_for_target(ranked, TARGET, group=[])
    pivot = cap.groupBy().agg(
        *[F.max(F.when(F.col("budget") == b, F.col("capture"))).alias(f"capture_{b}") for b in BUDGETS],
        F.max("positives").alias("positives"),
    )
    rows = ranked.agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(pivot, how="inner").join(calls.select(F.col("calls").alias("calls_for_80")), how="inner")
    return out.select("rows", "positives", *[f"capture_{b}" for b in BUDGETS], "calls_for_80")


def score_customers_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every customer with the saved propensity model and write the scores."""
    model = load_model(spark, data_dir, out_dir)
    scored = model.transform(clean_customers(spark, data_dir)).select("id", "score")
    return write_table(scored, output_path(spark, f"customer_scores/{dataset_key(data_dir)}", out_dir))


IMPORTANCE_FEATURES = [
    "gender",
    "age",
    "driving_license",
    "region_code",
    "previously_insured",
    "vehicle_age",
    "vehicle_damage",
    "annual_premium",
    "policy_sales_channel",
    "vintage",
    "anual_premium_per_age",
    "premium_per_day",
]


def feature_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten customer attributes with the largest impurity importance in extremely randomised trees.

    Every tree sees all labelled customers.  Each of its nodes draws three columns and one cut in each of them, anywhere
    between the smallest and the largest value that the node holds, and takes the best of the three.
    """
    rows = feature_stage(labelled(clean_customers(spark, data_dir)))
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in IMPORTANCE_FEATURES], F.col("response").cast("double").alias("label"))
    rows = Imputer(inputCols=IMPORTANCE_FEATURES, outputCols=IMPORTANCE_FEATURES, strategy="mean").fit(rows).transform(rows).checkpoint(eager=True)
    blocks, edges = summarise(rows, IMPORTANCE_FEATURES, "label")
    ends = rows.agg(*[F.min(c).alias(f"low_{c}") for c in IMPORTANCE_FEATURES], *[F.max(c).alias(f"high_{c}") for c in IMPORTANCE_FEATURES]).first()
    width = max(map(len, edges.values())) + 1
    fill = lambda values: values + [values[-1]] * (width - len(values))
    low = np.array([fill([ends[f"low_{c}"], *edges[c]]) for c in IMPORTANCE_FEATURES], float)
    high = np.array([fill([*edges[c], ends[f"high_{c}"]]) for c in IMPORTANCE_FEATURES], float)
    tried = int(math.sqrt(len(IMPORTANCE_FEATURES)))

    def run(fit: int, data: Summary) -> pd.DataFrame:
        shares = np.zeros(len(IMPORTANCE_FEATURES))
        for number in range(fit, RANDOM_TREES, RANDOM_TREE_TASKS):
            allow = random_cuts(tried, low, high, np.random.default_rng(number))
            _, _, gained = grow(data.bins, data.positives, data.rows, RANDOM_TREE_DEPTH, allow=allow)
            shares += gained / max(gained.sum(), 1e-300) / RANDOM_TREES
        return pd.DataFrame({"feature": IMPORTANCE_FEATURES, "importance": shares})

    shares = side_by_side(blocks, RANDOM_TREE_TASKS, run, "feature string, importance double").collect()
    total = {c: math.fsum(r.importance for r in shares if r.feature == c) for c in IMPORTANCE_FEATURES}
    whole = math.fsum(total.values()) or 1.0
    order = sorted(total, key=lambda c: (-total[c], c))[:top]
    return spark.createDataFrame([(i, c, total[c] / whole) for i, c in enumerate(order, 1)], "rank int, feature string, importance double")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision, recall and F1 at 30% over five stratified folds of the training part, per model.

    The rows are prepared once for each fold, by the feature state of the other folds, and stay together in one table.  All
    tree models of all folds then grow side by side on one summary of it, and the linear models move together.
    """
    train, _ = _parts(labelled_split(spark, data_dir))
    folded = S.stratified_folds(train, CV_FOLDS, CV_SEED).checkpoint(eager=True)
    prepare = Pipeline(stages=[FeatureState(), Imputer(inputCols=MODEL_FEATURES, outputCols=IMPUTED, strategy="mean")])

    def prepared(f: int) -> DataFrame:
        rows = prepare.fit(folded.where(F.col("fold") != f)).transform(folded)
        return rows.select("id", "response", "label", "fold", F.lit(f).alias("repeat"), *IMPUTED).checkpoint(eager=True)

    def nearest(f: int) -> DataFrame:
        own = parts[f].select("id", "response", "fold", *IMPUTED)
        held = own.where(F.col("fold") == f)
        scores = knn(own.where(F.col("fold") != f).drop("fold"), held.drop("fold"), IMPUTED, CV_NEIGHBOURS)
        return held.select("id", "response", "fold").join(scores, "id", "left").withColumn("model", F.lit("knn")).checkpoint(eager=True)

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:  # short Spark jobs that leave cores idle
        parts = list(pool.map(prepared, range(CV_FOLDS)))
        rows = reduce(DataFrame.unionByName, parts)
        neighbours = pool.map(nearest, range(CV_FOLDS))
        scored = _cross_scored(rows)
        for one in neighbours:
            scored = scored.unionByName(one.select(*scored.columns))
    at = M.metrics_at_k(rank_by_score(scored, ["model", "fold"]), ["model", "fold"], k=K)
    return at.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("recall_at_k").alias("recall_at_k"),
        F.avg(F.coalesce("f1_at_k", F.lit(0.0))).alias("f1_at_k"),
    )


def _cross_scored(rows: DataFrame) -> DataFrame:
    """Held-out rows with a score of the linear and each tree model: model, fold, id, response, score.

    ``repeat`` is the fold that a row's preparation left out.  Scores are margins or votes; only their order counts.
    """
    blocks, edges = summarise(rows.withColumn("part", F.col("repeat") * CV_FOLDS + F.col("fold")), IMPUTED, "label", "part")
    grown = {
        "boosted_trees": lambda data, f: (tree for tree, _ in boost(data, **CV_BOOSTED_TREES)),
        "random_forest": lambda data, f: forest(data, RANDOM_FOREST["numTrees"], RANDOM_FOREST["maxDepth"], 2, np.random.default_rng([CV_SEED, f])),
        "adaboost": lambda data, f: stumps(data, ADABOOST_ROUNDS),
    }
    points = [(name, f) for name in grown for f in range(CV_FOLDS)]

    def run(fit: int, data: Summary) -> pd.DataFrame:
        name, f = points[fit]
        own = data.where((data.part // CV_FOLDS == f) & (data.part % CV_FOLDS != f)).merged()
        trees = [[t.column.tolist(), t.cut.tolist(), t.leaves.tolist()] for t in grown[name](own, f)]
        return pd.DataFrame({"name": [name], "fold": [f], "trees": [json.dumps(trees)]})

    found = side_by_side(blocks, len(points), run, "name string, fold int, trees string").collect()
    models = {(r["name"], r["fold"]): [Tree(*map(np.array, t)) for t in json.loads(r["trees"])] for r in found}
    weights = fit_many(rows, IMPUTED, [Fit(LOGISTIC_C, f, f) for f in range(CV_FOLDS)])
    names, cuts = [*grown, "logistic"], [np.array(edges[c], float) for c in IMPUTED]

    @F.pandas_udf("array<double>")
    def scores(fold: pd.Series, *values: pd.Series) -> pd.Series:
        x = np.stack([v.to_numpy(float) for v in values])
        bins = np.stack([np.searchsorted(e, v) for e, v in zip(cuts, x)])
        out = np.zeros((len(fold), len(names)))
        for f in fold.unique():
            own = (fold == f).to_numpy()
            for i, name in enumerate(grown):
                out[own, i] = sum(tree.leaves[tree.leaf_of(bins[:, own])] for tree in models[name, f])
            out[own, -1] = x[:, own].T @ weights[:-1, f] + weights[-1, f]
        return pd.Series(list(out))

    held = rows.where(F.col("fold") == F.col("repeat")).withColumn("scores", scores("fold", *IMPUTED))
    each = F.explode(F.arrays_zip(F.array(*map(F.lit, names)).alias("model"), F.col("scores").alias("score"))).alias("s")
    return held.select("id", "response", "fold", each).select("s.model", "fold", "id", "response", "s.score")
