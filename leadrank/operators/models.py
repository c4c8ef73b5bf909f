"""Classifiers and the propensity pipeline.

A propensity pipeline is ``FeatureState`` (scalers and encodings fitted on
the training rows) -> ``Imputer`` (training means for the few missing
features) -> the classifier -> ``PositiveProbability`` (``score``).  It is one
``PipelineModel``: saved once, it prepares and scores tables, JSON payloads and
streams the same way.

MLlib supplies gradient-boosted trees without a leaf penalty, random forests
and logistic regression; those with a penalty are in ``trees``.  Real AdaBoost of decision stumps is not in MLlib and is built
here as an Estimator whose every round is one weighted aggregation over the
binned training rows; its model is a sum of ``when`` expressions.
"""

from __future__ import annotations

import json
import math
import operator
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.functions.numeric import bin_index
from leadrank.operators.features import MODEL_FEATURES, FeatureState
from leadrank.operators.trees import PenalizedBoostedTrees

IMPUTED = [f"{c}_in" for c in MODEL_FEATURES]


class PositiveProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """``score`` = probability of the positive class from an MLlib ``probability`` vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("score", vector_to_array(F.col("probability"))[1])


class _LogisticParams(Params):
    c = Param(Params._dummy(), "c", "inverse penalty strength C", typeConverter=TypeConverters.toFloat)
    featuresCol = Param(Params._dummy(), "featuresCol", "features column", typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(c=1.0, featuresCol="features", labelCol="label")


class PenalizedLogistic(Estimator, _LogisticParams, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression minimising 0.5 |w|^2 + C * summed log loss.

    MLlib minimises the mean log loss + regParam * 0.5 |w|^2, so the same
    optimum has regParam = 1 / (C n); features are not standardised and the
    intercept is not penalised, as in the summed form.
    """

    @keyword_only
    def __init__(self, *, c: float = 1.0, featuresCol: str = "features", labelCol: str = "label"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        n = dataset.count()
        lr = LogisticRegression(
            featuresCol=self.getOrDefault(self.featuresCol),
            labelCol=self.getOrDefault(self.labelCol),
            regParam=1.0 / (self.getOrDefault(self.c) * max(n, 1)),
            elasticNetParam=0.0,
            standardization=False,
            maxIter=200,
            tol=1e-8,
        )
        return lr.fit(dataset)


class _StumpParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", typeConverter=TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", typeConverter=TypeConverters.toString)
    rounds = Param(Params._dummy(), "rounds", "boosting rounds", typeConverter=TypeConverters.toInt)
    bins = Param(Params._dummy(), "bins", "candidate thresholds per feature", typeConverter=TypeConverters.toInt)
    stumps = Param(Params._dummy(), "stumps", "fitted stumps as JSON", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=IMPUTED, labelCol="label", rounds=50, bins=32, stumps="[]")


EPS = 1e-15


def _half_log_odds(pos: float, total: float) -> float:
    p = min(max(pos / total if total > 0 else 0.5, EPS), 1 - EPS)
    return 0.5 * math.log(p / (1 - p))


class AdaBoostStumps(Estimator, _StumpParams, DefaultParamsReadable, DefaultParamsWritable):
    """Real AdaBoost (two classes) of one-split trees.

    Each round weights rows by exp(-y F) with y = -1/+1, picks the split of
    least weighted Gini impurity among quantile thresholds of every feature,
    and adds half the log-odds of each side's weighted positive share to F.
    Rows are first counted per combination of bins and label.  A round is one
    pass over these counts: weights summed per (feature, bin, label) into a
    table of features x bins rows.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol: str = "label", rounds: int = 50, bins: int = 32):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "AdaBoostStumpsModel":
        cols = self.getOrDefault(self.inputCols)
        label = self.getOrDefault(self.labelCol)
        nb = self.getOrDefault(self.bins)
        probs = [i / nb for i in range(1, nb)]
        q = dataset.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(c) for c in cols]).first()
        edges = {c: sorted(set(q[c] or [])) for c in cols}
        binned = dataset.select(
            F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("__y"),
            *[bin_index(F.col(c).cast("double"), edges[c]).alias(f"__b{j}") for j, c in enumerate(cols)],
        )
        # rows with the same bins and label weigh the same in every round, so they are counted once
        binned = binned.groupBy(*binned.columns).agg(F.count(F.lit(1)).alias("__n")).checkpoint(eager=True)
        stumps: list[dict] = []
        # what all stumps so far add for each bin of each feature: the margin stays one lookup per feature
        added = [[0.0] * (len(edges[c]) + 1) for c in cols]
        for _ in range(self.getOrDefault(self.rounds)):
            f = reduce(operator.add, [F.get(F.lit(added[j]), F.col(f"__b{j}")) for j in range(len(cols))])
            w = F.col("__n") * F.exp(-F.col("__y") * f)
            cells = binned.select(
                F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"__b{j}").alias("b")) for j in range(len(cols))])).alias("s"),
                w.alias("w"),
                (F.col("__y") > 0).alias("pos"),
            ).groupBy("s.j", "s.b").agg(F.sum("w").alias("w"), F.sum(F.when(F.col("pos"), F.col("w")).otherwise(0.0)).alias("wp"))
            table: dict[int, dict[int, tuple[float, float]]] = {}
            for r in cells.collect():
                table.setdefault(r["j"], {})[r["b"]] = (r["w"], r["wp"])
            best = None
            for j, per_bin in table.items():
                total_w = sum(v[0] for v in per_bin.values())
                total_p = sum(v[1] for v in per_bin.values())
                lw = lp = 0.0
                for b in sorted(per_bin)[:-1]:
                    lw += per_bin[b][0]
                    lp += per_bin[b][1]
                    rw, rp = total_w - lw, total_p - lp
                    gini = 2 * lp * (1 - lp / lw) + 2 * rp * (1 - rp / rw) if lw > 0 and rw > 0 else math.inf
                    if best is None or gini < best[0] - 1e-12:
                        best = (gini, j, b, _half_log_odds(lp, lw), _half_log_odds(rp, rw))
            if best is None:
                j = 0
                pw = sum(v[1] for v in table.get(0, {}).values())
                tw = sum(v[0] for v in table.get(0, {}).values())
                h = _half_log_odds(pw, tw)
                best = (0.0, j, 10**9, h, h)
            _, j, b, hl, hr = best
            cut = edges[cols[j]][b] if b < len(edges[cols[j]]) else math.inf
            added[j] = [v + (hl if i <= b else hr) for i, v in enumerate(added[j])]
            stumps.append({"feature": cols[j], "bin": int(b), "threshold": cut, "left": hl, "right": hr})
        model = AdaBoostStumpsModel()
        model._set(inputCols=cols, labelCol=label, stumps=json.dumps(stumps))
        return model


def _margin(stumps: list[dict]) -> Column:
    """F = sum of the stumps' leaf values, as a plain column expression."""
    total = F.lit(0.0)
    for s in stumps:
        t = s["threshold"]
        cond = F.col(s["feature"]) <= F.lit(float(t)) if math.isfinite(t) else F.lit(True)
        total = total + F.when(cond, F.lit(s["left"])).otherwise(F.lit(s["right"]))
    return total


class AdaBoostStumpsModel(Model, _StumpParams, DefaultParamsReadable, DefaultParamsWritable):
    """score = 1 / (1 + exp(-2F)), F the summed stump outputs."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stumps = json.loads(self.getOrDefault(self.stumps))
        f = _margin(stumps)
        return dataset.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * f)))


# Settings of the deployed model and of the compared classifiers.
TUNED_BOOSTED_TREES = {"depth": 6, "rounds": 150, "rate": 0.1, "penalty": 5.0}
DEFAULT_BOOSTED_TREES = {"maxDepth": 6}
RANDOM_FOREST = {"numTrees": 100, "maxDepth": 3, "featureSubsetStrategy": "2"}
ADABOOST_ROUNDS = 50
LOGISTIC_C = 1.0
MODEL_NAMES = ("boosted_trees_tuned", "boosted_trees", "logistic", "random_forest", "adaboost")


def classifier(name: str, seed: int = 0, **overrides):
    """A classifier by name, reading the assembled ``features`` and ``label`` columns."""
    if name == "boosted_trees_tuned":
        return PenalizedBoostedTrees(inputCols=IMPUTED, labelCol="label", **{**TUNED_BOOSTED_TREES, **overrides})
    if name == "boosted_trees":
        return GBTClassifier(featuresCol="features", labelCol="label", seed=seed, **{**DEFAULT_BOOSTED_TREES, **overrides})
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed, **{**RANDOM_FOREST, **overrides})
    if name == "logistic":
        return PenalizedLogistic(c=overrides.get("c", LOGISTIC_C))
    if name == "adaboost":
        return AdaBoostStumps(inputCols=IMPUTED, labelCol="label", rounds=overrides.get("rounds", ADABOOST_ROUNDS))
    raise ValueError(f"unknown classifier {name}")


def classifier_pipeline(name: str, seed: int = 0, **overrides) -> Pipeline:
    """(Assembler) -> classifier -> score, over imputed features."""
    model = classifier(name, seed, **overrides)
    if isinstance(model, (AdaBoostStumps, PenalizedBoostedTrees)):
        return Pipeline(stages=[model])
    return Pipeline(stages=[VectorAssembler(inputCols=IMPUTED, outputCol="features"), model, PositiveProbability()])


def propensity_pipeline(name: str, seed: int = 0, **overrides) -> Pipeline:
    """Feature state -> imputer -> (assembler) -> classifier -> score."""
    stages = [FeatureState(), Imputer(inputCols=MODEL_FEATURES, outputCols=IMPUTED, strategy="mean")]
    return Pipeline(stages=stages + classifier_pipeline(name, seed, **overrides).getStages())


def with_label(df: DataFrame, response: str = "response") -> DataFrame:
    return df.withColumn("label", F.col(response).cast("double"))
