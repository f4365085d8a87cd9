"""Classifiers, scoring and k-means on prepared feature vectors.

All estimators are ``pyspark.ml`` ones, seeded, and fitted on the training
rows without class weights. ``score_table`` turns a model's vector outputs
into plain columns: ``score`` (probability of the positive class, or the
margin for a linear SVM), ``probability`` and ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.columns import NUMERIC
from callscope.plans.features import complete_flag

SEED = 2018
MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "gradient_boosted_trees", "linear_svm"]


def classifier(name: str, features: str = "features", label: str = "label", seed: int = SEED, **params):
    """An unfitted classifier with the project's settings, overridable by ``params``."""
    common = {"featuresCol": features, "labelCol": label}
    if name == "logistic_regression":
        est = LogisticRegression(maxIter=10, regParam=0.0, threshold=0.5, fitIntercept=True, **common)
    elif name == "decision_tree":
        # A variance-impurity regression tree on the 0/1 label: for two
        # classes variance is half the Gini impurity, so every split is the
        # Gini split, and each leaf predicts its share of positive training
        # rows. The classifier would merge sibling leaves that predict the
        # same class, leaving fewer distinct scores to rank by.
        est = DecisionTreeRegressor(maxDepth=3, maxBins=32, impurity="variance", seed=seed, **common)
    elif name == "random_forest":
        est = RandomForestClassifier(numTrees=20, maxDepth=5, impurity="gini", seed=seed, **common)
    elif name == "gradient_boosted_trees":
        est = GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.1, lossType="logistic", seed=seed, **common)
    elif name == "linear_svm":
        est = LinearSVC(maxIter=10, regParam=0.0, fitIntercept=True, threshold=0.0, **common)
    else:
        raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")
    if params:
        est = est.copy(extra={est.getParam(k): v for k, v in params.items()})
    return est


def _last_stage(model: Model) -> Model:
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def is_margin_model(model: Model) -> bool:
    """True for models that give a margin and no probability (linear SVM)."""
    stage = _last_stage(model)
    return not stage.hasParam("probabilityCol") and not isinstance(stage, DecisionTreeRegressionModel)


def score_table(model: Model, df: DataFrame, keep: Sequence[str] = (), label: str | None = "label",
                threshold: float = 0.5) -> DataFrame:
    """Apply a fitted classifier: ``(*keep, label, score, probability, prediction)``.

    ``score`` is the positive-class probability, or the margin for a model
    without probabilities (then ``probability`` is null and the cut is 0).
    ``prediction`` is 1.0 when the score is above the cut.
    """
    out = model.transform(df)
    if isinstance(_last_stage(model), DecisionTreeRegressionModel):
        score = F.col("prediction")
        prob = score
        pred = F.when(score > threshold, 1.0).otherwise(0.0)
    elif is_margin_model(model):
        score = vector_to_array(F.col("rawPrediction"))[1]
        prob = F.lit(None).cast("double")
        pred = F.when(score > 0.0, 1.0).otherwise(0.0)
    else:
        score = vector_to_array(F.col("probability"))[1]
        prob = score
        pred = F.when(score > threshold, 1.0).otherwise(0.0)
    cols = [*keep]
    if label is not None:
        cols.append(F.col(label))
    return out.select(*cols, score.alias("score"), prob.alias("probability"), pred.alias("prediction"))


def fit_classifier(name: str, train: DataFrame, features: str = "features", label: str = "label",
                   seed: int = SEED, **params) -> Model:
    """Fit one of the five classifiers on ``train``."""
    return classifier(name, features, label, seed, **params).fit(train)


def coefficients_table(spark: SparkSession, model: Model, names: Sequence[str]) -> DataFrame:
    """``(rank, feature, coefficient)`` of a linear model, ascending, ties by feature; no intercept."""
    coef = model.coefficients.toArray().tolist()
    pairs = sorted(zip(names, coef), key=lambda t: (t[1], t[0]))
    rows = [(i + 1, f, float(c)) for i, (f, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, coefficient double")


def fit_kmeans(train: DataFrame, features: str = "scaled", k: int = 2, seed: int = SEED,
               max_iter: int = 20, tol: float = 1e-4):
    """Euclidean k-means with the parallel k-means++ start."""
    return KMeans(featuresCol=features, predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=tol,
                  distanceMeasure="euclidean").fit(train)


def centers_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """``(cluster, feature, value)``: the coordinates of each centre."""
    rows = [(ci, n, float(v)) for ci, c in enumerate(model.clusterCenters()) for n, v in zip(names, c.tolist())]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def silhouette(df: DataFrame, features: str, cluster: str = "cluster") -> float:
    """Mean silhouette with squared Euclidean distance.

    A row alone in its cluster scores 0, and so do all rows when there is no
    second cluster to compare with.
    """
    if df.select(cluster).distinct().limit(2).count() < 2:
        return 0.0
    return ClusteringEvaluator(featuresCol=features, predictionCol=cluster, metricName="silhouette",
                               distanceMeasure="squaredEuclidean").evaluate(df)


def score_with(model: PipelineModel, rows: DataFrame, keep: Sequence[str], numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """Score rows with a saved preparation + classifier: ``(*keep, score, prediction)``.

    Rows with a null or NaN numeric predictor get null score and prediction.
    """
    ok = complete_flag(rows, numeric)
    out = model.transform(rows.withColumn("_complete", ok))
    score = F.when(F.col("_complete"), vector_to_array(F.col("probability"))[1])
    return out.select(*keep, score.alias("score")).withColumn(
        "prediction", F.when(F.col("score").isNotNull(), (F.col("score") > 0.5).cast("int")))
