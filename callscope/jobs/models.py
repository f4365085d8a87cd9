"""Modelling jobs: classifiers, comparison, tuning, clustering and scoring of pending calls.

All jobs share one data plan (``common.model_data``): labelled valid calls
with complete numeric predictors, split 70/30 by a hash of ``contact_id``
(seed 2018), and a feature preparation fitted on the training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.columns import CATEGORICAL, NUMERIC, PREDICTORS
from callscope.jobs.common import SEED, labelled_calls, model_data
from callscope.operators import curves
from callscope.operators.profile import unpivot_values
from callscope.operators.sampling import oversample_minority
from callscope.plans import models, selection
from callscope.plans.features import complete_rows, fit_scaler, preparation_stages
from callscope.plans.saved_models import load_model, model_note, save_model
from callscope.session import materialise, run_path, table_path
from callscope.sources.call_table import file_system
from callscope.sources.tables import pending_calls

# Settings of the boosted trees to choose from; among equals the first wins.
TUNING_GRID = [{"maxDepth": d, "maxBins": b, "maxIter": i} for d in (2, 4, 6) for b in (20, 60) for i in (10, 20)]


def _scored_test(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    md = model_data(spark, data_dir)
    model = models.fit_classifier(name, md.train)
    md.release()
    return models.score_table(model, md.test, keep=["contact_id"])


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calls scored by a logistic regression (10 iterations, no regularisation)."""
    return _scored_test(spark, data_dir, "logistic_regression")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calls scored by a depth-3 Gini tree; the score is the leaf's positive share."""
    return _scored_test(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calls scored by a 20-tree, depth-5 random forest."""
    return _scored_test(spark, data_dir, "random_forest")


def gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calls scored by 10 rounds of depth-5 boosted trees."""
    return _scored_test(spark, data_dir, "gradient_boosted_trees")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calls scored by the margin of a linear support vector classifier."""
    return _scored_test(spark, data_dir, "linear_svm")


def _all_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by each of the five classifiers, with a ``model`` column."""
    md = model_data(spark, data_dir)
    scored = selection.fitted_and_scored(
        models.MODEL_NAMES,
        lambda name: models.fit_classifier(name, md.train),
        lambda fitted: models.score_table(fitted, md.test, keep=["contact_id"]),
    )
    md.release()
    return scored


def train_compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five classifiers ranked by exact test AUC; the metrics table is written, then read back."""
    ranked = selection.rank_models(_all_scored(spark, data_dir))
    root = run_path(spark, "train_compare_classifiers")
    ranked.write.mode("errorifexists").parquet(root)
    return spark.read.parquet(root)


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each classifier on the held-out calls."""
    return curves.roc_curve(_all_scored(spark, data_dir), "score", "label", ["model"])


def decile_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains table of the boosted trees on held-out calls: rate, lift and capture per score decile."""
    return curves.decile_table(gradient_boosted_trees(spark, data_dir), "score", "label", 10)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted outcome of the logistic regression on held-out calls."""
    return curves.confusion_counts(logistic_regression(spark, data_dir), "label", "prediction")


def sorted_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression coefficients by slot name, ascending."""
    md = model_data(spark, data_dir)
    model = models.fit_classifier("logistic_regression", md.train)
    md.release()
    return models.coefficients_table(spark, model, md.names)


def training_roc_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and exact AUC of the logistic regression on its own training rows."""
    md = model_data(spark, data_dir)
    model = models.fit_classifier("logistic_regression", md.train)
    roc = curves.roc_curve_with_area(models.score_table(model, md.train))
    md.release()
    return roc


def train_with_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on original and on rebalanced training rows: test AUC and recall of each."""
    md = model_data(spark, data_dir)
    results = []
    for variant, train in (("original", md.train), ("oversampled", oversample_minority(md.train, "label"))):
        fitted = models.fit_classifier("logistic_regression", train)
        scored = models.score_table(fitted, md.test, keep=["contact_id"]).withColumn("variant", F.lit(variant))
        results.append(scored)
    md.release()
    scored = results[0].unionByName(results[1])
    auc = curves.area_under_roc(scored, "score", "label", ["variant"]).select("variant", "auc")
    recall = scored.where(F.col("label") == 1.0).groupBy("variant").agg(
        F.avg(F.when(F.col("prediction") == 1.0, 1.0).otherwise(0.0)).alias("recall"))
    return auc.join(recall, "variant", "left")


def _tuned(train: DataFrame, grid: list[dict]) -> tuple[selection.GridResult, Model]:
    """Cross-validate the settings on ``train`` and refit the best one on all of it."""
    result = selection.grid_search_cv(models.classifier("gradient_boosted_trees"), train, grid, "fold", 5, parallelism=4)
    return result, models.fit_classifier("gradient_boosted_trees", train, **selection.best_model(result))


def tune_boosted_trees_cv(spark: SparkSession, data_dir: str, grid: list[dict] = TUNING_GRID) -> DataFrame:
    """Five-fold grid search for boosted trees, refit of the best setting, and its test AUC.

    Folds come from the key hash, so they repeat. The grid (depth 2/4/6 x
    bins 20/60 x rounds 10/20) is cross-validated with exact AUC of the
    positive-class probability, settings fitted in parallel; the best
    setting (ties: smaller depth, bins, rounds) is refitted on all training
    rows and scored on the test rows. ``deploy_tuned_model`` saves it.
    """
    md = model_data(spark, data_dir)
    result, refit = _tuned(md.train, grid)
    md.release()
    test_auc = curves.area_under_roc(models.score_table(refit, md.test), "score", "label").first()["auc"]
    rows = [(g["maxDepth"], g["maxBins"], g["maxIter"], result.mean_auc[k], k == result.best,
             float(test_auc) if k == result.best and test_auc is not None else None)
            for k, g in enumerate(grid)]
    return spark.createDataFrame(
        rows, "max_depth int, max_bins int, max_iter int, mean_auc double, is_best boolean, test_auc double")


def deploy_tuned_model(spark: SparkSession, data_dir: str, path: str | None = None, grid: list[dict] = TUNING_GRID) -> DataFrame:
    """Save the tuned boosted trees in ``path``, reload them, and score the held-out and all pending calls.

    Saved together with the trees: the feature preparation, and the training
    rows' median of every number, which stands in for a missing one. So every
    pending call gets a score. The scored table is written, then read back:
    ``source`` (test or pending), ``call_id``, ``label``, ``score``, ``prediction``.
    """
    md = model_data(spark, data_dir, extra=PREDICTORS)
    _, trees = _tuned(md.train, grid)
    typical = Imputer(inputCols=NUMERIC, outputCols=NUMERIC, strategy="median").fit(md.train)
    md.release()
    path = save_model(spark, PipelineModel([typical, *md.prep.stages, trees]), path or run_path(spark, "tuned_boosted_trees"))
    model = load_model(spark, path)
    test = md.test.select(F.lit("test").alias("source"), F.col("contact_id").alias("call_id"), "label", *PREDICTORS)
    pending = pending_calls(spark, data_dir).select(
        F.lit("pending").alias("source"), F.col("pending_id").alias("call_id"), F.lit(None).cast("double").alias("label"), *PREDICTORS)
    scored = models.score_table(model, test.unionByName(pending), keep=["source", "call_id"])
    return materialise(scored.select("source", "call_id", "label", "score", F.col("prediction").cast("int").alias("prediction")), "deployed_scores")


def _scaled_clusters(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()):
    md = model_data(spark, data_dir, extra)
    scaler = fit_scaler(md.train, "features", "scaled")
    train = scaler.transform(md.train)
    km = models.fit_kmeans(train, "scaled", k=2, seed=SEED, max_iter=20, tol=1e-4)
    md.release()
    test = km.transform(scaler.transform(md.test))
    return md, km, test


def cluster_calls_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calls assigned to the nearer of two k-means centres fitted on scaled training vectors.

    The assignment is written once to this run's folder; the silhouette of
    that assignment (on the same scaled vectors) and the cluster sizes are
    computed from it and written beside it as the clustering report.
    """
    _, _, test = _scaled_clusters(spark, data_dir)
    assigned = materialise(
        test.select("contact_id", F.col("cluster").cast("int").alias("cluster"), "label", "scaled"),
        "cluster_assignment")
    value = models.silhouette(assigned, "scaled", "cluster")
    report = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")) \
                     .withColumn("silhouette", F.lit(float(value)))
    report.write.mode("errorifexists").parquet(run_path(spark, "cluster_report"))
    return assigned.select("contact_id", "cluster", "label")


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two k-means centres in scaled units, one row per (cluster, slot)."""
    md, km, _ = _scaled_clusters(spark, data_dir)
    return models.centers_table(spark, km, md.names)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the held-out assignment, on the scaled vectors."""
    _, _, test = _scaled_clusters(spark, data_dir)
    assigned = materialise(test.select("cluster", "scaled"), "cluster_assignment")
    value = models.silhouette(assigned, "scaled", "cluster")
    return spark.createDataFrame([(float(value), assigned.count())], "silhouette double, n bigint")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, response rate and mean of each numeric predictor per k-means cluster of held-out calls."""
    _, _, test = _scaled_clusters(spark, data_dir, NUMERIC)
    assigned = materialise(test.select(F.col("cluster").cast("int").alias("cluster"), "label", *NUMERIC), "cluster_values")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("response_rate"))
    means = unpivot_values(assigned, NUMERIC, keep=["cluster"]).groupBy("cluster", "feature").agg(
        F.avg("v").alias("mean"))
    return means.join(F.broadcast(sizes), "cluster").select("cluster", "feature", "n", "response_rate", "mean")


def _pending_model_root(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, "pending_scorer", data_dir)


def fit_and_save_scorer(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Fit preparation and boosted trees on all labelled valid calls, save them together; returns the path.

    The preparation is fitted first, the prepared rows are cached evenly
    spread for the boosting rounds, and the two fitted parts are saved as
    one pipeline model, so scoring needs only that one folder.
    """
    from callscope.jobs.common import balanced_cache

    calls = complete_rows(labelled_calls(spark, data_dir, PREDICTORS), NUMERIC)
    prep = Pipeline(stages=preparation_stages(CATEGORICAL, NUMERIC, keep_unseen=True)).fit(calls)
    prepared = balanced_cache(prep.transform(calls).select("features", "label"))
    booster = models.fit_classifier("gradient_boosted_trees", prepared)
    prepared.unpersist()
    fitted = PipelineModel(stages=[*prep.stages, booster])
    # The note says what the model was fitted on.
    path = path or f"{_pending_model_root(spark, data_dir)}/model-{_stamp()}"
    return save_model(spark, fitted, path, input_state(spark, data_dir))


def input_state(spark: SparkSession, data_dir: str, table: str = "campaign_calls") -> str:
    """Bytes and newest change of a stored table: other rows, another state."""
    fs, place, _ = file_system(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    status = fs.getFileStatus(place)
    return f"{fs.getContentSummary(place).getLength()} {status.getModificationTime()}"


def _stamp() -> str:
    import time
    import uuid

    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:6]}"


def latest_scorer(spark: SparkSession, data_dir: str) -> str | None:
    """The newest complete scorer fitted on the calls as they are now, or None."""
    root = _pending_model_root(spark, data_dir)
    fs, p, _ = file_system(spark, root)
    if not fs.exists(p):
        return None
    state = input_state(spark, data_dir)
    found = sorted((st.getPath().toString() for st in fs.listStatus(p)), reverse=True)
    return next((path for path in found if model_note(spark, path) == state), None)


def score_pending_calls(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit and save the scorer (in ``path`` if given), reload it, score every pending call, and write the scored table."""
    model = load_model(spark, fit_and_save_scorer(spark, data_dir, path))
    scored = models.score_with(model, pending_calls(spark, data_dir), ["pending_id"])
    out = run_path(spark, "scored_pending_calls")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def expected_subscriptions_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign of pending calls: rows, scored rows, expected and predicted subscriptions."""
    path = latest_scorer(spark, data_dir) or fit_and_save_scorer(spark, data_dir)
    scored = models.score_with(load_model(spark, path), pending_calls(spark, data_dir), ["pending_id", "campaign_id"])
    return scored.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count("score").alias("n_scored"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("expected_yes"),
        F.count_if(F.col("prediction") == 1).alias("predicted_yes"),
    )


def calibration_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed subscription rate against the mean predicted probability, per tenth of the score.

    Uses the boosted trees' held-out scores; a well calibrated model has the
    two close in every band, which is what summing probabilities into
    expected subscriptions relies on.
    """
    scored = gradient_boosted_trees(spark, data_dir)
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    out = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("label") == 1.0).alias("n_yes"),
    )
    return out.select("band", (F.col("band") / 10.0).alias("lo"), ((F.col("band") + 1) / 10.0).alias("hi"),
                      "n", "mean_score", "n_yes", (F.col("n_yes") / F.col("n")).alias("observed_rate"))
