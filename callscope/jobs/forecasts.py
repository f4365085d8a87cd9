"""Forecasts of subscriptions from probabilities that match what happens."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.columns import CATEGORICAL, NUMERIC, PREDICTORS
from callscope.jobs.common import SEED, balanced_cache, labelled_calls
from callscope.operators.sampling import keyed_split
from callscope.plans import models
from callscope.plans.features import fit_preparation
from callscope.plans.saved_models import load_model, save_model
from callscope.session import materialise, run_path
from callscope.sources.tables import pending_calls


def fit_calibrated(calls: DataFrame) -> PipelineModel:
    """Boosted trees with a correction of their probabilities, as one model for calls as stored.

    ``calls`` are labelled training calls with their ``fold``. The trees learn
    from folds 0 to 3. The correction is the never-falling function of their
    score that comes closest to the labels of fold 4, which the trees have not
    seen. A missing number counts as the median of folds 0 to 3.
    """
    learning = calls.where("fold < 4")
    typical = Imputer(inputCols=NUMERIC, outputCols=NUMERIC, strategy="median").fit(learning)
    filled = typical.transform(learning)
    prep = fit_preparation(filled, CATEGORICAL, NUMERIC)
    train = balanced_cache(prep.transform(filled).select("contact_id", "features", "label"), key="contact_id")
    trees = models.fit_classifier("gradient_boosted_trees", train)
    train.unpersist()
    scorer = PipelineModel([typical, *prep.stages, trees])
    correction = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", weightCol="n", predictionCol="calibrated")
    # Many calls share a score, and the regression brings equal scores to one task: there they are one row with a weight.
    scores = scorer.transform(calls.where("fold = 4")).groupBy("probability").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n"))
    return PipelineModel([*scorer.stages, correction.fit(scores)])


def calibrate_call_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Test and pending calls with the trees' ``score`` and the ``calibrated`` probability.

    The model is saved in ``path`` (by default a fresh folder) and reloaded.
    The scores are written, and with them the expected subscriptions of every
    campaign: the sum of its pending calls' calibrated probabilities.
    """
    split = materialise(keyed_split(labelled_calls(spark, data_dir, PREDICTORS), "contact_id", SEED), "split_calls")
    path = save_model(spark, fit_calibrated(split.where("is_train")), path or run_path(spark, "calibrated_model"))
    test = split.where("not is_train").select(
        F.lit("test").alias("source"), F.col("contact_id").alias("call_id"), F.lit(None).cast("int").alias("campaign_id"), "label", *PREDICTORS)
    pending = pending_calls(spark, data_dir).select(
        F.lit("pending").alias("source"), F.col("pending_id").alias("call_id"), "campaign_id", F.lit(None).cast("double").alias("label"), *PREDICTORS)
    keep = ["source", "call_id", "campaign_id", "calibrated"]
    scored = load_model(spark, path).transform(test.unionByName(pending))
    scored = materialise(scored.select(*keep, "label", F.element_at(vector_to_array("probability"), 2).alias("score")), "calibrated_scores")
    expected = scored.where("source = 'pending'").groupBy("campaign_id").agg(F.count("*").alias("n_pending"), F.sum("calibrated").alias("expected_yes"))
    expected.write.mode("errorifexists").parquet(run_path(spark, "expected_subscriptions"))
    return scored.select("source", "call_id", "label", "score", "calibrated")
