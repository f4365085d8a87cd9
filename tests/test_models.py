"""Model jobs on the stored tables: held-out accuracy floors and invariants of each model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from callscope.functions.columns import PREDICTORS
from callscope.jobs import forecasts
from callscope.jobs import models as jobs
from callscope.jobs.common import labelled_calls, model_data
from callscope.operators.sampling import keyed_split
from callscope.plans import models

FLOORS = {"logistic_regression": 0.75, "gradient_boosted_trees": 0.75, "random_forest": 0.70,
          "decision_tree": 0.65, "linear_svm": 0.65}


@pytest.fixture(scope="module")
def prepared(spark, mid_dir):
    md = model_data(spark, mid_dir)
    yield md
    md.release()


def test_logistic_score_is_sigmoid_of_linear_term(spark, prepared):
    fitted = models.fit_classifier("logistic_regression", prepared.train)
    w = np.array(fitted.coefficients.toArray())
    b = fitted.intercept
    rows = models.score_table(fitted, prepared.test.limit(50), keep=["features"]).collect()
    for r in rows:
        z = float(np.dot(w, r.features.toArray()) + b)
        assert r.score == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9)


def test_coefficients_cover_every_slot(spark, prepared):
    fitted = models.fit_classifier("logistic_regression", prepared.train)
    table = models.coefficients_table(spark, fitted, prepared.names).collect()
    assert len(table) == len(prepared.names) == fitted.numFeatures
    assert [r.rank for r in table] == list(range(1, len(table) + 1))
    assert all(a.coefficient <= b.coefficient for a, b in zip(table, table[1:]))


def test_kmeans_assigns_nearest_centre(spark, mid_dir):
    md, km, test = jobs._scaled_clusters(spark, mid_dir)
    centres = [np.array(c) for c in km.clusterCenters()]
    rows = test.select(vector_to_array("scaled").alias("x"), "cluster").limit(300).collect()
    for r in rows:
        d = [float(np.sum((np.array(r.x) - c) ** 2)) for c in centres]
        assert d[r.cluster] <= min(d) + 1e-9
    sizes = test.groupBy("cluster").count().collect()
    assert len(sizes) == 2


def test_saved_scorer_round_trip(spark, mid_dir):
    from callscope.sources.tables import pending_calls

    path = jobs.fit_and_save_scorer(spark, mid_dir)
    rows = pending_calls(spark, mid_dir)
    loaded = models.score_with(PipelineModel.load(path), rows, ["pending_id"]).collect()
    again = jobs.score_pending_calls(spark, mid_dir).collect()
    first = {r.pending_id: r.score for r in loaded}
    assert len(first) == rows.count()
    scored = [s for s in first.values() if s is not None]
    assert scored and all(0.0 <= s <= 1.0 for s in scored)
    nulls = rows.where(F.col("age").isNull() | F.col("duration").isNull() | F.isnan("cons_conf_idx")
                       | F.col("euribor3m").isNull()).select("pending_id").collect()
    assert all(first[r.pending_id] is None for r in nulls)
    # a fresh fit with the same seed on the same rows scores identically
    second = {r.pending_id: r.score for r in again}
    assert all((first[k] is None and second[k] is None) or first[k] == pytest.approx(second[k], abs=1e-12)
               for k in first)


def test_unseen_job_is_scored(spark, mid_dir):
    from callscope.sources.tables import pending_calls

    path = jobs.latest_scorer(spark, mid_dir) or jobs.fit_and_save_scorer(spark, mid_dir)
    rows = pending_calls(spark, mid_dir).where(F.col("job") == "gig-worker")
    scored = models.score_with(PipelineModel.load(path), rows, ["pending_id", "duration", "age"]).collect()
    assert all(r.score is not None for r in scored if r.duration is not None and r.age is not None)


def test_oversampling_raises_recall(spark, mid_dir):
    rows = {r.variant: r for r in jobs.train_with_oversampling(spark, mid_dir).collect()}
    assert rows["original"].auc >= 0.75 and rows["oversampled"].auc >= 0.75
    assert rows["oversampled"].recall >= rows["original"].recall


def test_tuning_picks_highest_mean_auc(spark, small_dir):
    rows = jobs.tune_boosted_trees_cv(spark, small_dir).collect()
    assert len(rows) == 12 and sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.mean_auc == max(r.mean_auc for r in rows)
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)
    assert best.test_auc is not None and all(r.test_auc is None for r in rows if not r.is_best)


def test_a_scorer_cut_short_is_not_used(spark, small_dir):
    whole = jobs.fit_and_save_scorer(spark, small_dir)
    assert jobs.latest_scorer(spark, small_dir).endswith(whole)
    # a made-up later model of which only a first part was saved
    spark.range(1).write.parquet(f"{whole.rsplit('/', 1)[0]}/model-9999999999999-cut/stages/0")
    assert jobs.latest_scorer(spark, small_dir).endswith(whole.rsplit("/", 1)[1])


def test_calibration_learns_from_one_row_per_score(spark, small_dir, monkeypatch):
    calls = keyed_split(labelled_calls(spark, small_dir, PREDICTORS), "contact_id").where("is_train")
    repeated = []
    fit = IsotonicRegression.fit
    monkeypatch.setattr(IsotonicRegression, "fit", lambda self, rows: repeated.append(
        rows.groupBy("probability").count().where("count > 1").count()) or fit(self, rows))
    forecasts.fit_calibrated(calls)
    assert repeated == [0]
