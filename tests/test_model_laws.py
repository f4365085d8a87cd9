"""What must hold for feature vectors, cluster centres, model ranks and confusion counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.stat import Summarizer

from callscope.functions.columns import NUMERIC
from callscope.jobs import models as jobs
from callscope.jobs.common import balanced_cache
from callscope.plans import models
from callscope.plans.features import fit_scaler


def test_centres_are_the_means_of_their_rows(spark, small_dir):
    md, fitted, _ = jobs._scaled_clusters(spark, small_dir)
    train = fitted.transform(fit_scaler(md.train, "features", "scaled").transform(md.train))
    means = {r.cluster: r.mean.toArray() for r in train.groupBy("cluster").agg(Summarizer.mean(train["scaled"]).alias("mean")).collect()}
    table = models.centers_table(spark, fitted, md.names).collect()
    assert len(table) == 2 * len(md.names) and len(means) == 2
    for k in (0, 1):
        centre = np.array([r.value for r in table if r.cluster == k])
        assert np.linalg.norm(centre - means[k]) < 0.05


def test_one_cluster_has_silhouette_zero(spark):
    from pyspark.ml.linalg import Vectors

    rows = spark.createDataFrame([(Vectors.dense([x, 0.0]), 0) for x in (0.0, 2.0)], ["x", "cluster"])
    assert models.silhouette(rows, "x") == 0.0
    two = spark.createDataFrame([(Vectors.dense([x, 0.0]), int(x > 5)) for x in (0.0, 2.0, 10.0, 12.0)], ["x", "cluster"])
    assert models.silhouette(two, "x") == pytest.approx(0.959216, abs=1e-6)


def test_cached_training_rows_stay_small_per_task(spark):
    assert balanced_cache(spark.range(3_000_000)).rdd.getNumPartitions() >= 15


def test_silhouette_reads_stored_rows(spark, monkeypatch):
    cached = []
    rows = spark.createDataFrame([(0, 1.0), (1, 2.0)], "cluster int, scaled double")
    monkeypatch.setattr(jobs, "_scaled_clusters", lambda *args: (None, None, rows))
    monkeypatch.setattr(models, "silhouette", lambda df, *args: cached.append(df.storageLevel.useMemory) or 0.5)
    assert [tuple(r) for r in jobs.silhouette_score(spark, "").collect()] == [(0.5, 2)] and cached == [False]


def test_cluster_profile_reads_the_calls_once(spark, monkeypatch):
    rows = spark.createDataFrame([(0, 1.0, 2.0), (0, 0.0, 4.0), (1, 0.0, 5.0)], "cluster int, label double, v double")
    rows = rows.select("cluster", "label", *[rows["v"].alias(c) for c in NUMERIC])
    monkeypatch.setattr(jobs, "_scaled_clusters", lambda *args: (None, None, rows))
    found = {(r.cluster, r.feature): (r.n, r.response_rate, r.mean) for r in jobs.cluster_profile(spark, "no such folder").collect()}
    assert found == {(k, c): v for c in NUMERIC for k, v in ((0, (2, 0.5, 3.0)), (1, (1, 0.0, 5.0)))}
