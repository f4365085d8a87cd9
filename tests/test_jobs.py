"""Jobs without a DuckDB statement, checked against exact counts or their parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from callscope.jobs import charts, models, profiling, reports
from callscope.sources.tables import campaign_calls


def test_distinct_clients_estimate_within_bounds(spark, mid_dir):
    est = {r.campaign_id: (r.n_rows, r.clients) for r in reports.approx_distinct_clients_by_campaign(spark, mid_dir).collect()}
    exact = campaign_calls(spark, mid_dir, ["campaign_id", "client_id"]).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("client_id").alias("d")).collect()
    assert len(est) == len(exact)
    for r in exact:
        n_rows, clients = est[r.campaign_id]
        assert n_rows == r.n
        bound = 0.05 * r.d if r.d >= 1000 else 10
        assert abs(clients - r.d) <= bound


def test_profile_report_parts_match_jobs(spark, small_dir):
    index = {r.part: r.rows for r in profiling.campaign_profile_report(spark, small_dir).collect()}
    assert len(index) == 18
    assert index["histogram"] == charts.histogram(spark, small_dir).count()
    assert index["category_frequencies"] == profiling.category_frequencies(spark, small_dir).count()
    assert index["table_shape"] == 1


def test_calibration_bands_cover_held_out_rows(spark, small_dir):
    bands = models.calibration_by_score_band(spark, small_dir).collect()
    scored = models.gradient_boosted_trees(spark, small_dir)
    assert sum(b.n for b in bands) == scored.count()
    assert all(b.lo <= b.mean_score <= b.hi and 0.0 <= b.observed_rate <= 1.0 for b in bands)
