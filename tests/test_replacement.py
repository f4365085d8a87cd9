"""Models as known at a time, and their replacement only by better ones."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from callscope.operators.versions import valid_calls, with_validity
from callscope.session import materialise


def test_versions_valid_at_a_time_are_the_latest_loaded_before_it(spark):
    # Made-up loads: ten calls with up to four versions each, every version stored twice.
    rows = spark.range(40).select((F.col("id") % 10).alias("contact_id"), (F.col("id") * 7 % 23).alias("loaded_at"), F.col("id").alias("v"))
    loads = rows.groupBy("contact_id", "loaded_at").agg(F.max("v").alias("v"))
    history = with_validity(loads.unionByName(loads))
    for moment in (0, 5, 12, 99):
        then = history.where((F.col("loaded_at") < moment) & F.coalesce(F.col("valid_to") >= moment, F.lit(True))).drop("valid_to")
        assert sorted(then.collect()) == sorted(valid_calls(loads.where(F.col("loaded_at") < moment)).collect())


def test_rows_stored_by_day_have_files_of_their_own(spark):
    rows = spark.createDataFrame([(1, date(2009, 1, 1)), (2, date(2009, 4, 1)), (3, None), (4, date(2009, 1, 1))], "id long, day date").coalesce(1)
    stored = materialise(rows, "rows_by_day", by="day")
    assert stored.schema == rows.schema and sorted(stored.collect()) == sorted(rows.collect())
    assert stored.select(F.input_file_name()).distinct().count() == 3
