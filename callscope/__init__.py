"""callscope: profiling and yes/no response modelling of call-campaign tables on Spark.

The package turns a bank's raw call records into an analysis table, profiles
it, computes the numbers behind the usual exploratory charts, prepares
features, clusters calls, and trains, tunes, compares and applies binary
classifiers. Every step is a Spark DataFrame plan or a ``pyspark.ml`` stage,
so nothing requires the table to fit on one machine.

Sub-packages:

* ``functions``  column expressions shared by all steps (cleaning rules, labels,
  usable-number tests, binning).
* ``sources``    readers for the stored tables and export files, and the
  versioned call table that merges loads.
* ``operators``  table-to-table operators: profiles, distributions, curves,
  audits and sampling.
* ``plans``      multi-stage plans: feature preparation, models, tuning.
* ``streaming``  Structured Streaming jobs for loads, exports and scoring.
* ``jobs``       ready-made jobs of ``(spark, data_dir)`` over the stored tables.
"""

__version__ = "0.1.0"
