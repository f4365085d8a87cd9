"""Distributed running totals over sorted values, and lookups by rank.

Exact quantiles, ROC and precision-recall curves, the area under the ROC
curve and score deciles all need "how many rows come before this value".
A window ordered over a whole table sends every row to one task, so this
module computes the running totals in two levels instead:

1. The values are counted first (one row per distinct value and group), so
   a hot value is a single row however many rows hold it.
2. Those rows are cut into ``buckets`` ranges of the value by approximate
   quantile boundaries (a bounded list that reaches the driver).
3. Running totals are taken within each (group, range) by a window, and each
   range's offset comes from the per-range totals, a table of at most
   groups x buckets rows.

The result is exact; only the work split depends on the boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.joins import join_on_keys


def _materialise(df: DataFrame) -> DataFrame:
    from callscope.session import materialise

    return materialise(df, "value_counts")


def with_bucket(df: DataFrame, order: str, buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Add ``_bucket``, the range index (0 .. n) of ``order`` under approximate quantile cuts.

    Equal values always fall in the same range. Runs one small aggregate job
    to find at most ``buckets - 1`` boundaries. A row's range is found by
    binary search, so many ranges cost little more than few.
    """
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    qs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(order).cast("double"), qs, accuracy).alias("b")).first()
    bounds = sorted({float(b) for b in (row["b"] or []) if b is not None and math.isfinite(b)})
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    ranges = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_value", outputCol="_bucket", handleInvalid="keep")
    found = ranges.transform(df.withColumn("_value", F.col(order).cast("double"))).drop("_value")
    return found.withColumn("_bucket", F.col("_bucket").cast("int"))


def running_totals(
    df: DataFrame,
    parts: Sequence[str],
    order: str,
    values: Sequence[str],
    descending: bool = False,
    buckets: int | None = None,
    per_range: int = 1_000_000,
) -> DataFrame:
    """Add ``<v>_before`` and ``<v>_total`` for every column ``v`` in ``values``.

    ``df`` holds one row per distinct ``(parts, order)``; nulls in ``order``
    must be removed first. ``<v>_before`` sums ``v`` over the rows of the same
    ``parts`` whose ``order`` comes strictly earlier (ascending, or descending
    when ``descending``); ``<v>_total`` sums it over the whole group. Without
    ``buckets`` there is a range for every ``per_range`` rows, 64 at least, so
    that the work of one task stays the same as the table grows.
    """
    parts = list(parts)
    # one row per distinct value: small; written once to the shared folder so
    # the boundary job and the totals below read it instead of recomputing the input
    df = _materialise(df)
    if buckets is None:
        buckets = max(64, -(-df.count() // per_range))
    b = with_bucket(df, order, buckets, accuracy=max(10_000, 20 * buckets))
    if descending:
        b = b.withColumn("_bucket", F.lit(buckets) - F.col("_bucket"))
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    w_in = (Window.partitionBy(*parts, "_bucket").orderBy(ordering)
            .rowsBetween(Window.unboundedPreceding, -1))
    b = b.select("*", *[F.coalesce(F.sum(v).over(w_in), F.lit(0)).alias(f"_{v}_in") for v in values])

    per_bucket = b.groupBy(*parts, "_bucket").agg(*[F.sum(v).alias(f"_{v}_bt") for v in values])
    w_off = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*parts)
    offsets = per_bucket.select(
        *parts,
        "_bucket",
        *[F.coalesce(F.sum(f"_{v}_bt").over(w_off), F.lit(0)).alias(f"_{v}_off") for v in values],
        *[F.sum(f"_{v}_bt").over(w_all).alias(f"{v}_total") for v in values],
    )
    joined = join_on_keys(b, offsets, [*parts, "_bucket"])
    out = joined.select(
        *df.columns,
        *[(F.col(f"_{v}_off") + F.col(f"_{v}_in")).alias(f"{v}_before") for v in values],
        *[F.col(f"{v}_total") for v in values],
    )
    return out


def value_counts(long: DataFrame, parts: Sequence[str], value: str) -> DataFrame:
    """One row per distinct non-null ``(parts, value)`` with its row count ``cnt``."""
    return long.where(F.col(value).isNotNull()).groupBy(*parts, value).agg(F.count(F.lit(1)).alias("cnt"))


def values_at_positions(
    counts: DataFrame,
    parts: Sequence[str],
    value: str,
    positions: dict[str, Column],
    buckets: int | None = None,
) -> DataFrame:
    """Look up sorted values by zero-based position within each group.

    ``counts`` comes from ``value_counts``. ``positions`` maps an output name
    to an integer expression of ``n`` (the group's row count, available as
    ``F.col("n")``). Returns one row per group: ``parts``, ``n`` and, per
    name, the value at that position of the ascending order, repeats
    counted. Only the few rows holding a wanted position are aggregated.
    """
    cum = running_totals(counts, parts, value, ["cnt"], buckets=buckets).withColumnRenamed("cnt_total", "n")
    lo = F.col("cnt_before")
    hi = F.col("cnt_before") + F.col("cnt")
    hits = {name: (lo <= pos) & (pos < hi) for name, pos in positions.items()}
    any_hit = None
    for h in hits.values():
        any_hit = h if any_hit is None else any_hit | h
    picked = cum.where(any_hit)
    return picked.groupBy(*parts).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(h, F.col(value))).alias(name) for name, h in hits.items()],
    )


def linear_quantile_positions(p: float, name: str) -> dict[str, Column]:
    """Positions bracketing the linear (type 7) quantile ``p``: floor and ceiling of ``(n - 1) * p``."""
    pos = (F.col("n") - 1) * F.lit(p)
    return {f"_{name}_lo": F.floor(pos), f"_{name}_hi": F.ceil(pos)}


def linear_quantile(p: float, name: str) -> Column:
    """Interpolated quantile from the two values fetched by ``linear_quantile_positions``."""
    pos = (F.col("n") - 1) * F.lit(p)
    lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
    return (lo + (pos - F.floor(pos)) * (hi - lo)).alias(name)


def exact_quartiles(long: DataFrame, parts: Sequence[str], value: str) -> DataFrame:
    """``parts``, ``n``, ``q1``, ``median``, ``q3`` by linear interpolation at ``(n - 1) * p``."""
    positions: dict[str, Column] = {}
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        positions.update(linear_quantile_positions(p, name))
    found = values_at_positions(value_counts(long, parts, value), parts, value, positions)
    return found.select(
        *parts, "n",
        linear_quantile(0.25, "q1"), linear_quantile(0.5, "median"), linear_quantile(0.75, "q3"),
    )
