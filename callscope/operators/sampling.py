"""Repeatable splits by key and rebalancing by repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from callscope.operators.joins import bounded_broadcast

_P = 2147483647  # the prime 2^31 - 1; every product below stays inside 64 bits


def key_bucket(df: DataFrame, key: str, seed: int = 2018, buckets: int = 10000) -> Column:
    """A bucket in ``0 .. buckets - 1`` that depends only on the key value and the seed.

    Whole-number keys use modular arithmetic (``u = (k mod p) * a + seed``,
    bucket ``u^2 mod p mod buckets``), which any SQL engine reproduces; other
    keys are hashed with ``xxhash64`` first. Membership never depends on
    partitioning, ordering or other rows, so a rerun gives the same split.
    """
    k = F.col(key)
    if not isinstance(df.schema[key].dataType, IntegralType):
        k = F.pmod(F.xxhash64(k), F.lit(_P))
    u = F.pmod(F.pmod(k.cast("bigint"), F.lit(_P)) * F.lit(1343714438) + F.lit(seed), F.lit(_P))
    return F.pmod(F.pmod(u * u, F.lit(_P)), F.lit(buckets))


def keyed_split(df: DataFrame, key: str, seed: int = 2018, train_share: float = 0.7, folds: int = 5) -> DataFrame:
    """Add ``is_train`` (about ``train_share`` of keys) and ``fold`` (0 .. folds-1 for training rows, else null)."""
    b = key_bucket(df, key, seed)
    cut = int(round(train_share * 10000))
    is_train = b < F.lit(cut)
    return df.withColumns({
        "is_train": is_train,
        "fold": F.when(is_train, F.pmod(b, F.lit(folds))).cast("int"),
    })


def oversample_minority(df: DataFrame, label: str = "label") -> DataFrame:
    """Repeat each row ``round(m / c)`` times (halves up), ``c`` its class count and ``m`` the largest.

    Adds ``copy`` (1 .. copies); the largest class appears once. Class counts
    are a grouped aggregate with one row per label value, broadcast back
    (never a shuffle join on the label, whose few values would each land
    in one task).
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.select(label, "_c", F.max("_c").over(Window.partitionBy()).alias("_m"))
    copies = F.floor(F.col("_m") / F.col("_c") + 0.5).cast("int")
    joined = df.join(bounded_broadcast(counts.select(label, copies.alias("_copies"))), label)
    return joined.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))



def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 2018, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, about ``weights`` of the input each.

    With ``key`` the split is ``keyed_split`` (membership repeats whatever
    the partitioning); without one it is ``randomSplit``, whose membership
    depends on how the rows are partitioned.
    """
    share = weights[0] / (weights[0] + weights[1])
    if key is None:
        train, test = df.randomSplit([weights[0], weights[1]], seed)
        return train, test
    split = keyed_split(df, key, seed, share)
    return split.where(F.col("is_train")).drop("is_train", "fold"), split.where(~F.col("is_train")).drop("is_train", "fold")
