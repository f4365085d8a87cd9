"""Shared inputs of the jobs: current calls, labels and the modelling split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.columns import CATEGORICAL, NUMERIC, PREDICTORS, label_from_outcome
from callscope.operators.sampling import keyed_split
from callscope.operators.versions import valid_calls
from callscope.plans.features import complete_rows, fit_on_canonical, slot_names, with_canonical_levels
from callscope.sources.tables import campaign_calls

SEED = 2018


def load_sql(name: str) -> str:
    """Text of a DuckDB statement shipped beside the jobs (``<name>.sql``)."""
    return resources.files("callscope.jobs").joinpath(f"{name}.sql").read_text()


def current_calls(spark: SparkSession, data_dir: str, cols: Sequence[str]) -> DataFrame:
    """Valid calls (latest load per ``contact_id``) with only ``cols`` besides the key.

    The scan reads only the listed columns plus the key and load time.
    """
    want = list(dict.fromkeys(["contact_id", "loaded_at", *cols]))
    return valid_calls(campaign_calls(spark, data_dir, want))


def labelled_calls(spark: SparkSession, data_dir: str, cols: Sequence[str], only_labelled: bool = True) -> DataFrame:
    """Valid calls with ``label`` (1.0 yes, 0.0 no, null otherwise); by default only labelled ones."""
    cols = list(cols)
    df = current_calls(spark, data_dir, [*cols, "y"]).withColumn("label", label_from_outcome("y"))
    if only_labelled:
        df = df.where(F.col("label").isNotNull())
    return df


def balanced_cache(df: DataFrame, rows: int | None = None, rows_per_partition: int = 200_000, key: str | None = None) -> DataFrame:
    """Cache rows for iterative fitting, spread evenly over one partition per core or per 200,000 rows.

    Adaptive execution sizes small shuffles into few, uneven partitions;
    every iteration of a fit then waits on its largest task. A fit of trees
    holds about 1 KB per row, so a task reads some 200 MB at most. Pass ``rows``
    when the count is known (it is then not recomputed). With a unique ``key``
    the same rows always lie in the same places, so that fits repeat exactly.
    """
    spark = df.sparkSession
    if rows is None:
        rows = df.count()
    target = max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_partition))
    spread = df.repartition(target, key).sortWithinPartitions(key) if key else df.repartition(target)
    spread = spread.persist(StorageLevel.MEMORY_AND_DISK)
    spread.count()
    return spread


@dataclass
class ModelData:
    """Prepared modelling rows: the fitted preparation and the training and test splits.

    ``quick`` is the same preparation for rows whose text is cleaned already, as in ``train`` and ``test``.
    """

    prep: PipelineModel
    quick: PipelineModel
    train: DataFrame
    test: DataFrame
    names: list[str]

    def release(self) -> None:
        self.train.unpersist()


def model_data(spark: SparkSession, data_dir: str, extra: Sequence[str] = (), persist: bool = True) -> ModelData:
    """Labelled valid calls, split by key (seed 2018), prepared on the training rows.

    Rows with a null or NaN numeric predictor are left out; null categories
    stay and give all-zero blocks. The categories' levels come from the
    training rows only, one slot per level, so an unseen level is all zeros.
    The split rows are cached while the preparation is fitted; the prepared
    training rows are then cached evenly spread for the iterative fits, and
    the prepared test rows are written to the shared folder, so every
    model scores them without recomputing the version merge. Call
    ``release()`` when the fits are done.
    """
    from callscope.session import materialise

    base = labelled_calls(spark, data_dir, [*PREDICTORS, *extra])
    base = complete_rows(base, NUMERIC)
    split = keyed_split(with_canonical_levels(base), "contact_id", SEED).persist(StorageLevel.MEMORY_AND_DISK)
    n_train = split.where(F.col("is_train")).count() if persist else None
    train_raw = split.where(F.col("is_train"))
    quick, prep = fit_on_canonical(train_raw)
    keep = ["contact_id", "label", "features", "fold", *extra]
    train = quick.transform(train_raw).select(*keep)
    test = quick.transform(split.where(~F.col("is_train"))).select(*keep)
    if persist:
        train = balanced_cache(train, n_train, key="contact_id")
        test = materialise(test, "prepared_test_rows")
        split.unpersist()
    return ModelData(prep, quick, train, test, slot_names(prep, CATEGORICAL, NUMERIC))
