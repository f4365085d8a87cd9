"""Vector code compression: short codes from one codebook per vector part, learned with k-means.

Every vector is cut into equal parts, and each part is replaced by the index
of the nearest entry in its codebook. All arithmetic is on whole numbers, so
the codes do not depend on how the rows are spread over tasks.

Most parts keep their entry from one round to the next, and bounds show it
without looking at the vector. A part keeps its distances to the nearest and
second nearest entry from the round in which they were last measured, with
the stamp of that round. The codebooks of all rounds are retained, so the
bounds are widened by the true distance between an entry then and now (the
norm of the sum of its moves), which is never more than the moves added up.
Only parts whose bounds meet are measured again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.session import run_path

BOUNDS = np.dtype([("code", "u1"), ("stamp", "u1"), ("near", "<f4"), ("second", "<f4")])
# Wider than all rounding of square roots and of four-byte floats.
_UP, _DOWN = 1 + 1e-6, 1 - 1e-6
# Whole components up to this size keep squared distances of 1,024 components within 64 bits.
LARGEST = 1 << 25


def moves(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far every entry lies from its place in each round, and how far the others of its part moved at most."""
    own = np.sqrt(((history[-1] - history) ** 2).sum(-1).astype(float)) * _UP
    others = np.zeros_like(own)
    for entry in range(own.shape[2]):
        others[:, :, entry] = np.delete(own, entry, axis=2).max(axis=2, initial=0)
    return own, others


def assign(x: np.ndarray, bounds: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Bring codes and bounds of the parts ``x`` (row, part, component) up to the newest codebooks; returns who was measured."""
    own, others = moves(history)
    part = np.arange(x.shape[1])
    stamp, code = bounds["stamp"], bounds["code"]
    measured = ~(bounds["near"] + own[stamp, part, code] < bounds["second"] - others[stamp, part, code])
    for k in part:
        rows = np.flatnonzero(measured[:, k])
        for some in np.array_split(rows, len(rows) // 4096 + 1):
            distance = ((x[some, k, None] - history[-1, k]) ** 2).sum(-1)
            nearest = distance.argmin(axis=1)
            at = np.arange(len(some))
            near = distance[at, nearest]
            distance[at, nearest] = np.iinfo(np.int64).max
            new = np.zeros(len(some), BOUNDS)
            new["code"], new["stamp"] = nearest, len(history) - 1
            new["near"], new["second"] = np.sqrt(near) * _UP, np.sqrt(distance.min(axis=1)) * _DOWN
            bounds[some, k] = new
    return measured


def sums_by_entry(x: np.ndarray, code: np.ndarray, entries: int) -> np.ndarray:
    """Sum of the parts of every entry and, last, their count: (part, entry, component + 1)."""
    out = np.zeros((x.shape[1], entries, x.shape[2] + 1), np.int64)
    for k in range(x.shape[1]):
        order = np.argsort(code[:, k], kind="stable")
        used, first, count = np.unique(code[order, k], return_index=True, return_counts=True)
        if len(used):
            out[k, used, :-1] = np.add.reduceat(x[order, k], first, axis=0)
            out[k, used, -1] = count
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int64) * (rows.nbytes // max(len(rows), 1))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)]).cast(pa.binary())


def _rows(column: pa.Array, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _one_round(frame: DataFrame, history: np.ndarray, scale: int) -> DataFrame:
    """``row``, ``x`` and ``bounds`` after assigning every vector; each task adds one row with its ``sums``."""
    _, parts, entries, width = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        rows = None
        for batch in batches:
            rows, n = batch["row"], len(batch)
            if "x" in batch.schema.names:
                x = _rows(batch["x"], np.int32)
                bounds = _rows(batch["bounds"], BOUNDS).reshape(n, parts).copy()
            else:
                x = np.floor(batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
                if n and np.abs(x).max() > LARGEST:
                    raise ValueError(f"a component times {scale} exceeds {LARGEST}: distances would not be exact")
                bounds = np.zeros((n, parts), BOUNDS)
                bounds["near"] = np.inf
            x = x.astype(np.int64).reshape(n, parts, width)
            assign(x, bounds, history)
            sums += sums_by_entry(x, bounds["code"], entries)
            packed = [_binary(x.reshape(n, -1).astype(np.int32)), _binary(bounds)]
            yield pa.RecordBatch.from_arrays([rows, *packed, pa.nulls(n, pa.list_(pa.int64()))], names)
        if rows is not None:
            last = [pa.nulls(1, rows.type), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([sums.ravel()], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(last, names)

    names = ["row", "x", "bounds", "sums"]
    schema = T.StructType([
        T.StructField("row", frame.schema["row"].dataType), T.StructField("x", T.BinaryType()),
        T.StructField("bounds", T.BinaryType()), T.StructField("sums", T.ArrayType(T.LongType())),
    ])
    return frame.mapInArrow(run, schema)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def compress(
    vectors: DataFrame, vector: str = "embedding", order: str = "vec_id", keep: tuple[str, ...] = ("vec_id",),
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``row`` (a struct of the columns ``keep``), ``code`` (a byte per part) and ``error`` of every vector, and the codebooks.

    Components count as ``floor(scale * x)``. The codebooks start from the
    parts of the ``entries`` vectors with the smallest ``order`` (equal ones by
    their components, nulls last) and are replaced ``rounds`` times by the
    floored means of the parts assigned to them; an entry without parts stays.
    Ties go to the lower index. ``error`` is the squared distance between a
    vector and what its code stands for. The codebooks come as an array
    (part, entry, component).

    Left out are null vectors, vectors with a null, NaN or infinite component,
    and vectors that differ in length from most others. Repeated rows are coded
    one by one. With fewer vectors than entries the codebooks are as short;
    without any, the result is empty. A component beyond 2**25 after scaling
    raises an error, as its distances would not be exact.
    """
    if not (1 <= entries <= 256 and 0 <= rounds <= 255):
        raise ValueError("codes and round stamps take one byte: at most 256 entries and 255 rounds")
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & finite).select(
        F.struct(*keep).alias("row"), F.col(vector).cast("array<double>").alias("vector"), F.col(order).alias("place")
    )
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == size)
    first = usable.orderBy(F.col("place").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.floor(np.array([r["vector"] for r in first], float).reshape(len(first), parts, size // parts) * scale)
    start = start.clip(-2 * LARGEST, 2 * LARGEST)  # beyond the limit either way, which the first round reports
    history = start.astype(np.int64).transpose(1, 0, 2)[None]

    frame, path = usable.select("row", "vector"), None
    for done in range(rounds + 1 if first else 0):
        before, path = path, run_path(spark, "vector_codes")
        _one_round(frame, history, scale).write.parquet(path)
        stored = spark.read.parquet(path)
        frame = stored.where("sums is null").select("row", "x", "bounds")
        if before:
            _remove(spark, before)
        if done < rounds:
            total = stored.where("sums is not null").select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum"))
            sums = np.zeros(history[0].size + history[0].shape[0] * history[0].shape[1], np.int64)
            for r in total.collect():
                sums[r["at"]] = r["sum"]
            sums = sums.reshape(*history.shape[1:3], -1)
            count = sums[..., -1:]
            history = np.concatenate([history, np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), history[-1])[None]])

    codebooks = history[-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = _rows(batch["bounds"], BOUNDS).reshape(len(batch), parts)["code"]
            x = _rows(batch["x"], np.int32).astype(np.int64).reshape(len(batch), parts, -1)
            error = ((x - codebooks[np.arange(parts), code]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_arrays([batch["row"], _binary(code), pa.array(error)], ["row", "code", "error"])

    schema = T.StructType([
        T.StructField("row", frame.schema["row"].dataType), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType()),
    ])
    if not first:
        return spark.createDataFrame([], schema), codebooks
    return frame.mapInArrow(decode, schema), codebooks
