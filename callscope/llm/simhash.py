"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints that differ in at most three bits have a value half-way: one
reaches it by flipping one bit at most, the other by flipping two at most. So
every fingerprint emits its variants within half the radius, and a shuffle
brings together those that share a variant. All who reach a variant with one
flip are within the radius of all others there, so each is linked to the
smallest document of these: no pairs are listed, and a variant can only be
shared by as many fingerprints as there are within two flips of it.

Two rules save variants without losing links. Fingerprints three flips apart
differ in parity, so only the even one needs two flips; and of three bits, two
lie in the same half of the fingerprint, so only such bits are flipped
together. Fingerprints that share no five of their eight bytes with another
differ from all others in more than three bits, and emit nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.graph import components
from callscope.llm.words import slices
from callscope.session import materialise

SEED = 42


def _signed(bits: int) -> int:
    """The signed 64-bit number with the same bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def _flips(*positions: int) -> int:
    return _signed(sum(1 << p for p in positions))


ONE_FLIP = [0, *(_flips(p) for p in range(64))]
TWO_FLIPS = [_flips(p, q) for half in (range(32), range(32, 64)) for p, q in combinations(half, 2)]
FIVE_BYTES = [_signed(sum(0xFF << 8 * b for b in kept)) for kept in combinations(range(8), 5)]


def fingerprint(text: str, n: int) -> int:
    """Majority of every bit over the hashes of all ``n``-word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[a : a + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """``doc`` and its fingerprint ``bits`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                bits = np.array([fingerprint(t.as_py() or "", n) for t in part["body"]], np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(bits.view(np.int64))], ["doc", "bits"])

    return docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("body")).mapInArrow(run, "doc long, bits long")


def links(classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all rows of ``classes`` (``first``, ``bits``; bits differ) up to three bits apart."""
    shared = Window.partitionBy("mask", "kept")
    masked = classes.select("first", "bits", F.explode(F.lit(FIVE_BYTES)).alias("mask")).withColumn("kept", F.col("bits").bitwiseAND(F.col("mask")))
    near = masked.withColumn("n", F.count("*").over(shared)).where("n > 1").select("first", "bits").distinct()
    near = materialise(near, "near_fingerprints")

    flips = F.when(F.bit_count("bits") % 2 == 0, F.lit(ONE_FLIP + TWO_FLIPS)).otherwise(F.lit(ONE_FLIP))
    variants = near.select("first", "bits", F.explode(flips).alias("flip")).select(
        "first", F.col("bits").bitwiseXOR(F.col("flip")).alias("variant"), (F.bit_count("flip") < 2).alias("close")
    )
    centre = F.min(F.when(F.col("close"), F.col("first"))).over(Window.partitionBy("variant"))
    return variants.select(F.col("first").alias("a"), centre.alias("b")).where("a != b").distinct()


def near_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 3) -> DataFrame:
    """``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``, with its key (a whole number).

    Words are parted by ASCII white space and A-Z count in lower case; a text
    with fewer than ``n`` words is one shingle. Fingerprints that differ in at
    most three bits are linked; ``component_id`` is the smallest key reachable
    over links. Null and blank texts have fingerprint zero and are linked like
    any other. Rows with a null key get a null component and link nothing.
    Repeated rows get equal results, an empty table gives an empty result, and
    other columns are ignored.
    """
    stored = materialise(fingerprints(docs, key, text, n), "fingerprints")
    classes = materialise(stored.where("doc is not null").groupBy("bits").agg(F.min("doc").alias("first")), "equal_fingerprints")
    found = components(links(classes)).withColumnRenamed("node", "first")
    of_bits = classes.join(found, "first", "left").select("bits", F.coalesce("component", "first").alias("component_id"))
    return stored.join(of_bits, "bits", "left").select(
        F.col("doc").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id"),
    )
