"""Resharding by minimum-cost flow: even out shard sizes while moving the fewest bytes.

Old shards send bytes to new shards; staying costs nothing and every moved
byte costs one. The flow on shard totals (a few rows) says how many bytes
each old shard hands to each new one. Each old shard is laid out as a line of
blocks, and the flow cuts that line into stretches, one per new shard.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import materialise


def cheapest_flow(have: list[int], want: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard so that the fewest change shard.

    Old shard ``i`` and new shard ``i`` are the same place. Successive
    cheapest augmenting paths on the graph of shards; sum(have) must not
    exceed sum(want).
    """
    source, sink, n = -1, -2, len(have)
    room: dict[tuple, int] = {}
    cost: dict[tuple, int] = {}
    near: dict[object, set] = {}

    def edge(a, b, most: int, price: int) -> None:
        room[a, b], room[b, a] = most, 0
        cost[a, b], cost[b, a] = price, -price
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)

    for i, size in enumerate(have):
        edge(source, ("old", i), size, 0)
        for j in range(len(want)):
            edge(("old", i), ("new", j), size, int(i != j))
    for j, most in enumerate(want):
        edge(("new", j), sink, most, 0)
    while True:
        best, came, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b in near[a]:
                if room[a, b] and best[a] + cost[a, b] < best.get(b, 1 << 60):
                    best[b], came[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if sink not in came:
            break
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        sent = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= sent
            room[b, a] += sent
    return {(i, j): room[("new", j), ("old", i)] for i in range(n) for j in range(len(want)) if room[("new", j), ("old", i)]}


def number_files(rows: DataFrame, file: str, number: str) -> DataFrame:
    """Number the stored files from 0 in name order, as the old shards of the rows read from them."""
    names = rows.select(file).distinct()
    numbered = names.withColumn(number, F.row_number().over(Window.orderBy(file)) - 1)
    return rows.join(F.broadcast(numbered), file, "left").drop(file)


def reshard(docs: DataFrame, old: str, size: str, shards: int, key: str = "doc_id", blocks: int = 1024) -> DataFrame:
    """New ``shard`` and ``slot`` for every row, sizes as equal as whole rows allow.

    ``old`` is the row's present shard (0 and up; null or ``shards`` and
    above: a shard that is given up). The total of ``size`` is shared out
    evenly and :func:`cheapest_flow` decides the transfers. ``blocks`` cuts
    each old shard into parts by key hash, so that no task orders a whole
    shard. A shard ends up within one row's size of its share. ``slot``
    counts each shard's rows from 0 without gaps. All columns of ``docs``
    stay (``shard`` and ``slot`` are replaced). Rows with equal or null keys
    are told apart by their order only; an empty table gives an empty one.
    """
    spare = F.when(F.col(old).between(0, shards - 1), F.col(old)).otherwise(shards).cast("int")
    rest = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    cut = docs.select(*[F.col(f"`{c}`") for c in rest], spare.alias("__old"), F.pmod(F.xxhash64(key), F.lit(blocks)).alias("__block"))
    order = Window.partitionBy("__old", "__block").orderBy(key, size)
    # The order within a block must not change between passes, so it is fixed in a file.
    placed = materialise(cut.withColumn("__end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0))), "reshard_blocks")
    totals = placed.groupBy("__old", "__block").agg(F.sum(size).alias("bytes")).orderBy("__old", "__block").collect()
    have, starts = [0] * (shards + 1), []
    for r in totals:
        starts.append((r["__old"], r["__block"], have[r["__old"]]))
        have[r["__old"]] += r["bytes"]
    total = sum(have)
    want = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    stretches, at = [], [0] * (shards + 1)
    for (i, j), sent in sorted(cheapest_flow(have, want).items()):
        stretches.append((i, at[i], at[i] + sent, j))
        at[i] += sent

    spark = docs.sparkSession
    begin = spark.createDataFrame(starts, "__old int, __block long, __start long")
    target = F.lit(0)
    for i in range(shards + 1):
        inner = F.lit(next((j for a, _, _, j in stretches if a == i), 0))
        for _, low, _, j in (s for s in stretches if s[0] == i):
            inner = F.when(F.col("__middle") >= low, j).otherwise(inner)
        target = F.when(F.col("__old") == i, inner).otherwise(target)
    middle = F.col("__start") + F.col("__end") - F.floor(F.col(size) / 2)
    sent = placed.join(F.broadcast(begin), ["__old", "__block"]).withColumn("__middle", middle).withColumn("shard", target.cast("int"))
    return number_slots(sent, "shard", ["__old", "__block"], ["__end", key]).drop("__old", "__block", "__end", "__start", "__middle")


def number_slots(rows: DataFrame, shard: str, parts: list[str], order: list[str]) -> DataFrame:
    """Gapless ``slot`` from 0 within each shard, numbering parts on their own and adding their offsets."""
    counts = rows.groupBy(shard, *parts).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, *parts, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(shard, *parts).orderBy(*order))
    return rows.withColumn("__within", within).join(F.broadcast(offsets), [shard, *parts]).withColumn(
        "slot", (F.col("__before") + F.col("__within") - 1).cast("bigint")
    ).drop("__before", "__within")


def rewrite_changed(placed: DataFrame, old: str, path: str, shard: str = "shard") -> DataFrame:
    """Write the shards that gained or lost rows below ``path``, one folder each, and return what was written.

    A shard whose rows all stay, and to which none come, keeps its files.
    """
    moved = placed.where(~F.col(old).eqNullSafe(F.col(shard)))
    changed = moved.select(F.explode(F.array(old, shard)).alias(shard)).distinct()
    placed.join(F.broadcast(changed), shard, "left_semi").write.partitionBy(shard).parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
