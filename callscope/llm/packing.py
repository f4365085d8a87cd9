"""Best-fit packing of tokenized documents into fixed-length sequences, certified by lower bounds.

Groups of pieces are packed on their own by best-fit decreasing. A
dual-feasible function turns a group's piece lengths into a number of
sequences that no packing can beat; a group that needs no more is done. The
others pool the pieces of their part-filled sequences, deal them out anew and
pack again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.tokens import encoder
from callscope.session import materialise


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, most: int, end_id: int, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """The documents' ids, each followed by ``end_id``, cut into pieces of at most ``most``.

    Only longer documents are cut; their first piece takes the remainder and
    all others are full. Columns: the key, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of little-endian unsigned
    32-bit ids) and, on request, ``ids``.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).ids
        for batch in batches:
            rows: list[tuple] = []
            of: list[int] = []
            kept: list[np.ndarray] = []
            for i, body in enumerate(batch[text]):
                ids = np.append(encode(body.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                first = len(ids) % most or min(len(ids), most)
                edges = [0, *range(first, len(ids) + 1, most)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    of.append(i)
                    rows.append((k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                    if keep_ids:
                        kept.append(ids[a:b].astype(np.int32))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([
                batch[key].take(pa.array(of, pa.int64())), pa.array(columns[0], pa.int32()),
                *[pa.array(c, pa.int64()) for c in columns[1:]], *([pa.array(kept, pa.list_(pa.int32()))] if keep_ids else []),
            ], names=[key, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])

    return docs.select(F.col(key), F.col(text)).mapInArrow(cut, schema)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    The largest bound of two families of dual-feasible functions: one rounds
    lengths above ``capacity - t`` up to a whole sequence and ignores those
    below ``t``; the other rounds a length's share down to k-ths.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    tokens = np.cumsum(count * size)
    pieces = np.cumsum(count)
    t = np.arange(1, capacity // 2 + 1)
    bounds = pieces[-1] - pieces[capacity - t] + -(-(tokens[capacity - t] - tokens[t - 1]) // capacity)
    best = max(int(bounds.max(initial=0)), -(-int(tokens[-1]) // capacity))
    for k in range(1, 21):
        scaled = (k + 1) * size
        # In units of 1 / (k * capacity): exact multiples keep their length, others round down.
        worth = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * worth).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: each piece's sequence and offset, and the number of sequences."""
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence with room for exactly r tokens is open
    n = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        place[i], offset[i] = chosen, capacity - room
        room -= length
        if room:
            open_by_room[room].append(chosen)
            rooms |= 1 << room
    return place, offset, n


def pack_pieces(pieces: DataFrame, capacity: int, per_group: int = 100_000, rounds: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; ``length`` must lie from 1 to ``capacity``.

    A group holds about ``per_group`` pieces, whatever the size of the input.
    After each round, pieces in full sequences and in certified groups stay;
    the rest is dealt out anew, ``rounds`` times at most or until the bound
    of the rest is met. A new packing is taken only if it needs fewer
    sequences. Repeated rows are packed one by one; an empty table gives an
    empty one.
    """
    columns = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    schema = pieces.select(*columns).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        place, offset, n = best_fit(lengths, capacity)
        full = np.bincount(place, weights=lengths, minlength=n)[place] == capacity
        certified = n <= fewest_sequences(lengths, capacity)
        first = offset == 0
        out = table.append_column("sequence_id", pa.array((table["group"][0].as_py() << 32) + place))
        out = out.append_column("offset", pa.array(offset)).append_column("settled", pa.array(full | certified))
        return out.append_column("first", pa.array(first)).drop_columns(["group"])

    done: list[DataFrame] = []
    rest, before = materialise(pieces.select(*columns), "pieces"), None
    for turn in range(rounds):
        n = rest.count()
        groups = max(1, -(-n // per_group))
        dealt = rest.withColumn("group", F.pmod(F.xxhash64(F.lit(turn), *rest.columns), F.lit(groups)) + F.lit(turn << 24))
        packed = materialise(dealt.groupBy("group").applyInArrow(
            pack, fields + ", sequence_id long, offset long, settled boolean, first boolean"
        ), "packed_pieces")
        used, loose, room = packed.agg(
            F.count_if("first"), F.count_if(F.col("first") & ~F.col("settled")), F.sum(F.when(~F.col("settled"), F.col("length")))
        ).first()
        if before is not None and used >= before[1]:
            break
        if before is not None:
            done[-1] = done[-1].where("settled")
        done.append(packed)
        if not loose or groups == 1 or loose <= -(-room // capacity):
            break
        before, rest = (packed, loose), packed.where(~F.col("settled")).select(*columns)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("settled", "first")


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``pack_pieces`` with each piece's ``ids``, in the order in which a training job reads them.

    Only lengths take part in the packing. The texts are then tokenized once
    more and their ids go straight to where their sequence is, which costs less
    than to store all ids in between. Keys must be unique and not null.
    """
    packed = pack_pieces(tokenized_pieces(docs, vocabulary, capacity, end_id, key, text), capacity)
    ids = tokenized_pieces(docs, vocabulary, capacity, end_id, key, text, keep_ids=True).select(key, "piece", "ids")
    whole = packed.join(ids.hint("merge"), [key, "piece"])
    return whole.repartitionByRange("sequence_id").sortWithinPartitions("sequence_id", "offset")
