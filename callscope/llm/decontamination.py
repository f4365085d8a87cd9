"""Find benchmark items inside documents, also with small edits, by q-gram counts and banded alignment.

A text region that holds an item of m characters with at most e edits shares
at least m - q + 1 - q * e of its q-grams, all on diagonals at most e apart.
Shared q-grams are counted in overlapping bands of diagonals; only bands that
reach the bound are aligned. Short items have shorter q-grams, so that the
bound asks for one at least.
Characters are UTF-8 bytes after lower-casing A to Z and joining white space
into single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import _LOWER, _SPACE, slices

Q = 8
# Shared q-grams counted at once. Items that open alike share many with every text that has the opening.
HITS = 2_000_000
# Items of fewer bytes must stand as whole words: others would match inside longer words.
SHORT = 16


def plain_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalised bytes of all texts, joined, and the bounds of each text in them."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())]).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    edges = offsets - offsets[0]
    solid = ~_SPACE[raw]
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    keep[edges[:-1][np.diff(edges) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(solid, _LOWER[raw], 32)[keep].astype(np.uint8), kept[edges]


def grams(text: np.ndarray, q: int = Q) -> np.ndarray:
    """The ``q`` (at most eight) bytes from each position as one number."""
    if len(text) < q:
        return np.zeros(0, np.uint64)
    one = np.concatenate([text, np.zeros(Q - q, np.uint8)]).astype(np.uint64)
    two = one[:-1] | (one[1:] << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    return (four[:-4] | (four[4:] << np.uint64(32))) & np.uint64((1 << 8 * q) - 1)


class ItemIndex:
    """The q-grams of benchmark items (normalised bytes), with the places where each occurs."""

    def __init__(self, keys: pa.Array, items: list[np.ndarray], edits: np.ndarray, q: int):
        self.keys, self.items, self.edits, self.q = keys, items, edits, q
        self.length = np.array([len(t) for t in items], np.int64)
        self.needed = self.length - q + 1 - q * edits
        codes = [grams(t, q) for t in items]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        self.codes, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.at = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def bands(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and lowest diagonal of every band that shares enough q-grams."""
        codes = grams(text, self.q)
        at = np.flatnonzero(self.maybe[self._slot(codes)])
        place = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[place] == codes[at]
        at, place = at[same], place[same]
        many = self.first[place + 1] - self.first[place]
        shift = int(self.length.max(initial=0))
        span = int(np.diff(bounds).max(initial=0)) + 2 * shift + 2
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        part = np.cumsum(many) // HITS
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            count = many[some]
            hit = np.repeat(self.first[place[some]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            start, item = np.repeat(at[some], count), self.item[hit]
            doc = np.searchsorted(bounds, start, side="right") - 1
            band = (start - bounds[doc] - self.at[hit] + shift) // (self.edits[item] + 1)
            # A hit counts in its own band and in the one that begins a width earlier.
            key = (doc * len(self.items) + item) * span + band
            new, times = np.unique(np.concatenate([key, key[band > 0] - 1]), return_counts=True)
            keys, slot = np.unique(np.concatenate([keys, new]), return_inverse=True)
            n = np.bincount(slot, weights=np.concatenate([n, times]), minlength=len(keys)).astype(np.int64)
        doc, item = np.divmod(keys // span, len(self.items))
        enough = n >= self.needed[item]
        doc, item, band = doc[enough], item[enough], (keys % span)[enough]
        return doc, item, band * (self.edits[item] + 1) - shift

    def align(self, text: np.ndarray, bounds: np.ndarray, doc: np.ndarray, item: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Fewest edits that turn each item into a stretch of its text, along diagonals of its band."""
        length, edits = self.length[item], self.edits[item]
        width = int((3 * edits).max(initial=0)) + 3
        rows = np.arange(len(doc))
        padded = np.zeros((len(doc), int(length.max(initial=0))), np.uint8)
        for r, i in enumerate(item):
            padded[r, : self.length[i]] = self.items[i]
        lane = np.arange(width)
        from_text = (bounds[doc] + low - edits // 2)[:, None] + lane
        cost = np.zeros((len(doc), width), np.int32)
        found = np.full(len(doc), 1 << 30, np.int32)
        for i in range(padded.shape[1]):
            at = from_text + i
            inside = (at >= bounds[doc][:, None]) & (at < bounds[doc + 1][:, None])
            equal = inside & (text[np.clip(at, 0, len(text) - 1)] == padded[:, i][:, None])
            step = cost + ~equal
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - lane, axis=1) + lane
            last = rows[length == i + 1]
            found[last] = cost[last].min(axis=1)
        return found


def item_indexes(keys: pa.Array, texts: pa.Array, most_edits: float) -> list[tuple[bool, ItemIndex]]:
    """Indexes of all items by the length of their q-grams, those of short items apart (and marked)."""
    groups: dict[tuple[bool, int], list[tuple[int, np.ndarray, int]]] = {}
    body, bounds = plain_text(texts)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        text = bytes(body[a:b]).strip(b" ")
        if text:
            edits = int(len(text) * most_edits)
            short = len(text) < SHORT
            whole = np.frombuffer(b" %b " % text if short else text, np.uint8)
            groups.setdefault((short, min(Q, len(whole) // (edits + 1))), []).append((i, whole, edits))
    return [
        (short, ItemIndex(keys.take(pa.array([i for i, _, _ in rows])), [t for _, t, _ in rows], np.array([e for _, _, e in rows]), q))
        for (short, q), rows in sorted(groups.items(), key=lambda group: group[0])
    ]


def find_items(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", most_edits: float = 0.1, block_bytes: int = 8 << 20,
) -> DataFrame:
    """One row for each document and each benchmark item it holds: the two ids and ``edits``.

    An item is found if a stretch of the document matches all of it with at
    most ``most_edits`` edits per character. The benchmark is read in blocks
    of ``block_bytes`` and each block meets all documents, so a benchmark of
    any size works. An item under 16 bytes must stand as whole words, with an
    edit from 10 bytes on. Null and blank texts match nothing. Repeated
    document rows give repeated matches; other columns are ignored.
    """
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    names = ["doc", "item", "edits"]
    items = benchmark.where(F.length(item_text) > 0).select(F.col(item).alias("item"), F.col(item_text).alias("body"))
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // block_bytes
    found = None
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == number).toArrow()
        indexes = item_indexes(block["item"].combine_chunks(), block["body"].combine_chunks(), most_edits)
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "body", 2 << 20):
                    for short, known in shared.value:
                        texts = part["body"]
                        if short:
                            space = pa.scalar(" ", texts.type)
                            texts = pc.binary_join_element_wise(space, texts, space, pa.scalar("", texts.type))
                        body, bounds = plain_text(texts)
                        doc, which, low = known.bands(body, bounds)
                        if not len(doc):
                            continue
                        parts = np.array_split(np.arange(len(doc)), len(doc) // 20_000 + 1)
                        edits = np.concatenate([known.align(body, bounds, doc[p], which[p], low[p]) for p in parts])
                        fits = edits <= known.edits[which]
                        best: dict[tuple[int, int], int] = {}
                        for d, i, e in zip(doc[fits].tolist(), which[fits].tolist(), edits[fits].tolist()):
                            best[d, i] = min(e, best.get((d, i), e))
                        yield pa.RecordBatch.from_arrays([
                            part["doc"].take(pa.array([d for d, _ in best], pa.int64())),
                            known.keys.take(pa.array([i for _, i in best], pa.int64())), pa.array(list(best.values()), pa.int32()),
                        ], names=names)

        rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("body")).mapInArrow(
            search, f"doc {kinds[0]}, item {kinds[1]}, edits int"
        )
        found = rows if found is None else found.unionByName(rows)
    return found.select(F.col("doc").alias(key), F.col("item").alias(item), "edits")
