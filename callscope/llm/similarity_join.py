"""N-gram Jaccard join: link documents that share most of their word shingles, with signature trees.

Spark brings together the documents that may be similar: equal sets become
one, and banded minimum hashes group the others. Inside a group a signature
tree decides. Its leaves are documents in order of size, and each node holds
the OR of its documents' token bitmaps and the range of their set sizes. Two
nodes are compared from the root down, and a pair of nodes is dropped as soon
as the bitmaps and sizes show that no pair of documents below can share
enough, or that all of them are linked already. Pairs that remain at the
leaves are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.graph import components
from callscope.llm.words import Words, _range_hash, mix, slices
from callscope.session import materialise

# A pair at similarity 0.8 shares no band with a chance under 2 in 10**9; above it, under that.
BANDS, ROWS = 28, 3
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_HASH_BITS = 52
LEAF = 16


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles as sorted 52-bit hashes, and the bounds of each text's set.

    ``n`` consecutive words make a shingle; a text with fewer words is one
    shingle. ASCII letters count in lower case. At most 4096 texts at once.
    """
    words = Words(texts, lower=True)
    hashes, at = words.windows(n)
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = _range_hash(words.hash, words.bounds[short], words.bounds[short + 1])
    doc = np.concatenate([np.searchsorted(words.bounds, at, side="right") - 1, short]).astype(np.uint64)
    packed = np.unique((doc << np.uint64(_HASH_BITS)) | (np.concatenate([hashes, whole]) >> np.uint64(64 - _HASH_BITS)))
    # The end of text 4096 would not fit in 64 bits, so the last bound is the length.
    bounds = np.append(np.searchsorted(packed, np.arange(len(texts), dtype=np.uint64) << np.uint64(_HASH_BITS)), len(packed))
    return packed & np.uint64((1 << _HASH_BITS) - 1), bounds


def parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, column):
        for a in range(0, len(part), 4096):
            yield part.slice(a, 4096)


def fingerprints(docs: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """``doc``, ``n_shingles``, a 128-bit digest of the set (``d1``, ``d2``) and its band keys."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "body"):
                sets, bounds = shingle_sets(part["body"], n)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                first = bounds[:-1][full]
                bands = np.zeros((len(full), BANDS), np.uint64)
                d = np.zeros((2, len(part)), np.uint64)
                if len(full):
                    for i, factor in enumerate(_FACTORS):
                        bands[:, i // ROWS] = mix(bands[:, i // ROWS] + np.minimum.reduceat(sets * factor, first) + np.uint64(i))
                    d[0, full] = np.add.reduceat(mix(sets), first)
                    d[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), first)
                ends = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["doc"], pa.array(size.astype(np.int64)), pa.array(d[0].view(np.int64)), pa.array(d[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                ], names=["doc", "n_shingles", "d1", "d2", "bands"])

    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("body"))
    return rows.mapInArrow(digest, "doc long, n_shingles long, d1 long, d2 long, bands array<long>")


def rare_shingle_groups(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of documents that share one of their rare shingles; all others are left out.

    All shingles stand in one order, rare ones first. Two sets that share
    ``percent`` percent of their union also share a shingle among the first
    ``100 - percent`` percent (and one) of each, so no link is lost, while
    pages that only have a template in common come apart. Counts are kept
    for 2**20 classes of shingles, whatever the size of the corpus; shingles
    of one class count as equally rare, which costs time but no links.
    """
    slots = 1 << 20

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for part in parts(batch, "body"):
                np.add.at(total, (mix(shingle_sets(part["body"], n)[0]) % np.uint64(slots)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counts = texts.select("body").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(slots, np.uint8)
    frequency[counts["slot"].to_numpy()] = np.log2(counts["n"].to_numpy()).astype(np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "body"):
                sets, bounds = shingle_sets(part["body"], n)
                size = np.diff(bounds)
                doc = np.repeat(np.arange(len(size)), size)
                spread = mix(sets)
                order = np.lexsort((spread, shared.value[(spread % np.uint64(slots)).astype(np.int64)], doc))
                first = np.arange(len(sets)) - bounds[:-1][doc] <= (size - -(-percent * size // 100))[doc]
                yield pa.RecordBatch.from_arrays([part["doc"].take(pa.array(doc[first])), pa.array(sets[order][first].view(np.int64))], ["doc", "shingle"])

    held = materialise(texts.select("doc", "body").mapInArrow(rare, "doc long, shingle long"), "rare_shingles")
    heads = held.groupBy("shingle").agg(F.min("doc").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    return components(held.join(heads, "shingle").select(F.col("doc").alias("a"), F.col("head").alias("b")))


class SignatureTree:
    """Documents of one group under a binary tree of OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], percent: int, labels: np.ndarray, asks: np.ndarray):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.order, self.percent = order, percent
        self.sets = [sets[i] for i in order]
        self.labels, self.asks = labels[order], asks[order]
        self.size = np.array([len(s) for s in self.sets], np.int64)
        bits = 1024
        while bits < 4 * self.size[-1] and bits * len(sets) < 1 << 25:
            bits *= 2
        flat = np.zeros((len(sets), bits), bool)
        flat[np.repeat(np.arange(len(sets)), self.size), (np.concatenate(self.sets) & np.uint64(bits - 1)).astype(np.int64)] = True
        self.bits = np.packbits(flat, axis=1).view(np.uint64)
        # Tokens that fall on a bit already taken; a shared bit may stand for so many more shared tokens.
        self.extra = self.size - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int]] = {}

    def node(self, low: int, high: int) -> tuple[np.ndarray, int]:
        """OR of the bitmaps and largest ``extra`` of the documents from ``low`` to ``high``."""
        if (low, high) not in self.nodes:
            if high - low <= LEAF:
                made = np.bitwise_or.reduce(self.bits[low:high]), int(self.extra[low:high].max())
            else:
                middle = (low + high) // 2
                (a, x), (b, y) = self.node(low, middle), self.node(middle, high)
                made = a | b, max(x, y)
            self.nodes[low, high] = made
        return self.nodes[low, high]

    def can_link(self, shared: np.ndarray | int, size: np.ndarray | int) -> np.ndarray | bool:
        """Whether ``shared`` tokens suffice for two sets of ``size`` tokens together."""
        return shared * (100 + self.percent) >= self.percent * size

    def join(self) -> np.ndarray:
        """Labels, in the given order, after linking every pair that is similar enough."""
        stack = [((0, len(self.sets)), (0, len(self.sets)))]
        while stack:
            a, b = stack.pop()
            labels = self.labels
            if (labels[a[0] : a[1]] == labels[b[0]]).all() and (labels[b[0] : b[1]] == labels[b[0]]).all():
                continue
            if a != b:
                if not (self.asks[a[0] : a[1]].any() or self.asks[b[0] : b[1]].any()):
                    continue
                if self.size[a[1] - 1] * 100 < self.percent * self.size[b[0]]:
                    continue
                (bits_a, extra_a), (bits_b, extra_b) = self.node(*a), self.node(*b)
                most = int(np.bitwise_count(bits_a & bits_b).sum(dtype=np.int64)) + min(extra_a, extra_b)
                if not self.can_link(most, self.size[a[0]] + self.size[b[0]]):
                    continue
            if a[1] - a[0] <= LEAF and b[1] - b[0] <= LEAF:
                self.compare(a, b)
                continue
            halves = [[(r[0], (r[0] + r[1]) // 2), ((r[0] + r[1]) // 2, r[1])] if r[1] - r[0] > LEAF else [r] for r in (a, b)]
            # Popped last to first: nodes meet themselves before they meet each other.
            stack += [(x, y) for x in halves[0] for y in halves[1] if x < y] + [(x, y) for x in halves[0] for y in halves[1] if x == y]
        out = np.empty_like(self.labels)
        out[self.order] = self.labels
        return out

    def compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Verify the pairs of two leaves that bitmaps and sizes leave open."""
        one, two = slice(*a), slice(*b)
        shared = np.bitwise_count(self.bits[one][:, None] & self.bits[two][None]).sum(axis=2, dtype=np.int64)
        shared += np.minimum(self.extra[one][:, None], self.extra[two][None])
        size = self.size[one][:, None] + self.size[two][None]
        open_ = self.can_link(np.minimum(shared, np.minimum(self.size[one][:, None], self.size[two][None])), size)
        open_ &= self.asks[one][:, None] | self.asks[two][None]
        open_ &= self.labels[one][:, None] != self.labels[two][None]
        for i, j in zip(*(x.tolist() for x in np.nonzero(open_))):
            i, j = i + a[0], j + b[0]
            if i < j and self.labels[i] != self.labels[j]:
                both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if self.can_link(both, self.size[i] + self.size[j]):
                    low, high = sorted((self.labels[i], self.labels[j]))
                    self.labels[self.labels == high] = low


def block_ends(table: pa.Table) -> list[int]:
    """Where each run of rows with one ``block`` ends."""
    block = table["block"].to_numpy()
    return [*(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]


def link_groups(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the similar documents of each ``block``.

    ``rows``: ``block``, ``doc``, ``label`` (documents of one label are linked
    already), ``asks`` (a pair needs one document that asks) and ``body``.
    """

    def compare(table: pa.Table) -> pa.RecordBatch:
        sets: list[np.ndarray] = []
        for batch in table.to_batches():
            for part in parts(batch, "body"):
                hashes, bounds = shingle_sets(part["body"], n)
                sets += [hashes[x:y] for x, y in zip(bounds, bounds[1:])]
        label, asks = table["label"].to_numpy(), table["asks"].to_numpy()
        new = label.copy()
        cuts = block_ends(table)
        for a, b in zip([0, *cuts], cuts):
            if b - a > 1:
                new[a:b] = SignatureTree(sets[a:b], percent, label[a:b], asks[a:b]).join()
        changed = new != label
        return pa.RecordBatch.from_arrays([pa.array(label[changed]), pa.array(new[changed])], ["a", "b"])

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Compare whole blocks, with the sets of about a megabyte of text (one block at least) in memory at once."""
        cuts = np.array(block_ends(table))
        sizes = pc.fill_null(pc.binary_length(table["body"]), 0).to_numpy()
        share = np.cumsum(sizes, dtype=np.int64)[cuts - 1] // 1_000_000
        ends = cuts[np.append(share[1:] != share[:-1], True)].tolist()
        for a, b in zip([0, *ends], ends):
            yield compare(table.slice(a, b - a))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            waiting = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            blocks = waiting["block"].to_numpy()
            whole = int(np.count_nonzero(blocks != blocks[-1])) if len(blocks) else 0
            if whole:
                yield from run(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield from run(waiting)

    together = rows.select("block", "doc", "label", "asks", "body").repartition("block").sortWithinPartitions("block")
    return together.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, most_together: int = 4096,
    most_shingles: int = 4_000_000,
) -> DataFrame:
    """``n_shingles`` and ``component_id`` for every row of ``docs``; key (a whole number) and these two come back.

    Two documents are linked when their sets of ``n``-word shingles share at
    least ``percent`` percent of their union; ``component_id`` is the smallest
    key reachable over links. A null or blank text has no shingles and stays
    alone, as do texts without similar ones. Rows with a null key get a null
    component and link nothing. Repeated rows get equal results.

    Candidates that hang together form a group. A group of more than
    ``most_together`` documents or ``most_shingles`` shingles is first divided
    by rare shingles. What is still larger is compared in blocks of about that
    size: first within blocks, then between the blocks' components, and last
    each document outside the group's main component against all.
    """
    stored = materialise(fingerprints(docs, key, text, n), "fingerprints")
    classes = materialise(stored.where("n_shingles > 0 and doc is not null").groupBy("n_shingles", "d1", "d2").agg(
        F.min("doc").alias("first"), F.first("bands").alias("bands")
    ), "equal_sets")
    banded = classes.select("first", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = components(banded.join(heads, "band").select(F.col("first").alias("a"), F.col("head").alias("b")))

    def sized(groups: DataFrame) -> DataFrame:
        """Members of each group and its number of blocks, limited by documents and by the size of their sets."""
        known = groups.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node")
        blocks = known.groupBy("component").agg(
            F.ceil(F.greatest(F.count("*") / most_together, F.sum("n_shingles") / most_shingles)).cast("int").alias("n_blocks"))
        rows = groups.join(blocks, "component").select(F.col("node").alias("doc"), F.col("component").alias("group"), "n_blocks")
        return materialise(rows, "groups")

    # Texts are shuffled once; all later steps read only those of candidates. One kind of join at every size:
    # candidates grow with the documents, so they are never broadcast.
    held = materialise(docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("body")).join(
        candidates.select(F.col("node").alias("doc")).hint("merge"), "doc"), "candidate_texts")
    members = sized(candidates)
    wide = members.where("n_blocks > 1")
    if not wide.isEmpty():
        finer = sized(rare_shingle_groups(held.join(wide.select("doc").hint("merge"), "doc"), n, percent))
        members = members.where("n_blocks = 1").unionByName(finer)

    def linked(rows: DataFrame) -> DataFrame:
        return link_groups(held.join(rows.hint("merge"), "doc"), n, percent)

    part = F.pmod(F.xxhash64("doc"), F.col("n_blocks"))
    links = materialise(linked(members.select(
        "doc", F.xxhash64("group", part).alias("block"), F.col("doc").alias("label"), F.lit(True).alias("asks")
    )), "links")
    large = members.where("n_blocks > 1")
    if not large.isEmpty():
        def labelled() -> DataFrame:
            known = components(links).withColumnRenamed("node", "doc")
            return materialise(large.join(known, "doc", "left").withColumn("label", F.coalesce("component", "doc")), "labels")

        now = labelled()
        anchors = now.where("doc = label")
        sizes = anchors.groupBy("group").agg(F.ceil(F.count("*") / most_together).alias("k"))
        links = links.unionByName(materialise(linked(anchors.join(sizes, "group").select(
            "doc", F.xxhash64("group", F.pmod(F.xxhash64("doc", F.lit(1)), "k")).alias("block"), "label", F.lit(True).alias("asks")
        )), "links"))
        now = labelled()
        main = now.groupBy("group", "label").agg(F.count("*").alias("n")).groupBy("group").agg(
            F.max_by("label", "n").alias("main"), (F.sum("n") - F.max("n")).alias("outside")
        ).where("outside > 0").withColumn("k", F.ceil(F.col("outside") / most_together).cast("int"))
        placed = now.join(main, "group").withColumn("asks", F.col("label") != F.col("main"))
        column = F.pmod(F.xxhash64("doc", F.lit(2)), "k")
        asking = placed.where("asks").select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("j"), column.alias("i"))
        asked = placed.select("*", part.alias("j"), F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("i"))
        pairs = asking.unionByName(asked).groupBy("doc", "label", "group", "i", "j").agg(F.max("asks").alias("asks"))
        blocks = pairs.select("doc", F.xxhash64("group", "i", "j").alias("block"), "label", "asks")
        links = links.unionByName(materialise(linked(blocks), "links"))
    found = components(links).withColumnRenamed("node", "first")
    of_set = classes.join(found, "first", "left").select("n_shingles", "d1", "d2", F.coalesce("component", "first").alias("component_id"))
    same = [stored[c] == of_set[c] for c in ("n_shingles", "d1", "d2")]
    return stored.join(of_set, same, "left").select(
        stored["doc"].alias(key), stored["n_shingles"],
        F.when(stored["doc"].isNotNull(), F.coalesce(of_set["component_id"], stored["doc"])).alias("component_id"),
    )
