"""Remove passages that appeared earlier in the corpus, found with Aho-Corasick automata.

1. Every window of words is known by its smallest 8-word gram, the first if
   there are several, so equal windows have equal grams wherever they stand. Only grams that occur more
   than once can carry a recurring passage.
2. The stretches around recurring grams are dealt to shards by gram. In each
   shard the windows that occur at least twice are confirmed and compiled into
   an automaton over words, and all stretches of the shard stream through it.
   That locates every occurrence of every recurring window.
3. A very common gram is split over several automata. The first occurrence of
   every window in each of them is then dealt by the digest of the window, so
   that equal windows meet wherever they were searched.
4. All occurrences but the first give their words to be removed.

An exact copy of an earlier document needs no search: all its windows recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import Words, _range_hash, mix, slices
from callscope.session import materialise

GRAM = 8


def _runs(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run in which every array of ``values`` is constant; none may be empty."""
    change = np.zeros(max(len(values[0]) - 1, 0), bool)
    for v in values:
        change |= v[1:] != v[:-1]
    cut = np.flatnonzero(change)
    return np.concatenate([[0], cut + 1]), np.append(cut, len(values[0]) - 1)


def window_grams(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """``gram``, ``doc``, ``low``, ``high``: the windows that start from word low to high share one smallest gram."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = Words(part[text])
                n = len(words.start)
                count = np.diff(words.bounds)
                left = np.repeat(words.bounds[1:], count) - np.arange(n)
                starts = np.flatnonzero(left >= window)
                if not len(starts):
                    continue
                grams = np.zeros(n, np.uint64)
                hashes, at = words.windows(GRAM)
                grams[at] = hashes
                # Place of the first smallest gram of every window, by doubling.
                span, width = window - GRAM + 1, 1
                least = np.arange(n, dtype=np.int32)
                while 2 * width <= span:
                    a, b = least[:-width], least[width:]
                    least = np.where(grams[a] <= grams[b], a, b)
                    width *= 2
                a, b = least[starts], least[starts + span - width]
                place = np.where(grams[a] <= grams[b], a, b)
                first, last = _runs([place])
                value = grams[place]
                doc = np.repeat(np.arange(len(part)), count)[starts]
                low = starts - words.bounds[doc]
                yield pa.RecordBatch.from_arrays([
                    pa.array(value[first].view(np.int64)), part[key].cast(pa.int64()).take(pa.array(doc[first])),
                    pa.array(low[first].astype(np.int32)), pa.array(low[last].astype(np.int32)),
                ], names=["gram", "doc", "low", "high"])

    return docs.select(key, text).mapInArrow(mark, "gram long, doc long, low int, high int")


def cut_stretches(marked: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """The words under each recurring gram's windows, as text: ``gram``, ``salt``, ``doc``, ``low``, ``body``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words, places = Words(part[text]), part["places"]
                flat = places.flatten()
                doc = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
                low = flat.field("low").to_numpy()
                first = words.bounds[doc] + low
                last = words.bounds[doc] + flat.field("high").to_numpy() + window - 1
                inside = last < words.bounds[doc + 1]  # rows that share an id may hold different texts
                raw = words.bytes.tobytes()
                pieces = [raw[a:b] for a, b in zip(words.start[first[inside]].tolist(), words.end[last[inside]].tolist())]
                yield pa.RecordBatch.from_arrays([
                    flat.field("gram").filter(pa.array(inside)), flat.field("salt").filter(pa.array(inside)),
                    part[key].cast(pa.int64()).take(pa.array(doc[inside])), pa.array(low[inside]), pa.array(pieces, pa.binary()).cast(pa.string()),
                ], names=["gram", "salt", "doc", "low", "body"])

    return marked.select(key, text, "places").mapInArrow(cut, "gram long, salt int, doc long, low int, body string")


def later_occurrences(doc: np.ndarray, low: np.ndarray, words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch and start of every window that occurred before, and the word at which each different window first begins.

    Stretches must come in the order in which occurrences count as earlier.
    """
    none = np.zeros(0, np.int64)
    hashes, at = words.windows(window)
    _, first, count = np.unique(hashes, return_index=True, return_counts=True)
    recurring = at[first[count > 1]]
    if not len(recurring):
        return none, none, at[first]
    # One character stands for one word; a separator keeps matches inside their stretch.
    _, letter = np.unique(words.hash, return_inverse=True)
    letter = letter + 0x100
    letter[letter >= 0xD800] += 0x800
    stretch = np.repeat(np.arange(len(doc)), np.diff(words.bounds))
    line = np.full(len(letter) + len(doc), 0x20, "<u4")
    line[np.arange(len(letter)) + stretch] = letter
    text = line.tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    places = recurring + stretch[recurring]
    for k, a in enumerate(places.tolist()):
        automaton.add_word(text[a : a + window], k)
    automaton.make_automaton()
    found = np.fromiter((x for match in automaton.iter(text) for x in match), np.int64).reshape(-1, 2)
    begin, which = found[:, 0] - window + 1, found[:, 1]
    of = np.searchsorted(words.bounds + np.arange(len(words.bounds)), begin, side="right") - 1
    start = low[of] + begin - words.bounds[of] - of
    source = np.searchsorted(words.bounds + np.arange(len(words.bounds)), places, side="right") - 1
    origin = low[source] + places - words.bounds[source] - source
    later = (doc[of] != doc[source[which]]) | (start != origin[which])
    return of[later], start[later], at[first]


def locate(stretches: DataFrame, window: int, per_automaton: int) -> DataFrame:
    """Word ranges to remove (``doc``, ``low``, ``high``), and first occurrences of the windows of split grams.

    ``stretches``: ``gram``, ``salt``, ``doc``, ``low`` and ``body``. Those of
    one gram and salt go to one automaton, which serves many such groups.
    First occurrences have no ``high`` but the window's digest, ``m0`` and ``m1``.
    """

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        # Parts of a split gram may share this automaton, so documents, not groups, give the order.
        table = table.sort_by([("doc", "ascending"), ("low", "ascending")]).combine_chunks()
        doc, low = table["doc"].to_numpy(), table["low"].to_numpy().astype(np.int64)
        words = Words(table["body"].combine_chunks())
        of, start, begin = later_occurrences(doc, low, words, window)
        names = ["doc", "low", "high", "m0", "m1"]
        if len(of):
            order = np.lexsort((start, of))
            of, start = of[order], start[order]
            first, last = _runs([of, start - np.arange(len(start))])
            none = pa.nulls(len(first), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[of[first]]), pa.array(start[first].astype(np.int32)), pa.array((start[last] + window).astype(np.int32)), none, none,
            ], names=names)
        stretch = np.searchsorted(words.bounds, begin, side="right") - 1
        split = table["split"].to_numpy()[stretch]
        begin, stretch = begin[split], stretch[split]
        if len(begin):
            digest = [_range_hash(h, begin, begin + window).view(np.int64) for h in (words.hash, mix(words.hash + np.uint64(1)))]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[stretch]), pa.array((low[stretch] + begin - words.bounds[stretch]).astype(np.int32)),
                pa.nulls(len(begin), pa.int32()), *map(pa.array, digest),
            ], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            group = batch["group"].to_numpy()
            # Cut only where a new group begins.
            begins = np.flatnonzero(np.concatenate([[not waiting or waiting[-1]["group"][-1].as_py() != group[0]], group[1:] != group[:-1]]))
            at = 0
            for cut in begins.tolist() if len(batch) else ():
                if rows + cut - at >= per_automaton:
                    yield from search(pa.Table.from_batches([*waiting, batch.slice(at, cut - at)]))
                    waiting, rows, at = [], 0, cut
            if len(batch) > at:
                waiting.append(batch.slice(at))
                rows += len(batch) - at
        if waiting:
            yield from search(pa.Table.from_batches(waiting))

    group = F.xxhash64("gram", "salt")
    dealt = stretches.select(group.alias("group"), "gram", "doc", "low", (F.col("salt") >= 0).alias("split"), "body")
    ordered = dealt.repartition("group").sortWithinPartitions("group")
    return ordered.mapInArrow(run, "doc long, low int, high int, m0 long, m1 long")


def later_windows(firsts: DataFrame, window: int) -> DataFrame:
    """Word ranges (``doc``, ``low``, ``high``) of the windows in ``firsts`` that a document with a smaller key holds too.

    One automaton sees all windows of a document that share a gram, so a
    window comes once from each document, and the documents alone decide.
    """
    shared = firsts.groupBy("m0", "m1").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = firsts.join(shared, ["m0", "m1"]).where("doc > first")
    return later.select("doc", "low", (F.col("low") + window).alias("high"))


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20, most_together: int = 20_000, per_automaton: int = 20_000
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` words over it also starts earlier:
    in a document with a smaller key (a whole number), or earlier in the same
    one. Windows are judged on the texts as given. Words are runs of
    characters other than white space and compare exactly. A document without
    repeats keeps its text unchanged, spacing included; a null text stays
    null and has no words. Rows with a null key are not searched and stay
    whole. Repeated rows (equal key and text) count as one document and get
    equal results. Columns named like the two counts are replaced.

    Occurrences of one gram beyond ``most_together`` are split over several
    automata; the windows that are first in each of them are then compared
    by digest. An automaton takes whole groups until it has ``per_automaton``
    stretches.
    """
    # Both joins with the texts use these columns as they are, so that Spark shuffles the texts once for the two.
    keyed = docs.where(F.col(key).isNotNull()).select(key, text)
    marks = [F.xxhash64(text), F.hash(text), F.length(text)]
    digests = keyed.where(F.col(text).isNotNull()).select(F.col(key).alias("doc"), *[m.alias(f"m{i}") for i, m in enumerate(marks)])
    firsts = digests.groupBy("m0", "m1", "m2").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = digests.join(firsts, ["m0", "m1", "m2"]).where("doc > first").select("doc").distinct()

    # Counts come from a table of their own: Spark splits a very common gram only where both sides of the join are shuffled as read.
    grams = materialise(window_grams(keyed.join(copies, F.col(key) == F.col("doc"), "left_anti"), key, text, window), "grams")
    counts = materialise(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "recurring_grams")
    recurring = grams.join(counts.hint("merge"), "gram")
    salt = F.when(F.col("n") > most_together, F.pmod(F.xxhash64("doc"), F.ceil(F.col("n") / most_together))).otherwise(-1)
    places = recurring.groupBy("doc").agg(F.collect_list(F.struct("gram", salt.cast("int").alias("salt"), "low", "high")).alias("places"))
    found = locate(cut_stretches(keyed.join(places, F.col(key) == F.col("doc")), key, text, window), window, per_automaton)
    found = materialise(found, "repeated_passages")
    ranges = found.where("high is not null").select("doc", "low", "high")
    ranges = ranges.unionByName(later_windows(found.where("high is null"), window))
    cuts = ranges.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("cuts"))
    cuts = cuts.unionByName(copies.select("doc", F.array(F.struct(F.lit(0).alias("low"), F.lit(-1).alias("high"))).alias("cuts")))
    return cut_words(docs.join(cuts, F.col(key) == F.col("doc"), "left").drop("doc").withColumnRenamed("cuts", "__cuts"), text, window)


def cut_words(docs: DataFrame, text: str, window: int) -> DataFrame:
    """Take the word ranges ``__cuts`` out of each text; a range up to -1 means a whole text of at least ``window`` words."""
    rest = [c for c in docs.columns if c != "__cuts" and c.lower() not in ("n_words", "n_removed")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[F.col(f"`{c}`") for c in rest]).schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = Words(part[text])
                n_words = np.diff(words.bounds)
                removed = np.zeros(len(part), np.int64)
                changed: dict[int, str] = {}
                for i in np.flatnonzero(part["__cuts"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                    gone = np.zeros(n_words[i] + 1, bool)
                    for c in part["__cuts"][i].as_py():
                        if c["high"] >= 0:
                            gone[c["low"] : c["high"]] = True
                        else:
                            gone[:] = n_words[i] >= window
                    gone = gone[:-1]
                    removed[i] = gone.sum()
                    if removed[i]:
                        begin = words.start[words.bounds[i] : words.bounds[i + 1]]
                        edges = np.append(begin, words.edges[i + 1])
                        flips = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                        changed[i] = b"".join(
                            words.bytes[edges[a] : edges[b]].tobytes() for a, b in zip(flips[::2], flips[1::2])
                        ).decode("utf-8")
                body = part[text]
                if changed:
                    kept = body.to_pylist()
                    for i, new in changed.items():
                        kept[i] = new
                    body = pa.array(kept, body.type)
                yield pa.RecordBatch.from_arrays(
                    [*[body if c == text else part[c] for c in rest], pa.array(n_words.astype(np.int64)), pa.array(removed)],
                    names=[*rest, "n_words", "n_removed"],
                )

    return docs.select(*[F.col(f"`{c}`") for c in [*rest, "__cuts"]]).mapInArrow(cut, f"{fields}, n_words long, n_removed long")
