"""Benchmark items of every length against edit distances computed cell by cell."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from callscope.llm import decontamination


def fewest_edits(item: bytes, text: bytes) -> int:
    """Edits between ``item`` and the stretch of ``text`` closest to it."""
    letters, lane = np.frombuffer(text, np.uint8), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, c in enumerate(item):
        step = np.concatenate([[i + 1], np.minimum(row[1:] + 1, row[:-1] + (letters != c))])
        row = np.minimum.accumulate(step - lane) + lane
    return int(row.min())


def changed(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_items_of_every_length_equal_edit_distances(spark):
    rng = random.Random(11)

    def prose(n: int) -> str:
        return "".join(rng.choice("abcdefghijkl mno") for _ in range(n)).strip().replace("  ", " ")

    stem = "which of the following statements about the subject is right: "
    items = [prose(n).ljust(n, "x") for n in [*range(16, 60), 90, 150]] + [stem + prose(40) for _ in range(30)]
    docs = []
    for item in items[:46:2] + items[50:60]:
        docs += [f"{prose(60)} {changed(rng, item, int(len(item) * 0.1) + more)} {prose(60)}" for more in (-1, 0, 1, 3) if more >= 0 or len(item) > 19]
    docs += [stem * 3, prose(500)]
    found = decontamination.find_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    got = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            edits = fewest_edits(" ".join(item.split()).encode(), " ".join(doc.split()).encode())
            if edits <= int(len(" ".join(item.split())) * 0.1):
                want[d, i] = edits
    assert got == want and len(want) > 60


def test_short_items_stand_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Eyes open"), (2, "no,\tYES \n it is"), (3, "forty twp"), (4, "yes"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "yes"), (8, "Forty two!"), (9, " "), (10, None)], "item_id long, text string")
    found = decontamination.find_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 7), (4, 7)]


def test_a_common_stem_is_counted_in_parts(monkeypatch):
    """All items open alike, and a text repeats the opening: counts add up over any parts."""
    rng = random.Random(2)
    stem = "choose the one best answer to this question about the passage above: "
    items = [stem + "".join(rng.choice("abcdefgh ") for _ in range(80)) for _ in range(300)]
    (_, index), = decontamination.item_indexes(pa.array(range(300)), pa.array(items), 0.1)
    body, bounds = decontamination.plain_text(pa.array([stem * 30, items[5]]))
    whole = [x.tolist() for x in index.bands(body, bounds)]
    monkeypatch.setattr(decontamination, "HITS", 1000)
    assert [x.tolist() for x in index.bands(body, bounds)] == whole
    assert (1, 5) in set(zip(*whole[:2]))
