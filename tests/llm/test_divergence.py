"""Source divergences against sums over single terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from callscope.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, p int"


def plain(rows, least_docs, most_terms):
    count, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        count[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    out = []
    for lang, docs in in_docs.items():
        kept = [t for t, n in docs.items() if n >= least_docs]
        sources = [s for a, s in count if a == lang]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            marks = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:most_terms])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


def rows():
    rng = random.Random(8)
    out = []
    for i in range(240):
        lang, source = rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None, "c"])
        out.append((" ".join(f"{rng.choice('xyzÄé')}{chr(97 + int(rng.expovariate(0.2)) % 26)}{'’' if i % 9 else ','}" for _ in range(40)), lang, source))
    return [*out, (None, "en", "silent"), ("", "de", "one"), ("1 2 3", "de", "two"), ("once", "it", "only"), out[0], ("Ab aB_AB\0ab", "en", "a")]


def test_equals_sums_over_terms(spark):
    given = rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in given], SCHEMA).repartition(4)
    expected = plain(given, 3, 5)
    assert any(r[2] == "pair" and r[4] == 0 for r in expected)
    for together in ({}, {"terms_together": 7, "sources_together": 2}):
        found = divergence.divergences(docs, most_terms=5, **together)
        assert sorted(map(tuple, found.collect())) == expected


def test_no_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_joint_prices_in_tiles():
    """Many distinct levels, so that the tables are cut into strips."""
    shares = np.random.default_rng(2).integers(1, 10**6, (700, 9))
    p = shares[:, :, None]
    assert (divergence.joint_prices(shares) == ((p - shares[:, None]) ** 2 // shares[:, None]).sum(axis=0)).all()
