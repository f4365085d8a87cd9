"""Near fingerprints against all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from callscope.llm import simhash
from callscope.llm.graph import components


def smallest_reachable(bits: dict[int, int], most: int) -> dict[int, int]:
    top = {i: i for i in bits}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in bits:
        for b in bits:
            if a < b and (bits[a] ^ bits[b]).bit_count() <= most:
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {i: find(i) for i in bits}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b\tC  d e\nb c D é 漢字"
    words = "a b c d e b c d é 漢字".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash.fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("One  TWO", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(" \n", 3) == 0


def test_links_equal_all_pairs(spark):
    """Chains, dense groups, and pairs at each distance in every mix of halves and parities."""
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for distance in range(1, 6):
        for _ in range(12):
            start = rng.getrandbits(64)
            values |= {start, start ^ sum(1 << p for p in rng.sample(range(64), distance))}
    centre = rng.getrandbits(64)
    values |= {centre ^ sum(1 << p for p in rng.sample(range(64), rng.randrange(6))) for _ in range(150)}
    bits = dict(enumerate(rng.sample(sorted(values), len(values))))
    classes = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()], "first long, bits long")
    found = {r["node"]: r["component"] for r in components(simhash.links(classes)).collect()}
    assert {i: found.get(i, i) for i in bits} == smallest_reachable(bits, 3)


def test_documents(spark):
    rng = random.Random(6)
    base = [f"w{rng.randrange(500)}" for _ in range(4000)]
    near = [*base[:2000], "changed", *base[2001:]]
    texts = [" ".join(base), None, " ".join(near), "", "other words entirely here", " ".join(base).upper(), " \t"]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no key", "")], "doc_id long, text string, bits string")
    found = simhash.near_fingerprints(docs)
    assert found.count() == 9
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found.collect()}
    bits = {i: simhash.fingerprint(t or "", 3) for i, t, _ in rows}
    top = smallest_reachable(bits, 3)
    assert got == {i: (f"{bits[i]:016x}", top[i]) for i in bits} | {None: (f"{simhash.fingerprint('no key', 3):016x}", None)}
    assert top[11] == top[13] == top[16] == 11 and top[15] == 10
    assert simhash.near_fingerprints(docs.where(F.lit(False))).collect() == []
