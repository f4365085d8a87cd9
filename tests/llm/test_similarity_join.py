"""Signature trees and the division of large candidate groups, against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from callscope.llm.similarity_join import LEAF, SignatureTree, near_duplicates, rare_shingle_groups


def test_tree_of_many_leaves_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    base = [rng.choice(10**6, size, replace=False).astype(np.uint64) for size in rng.integers(5, 300, 12)]
    sets = []
    for i in range(30 * LEAF):
        kept = base[i % 12][rng.random(len(base[i % 12])) > 0.12]
        sets.append(np.unique(np.append(kept, np.uint64(10**6 + i))))
    group = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    assert 12 < len(set(group.tolist())) < len(sets)
    labels = SignatureTree(sets, 80, np.arange(len(sets)), np.ones(len(sets), bool)).join()
    assert labels.tolist() == group.tolist()


@pytest.fixture(scope="module")
def template_pages(spark):
    """Made-up pages: 120 common words and 60 of their own; every tenth has a copy with one word changed."""
    rng = random.Random(8)
    common = " ".join(f"menu{i}" for i in range(120))
    rows = []
    for i in range(0, 800, 2):
        own = [f"own{rng.randrange(10**9)}" for _ in range(60)]
        rows.append((i, f"{common} {' '.join(own)}"))
        if i % 20 == 0:
            rows.append((i + 1, f"{common} {' '.join([*own[:30], 'changed', *own[31:]])}"))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_pages_with_a_common_template_come_apart(template_pages):
    groups = rare_shingle_groups(template_pages.selectExpr("doc_id as doc", "text as body"), 5, 80).collect()
    assert {(r.node, r.component) for r in groups} == {(i + k, i) for i in range(0, 800, 20) for k in (0, 1)}


def test_template_pages_keep_their_links(template_pages):
    got = {r.doc_id: r.component_id for r in near_duplicates(template_pages, most_together=50).collect()}
    assert got == {i: i - i % 2 for i in got}
