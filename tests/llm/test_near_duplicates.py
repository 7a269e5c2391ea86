"""Groups of near-duplicates, against a comparison of all pairs."""

import re

import numpy as np

from seriesflow.llm.near_duplicates import near_duplicate_groups
from seriesflow.llm.set_sketch import estimated_similarity, register_seeds, sketch_sets


def shingles(text, n):
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_groups_match_all_pairs(docs, texts):
    for n in (4, 5):
        sets = [shingles(t, n) for t in texts]
        group = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        found = {r["doc_id"]: r for r in near_duplicate_groups(docs, words=n).collect()}
        assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
            i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_odd_and_missing_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == 8
    assert {r["component_id"] for r in rows if r["doc_id"] in (1, 2)} == {1}
    assert sum(r["kept"] for r in rows if r["doc_id"] is None) == 2
    assert near_duplicate_groups(no_docs).collect() == []


def test_estimates_and_merging():
    random = np.random.default_rng(1)
    pool = random.integers(0, 2**63, 3000).astype(np.uint64)
    left, right = pool[:2000], pool[400:2400]
    seeds = register_seeds()
    a, b = (sketch_sets(x, np.array([0]), seeds) for x in (left, right))
    assert (np.maximum(a, b) == sketch_sets(pool[:2400], np.array([0]), seeds)).all()
    assert abs(estimated_similarity(a, b, np.array([2000]), np.array([2000]))[0] - 2 / 3) < 0.2
