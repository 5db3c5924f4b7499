"""Near duplicates among texts put together from a few common paragraphs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import jaccard_join


def test_sketches_differ_in_no_more_bits_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (1, 30, 900, 4000):
        pool = rng.integers(0, 2**63, size + 50, np.uint64)
        a, b = pool[:size], pool[rng.integers(0, 50) :]
        differing = np.bitwise_count((jaccard_join.sketch(a) ^ jaccard_join.sketch(b)).view(np.uint64)).sum()
        assert differing <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("documents", [400, 800])
def test_common_paragraphs_give_few_candidates(spark, monkeypatch, documents):
    rng = random.Random(11)
    paragraphs = [" ".join(f"w{rng.randrange(5000)}" for _ in range(50)) for _ in range(20)]
    chosen = [tuple(sorted(rng.sample(range(20), 5))) for _ in range(documents)]
    texts = [" ".join(paragraphs[p] for p in own) for own in chosen]
    # Every tenth text changes one word, so it stays similar to its equals but is not the same.
    texts = [t.replace(" ", " new ", 1) if i % 10 == 0 else t for i, t in enumerate(texts)]
    pairs = []
    verified = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda found, *rest: pairs.append(found.distinct().count()) or verified(found, *rest))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_similar(docs).collect()}

    equal = defaultdict(list)
    for i, own in enumerate(chosen):
        equal[own].append(i)
    assert found == {i: equal[own][0] for i, own in enumerate(chosen)}
    assert pairs[1] <= documents // 10


def test_links_are_those_of_all_pairs(spark):
    rng = random.Random(7)
    paragraphs = [[f"w{rng.randrange(900)}" for _ in range(30)] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = [w for p in sorted(rng.sample(range(12), rng.randint(1, 4))) for w in paragraphs[p]]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [texts[0], texts[5], None, "", "two words", "two words"]

    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} if t else set() for t in texts]
    least = list(range(len(texts)))
    for a, b in ((a, b) for b in range(len(texts)) for a in range(b)):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]

    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, *rows[:20], (None, texts[0])], "doc_id long, text string").repartition(5)
    found = jaccard_join.link_similar(docs).collect()
    assert len(found) == len(rows) + 21
    assert {(r["doc_id"], r["component_id"]) for r in found} == {*enumerate(least), (None, None)}


def test_shingles_of_two_texts_are_compared_once(spark, monkeypatch):
    words = [[f"d{i}w{k}" for k in range(60)] for i in range(40)]
    # Neighbours have 48 of 64 shingles in common, too few to be similar.
    texts = [" ".join(own[:8] + words[i - i % 2][8:]) for i, own in enumerate(words)]
    again = []
    pairs = jaccard_join._unconnected_pairs
    monkeypatch.setattr(jaccard_join, "_unconnected_pairs", lambda placed, *rest: again.append(placed.count()) or pairs(placed, *rest))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r["doc_id"] == r["component_id"] for r in jaccard_join.link_similar(docs).collect())
    assert again == [0]
