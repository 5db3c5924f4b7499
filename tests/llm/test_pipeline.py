"""Every stage of the corpus pipeline on its own, with null texts, repeated ids, ties and empty tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Shard string"


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(prose(3)[20:40])), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    near = prose(1)
    near[60] = "changed"
    texts = {
        1: prose(1), 2: prose(1), 3: near, 4: prose(2), 5: prose(3), 6: ["again"] * 200, 7: ["short"], 8: prose(4, 30_000), 9: prose(5), 10: prose(6),
    }
    rows = [(i, " ".join(words), "en", "web" if i % 2 else None, 1, "old") for i, words in texts.items()]
    rows += [(11, None, None, None, None, None), (12, "", "en", "web", 0, None), (9, " ".join(prose(5)), "en", "web", 1, "old"), (None, " ".join(prose(7)), "en", "web", 1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def ids(frame) -> list:
    return sorted((r["doc_id"] for r in frame.collect()), key=lambda i: (i is None, i or 0))


@pytest.mark.parametrize(
    "stage,expected",
    [
        ("quality rules", [1, 2, 3, 4, 5, 8, 9, 9, 10, None]),
        ("near duplicates", [1, 4, 5, 6, 7, 8, 9, 9, 10, 11, 12, None]),
        ("benchmark decontamination", [1, 2, 3, 4, 6, 7, 8, 9, 9, 10, 11, 12, None]),
    ],
)
def test_filtering_stages(spark, docs, folder, stage, expected):
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == expected


def test_mixing_takes_whole_documents(spark, docs, folder):
    mixed = dict(corpus_pipeline.STAGES)["source mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns
    known = {(r["doc_id"], r["text"]) for r in docs.collect()}
    taken = Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert taken.keys() <= known and max(taken.values()) <= 6


def test_sharding_keeps_every_row(spark, docs, folder):
    rows = dict(corpus_pipeline.STAGES)["sharding"](spark, docs, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_stages_pass_an_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
