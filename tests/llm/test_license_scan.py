"""Licence names and notices against a plain check of every block of every text."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.license_notices import NOTICES, PHRASES
from tessera.llm.license_scan import find_licenses
from tessera.llm.queries import document_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_names(words: list[str]) -> list[tuple]:
    phrases = [(p.split(), label) for p, label in PHRASES.items()]
    return sorted((i, label) for p, label in phrases for i in range(len(words)) if words[i : i + len(p)] == p)


def plain_blocks(words: list[str], notices: list[tuple[str, str]], threshold: float) -> list[tuple]:
    found = []
    for label, text in notices:
        notice = words_of(text)
        runs: list[list] = []
        for start in range(len(words)):
            share = len(set(notice) & set(words[start : start + len(notice)])) / len(set(notice))
            if share * len(set(notice)) + 1e-6 >= math.ceil(threshold * len(set(notice)) - 1e-9):
                end = min(start + len(notice), len(words))
                if runs and start <= runs[-1][1]:
                    runs[-1][1:] = [end, max(runs[-1][2], share)]
                else:
                    runs.append([start, end, share])
        found += [(start, end, label, share) for start, end, share in runs]
    return sorted(found)


def altered_notices() -> list[str | None]:
    """Made-up texts that hold notices with words added, dropped or cut off, one after the other."""
    rng = random.Random(4)
    vocabulary = [w for _, text in NOTICES for w in text.split()] + ["été", "MIT", "x"]
    texts: list[str | None] = [None, "", " \n", "mit license MIT-License, cc-by; CC BY", "gnu general public", "license " * 3000]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            notice = rng.choice(NOTICES)[1].split()
            for _ in range(rng.randint(0, 3)):
                notice.insert(rng.randrange(len(notice)), rng.choice(vocabulary))
            for _ in range(rng.randint(0, 3)):
                notice.pop(rng.randrange(len(notice)))
            words += rng.choices(vocabulary, k=rng.randint(0, 30)) + notice[: rng.choice([len(notice), len(notice) // 2])]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("threshold", [0.9, 0.6])
def test_every_name_and_block_is_found(spark, threshold):
    texts = altered_notices()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    rows = find_licenses(docs, threshold=threshold).collect()
    assert len(rows) == len(texts) and any(r["license_blocks"] for r in rows)
    for row in rows:
        words = words_of(texts[row["doc_id"]])
        assert row["n_words"] == len(words)
        assert [(n["word"], n["label"]) for n in row["license_names"]] == plain_names(words)
        blocks = sorted((b["start"], b["end"], b["label"], b["contained"]) for b in row["license_blocks"])
        expected = plain_blocks(words, NOTICES, threshold)
        assert [b[:3] for b in blocks] == [b[:3] for b in expected]
        assert [b[3] for b in blocks] == pytest.approx([b[3] for b in expected])


def test_digest_columns(spark, table_dir):
    notice = dict(NOTICES)["isc"]
    rows = [(1, "Under the MIT License or the Apache License."), (2, f"Hello. {notice}"), (3, None), (3, "no licence"), (3, "no licence")]
    folder = table_dir(documents=(rows, "doc_id long, text string"))
    found = sorted(tuple(r) for r in document_licenses(spark, folder).collect())
    assert found[0] == (1, 8, 2, 2, 6, "apache,mit", "apache,mit", 1.0)
    assert found[1] == (2, 1 + len(words_of(notice)), 0, None, None, "", "isc", 1.0)
    assert [r[1:] for r in found[2:]] == [(0, 0, None, None, "", "", 0.0)] + [(2, 0, None, None, "", "", 0.0)] * 2


def test_no_notices_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "mit license", "old")], "doc_id int, text string, N_WORDS string")
    (row,) = find_licenses(docs, notices=[("none", "...")]).collect()
    assert row["n_words"] == 2 and len(row["license_names"]) == 1 and row["license_blocks"] == []
    assert find_licenses(docs.limit(0)).count() == 0
    assert find_licenses(docs.withColumn("text", F.lit(None).cast("string"))).first()["n_words"] == 0
