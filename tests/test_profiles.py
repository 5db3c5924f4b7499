"""Field profiles, keywords of text folders, link distances, quartile fences and hot groups."""

from __future__ import annotations

import math
from collections import deque

import pytest
from pyspark.sql import functions as F

from tessera.operators import documents, graph, ordering, stats
from tessera.plans import graph_jobs, text_jobs


def _profile(spark, *bodies):
    docs = spark.createDataFrame([("c", b) for b in bodies], "coll string, body string")
    return {(r["path"], r["type"]): (r["documents"], r["total"]) for r in documents.field_profile(docs).collect()}


def test_field_profile_names_types_and_nesting(spark):
    # Made-up bodies; the last two are malformed on purpose.
    got = _profile(
        spark, '{"a": 1, "a": "x", "o": {"b": null, "l": [{"in": 1}]}}', '{"o.b": null, "o": {"b": null}, "A": true}', "{}", '{"a": 1', "[1]"
    )
    assert got == {
        ("a", "string"): (1, 3), ("A", "boolean"): (1, 3), ("o", "object"): (2, 3), ("o.b", "null"): (2, 3), ("o.l", "array"): (1, 3),
    }


def test_field_profile_reads_deep_and_odd_documents(spark):
    depth = 3000
    deep = '{"n":' * depth + "1.5" + "}" * depth
    got = _profile(spark, deep, '{"": 0, "x:y": ' + "9" * 5000 + ', "\\ud800": 1}')
    assert got[(".".join(["n"] * depth), "number")] == (1, 2)
    assert got[("", "number")] == got[("x:y", "number")] == got[("?", "number")] == (1, 2)


def test_keywords_of_any_text_folder(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    for name, content in {"grün +b%.txt": "ja nein\nja", "c.txt": "ja", "notes": "...", "empty.txt": ""}.items():
        (folder / name).write_text(content, encoding="utf-8")
    rows = text_jobs.text_folder_keywords(spark, str(folder), str(tmp_path / "out")).collect()
    got = {(r["file"], r["word"]): (r["count"], r["files"], pytest.approx(r["weight"])) for r in rows}
    assert got == {
        ("grün +b%", "ja"): (2, 2, 2 * math.log(2)), ("grün +b%", "nein"): (1, 1, math.log(4)), ("c", "ja"): (1, 2, math.log(2)),
    }


def test_word_count_of_a_text_folder(spark, tmp_path):
    (tmp_path / "a.txt").write_text("eins zwei\neins", encoding="utf-8")
    rows = text_jobs.word_count_job(spark, "", str(tmp_path / "out"), text_path=str(tmp_path / "a.txt")).collect()
    assert {tuple(r) for r in rows} == {("eins", 2), ("zwei", 1)}


@pytest.mark.parametrize("start", ["n1", "n3", "no such node"])
def test_link_distances_match_a_plain_search(spark, sf_small, start):
    links = {}
    nodes = {r["node"] for r in graph.adjacency_sources(spark.read.parquet(f"{sf_small}/link_lines.parquet")).collect()}
    for r in graph_jobs.parse_adjacency(spark, sf_small).collect():
        links.setdefault(r["src"], set()).add(r["dst"])
        nodes |= {r["src"], r["dst"]}
    hops, waiting = ({start: 0}, deque([start])) if start in nodes else ({}, deque())
    while waiting:
        node = waiting.popleft()
        for target in links.get(node, ()):
            if target not in hops:
                hops[target] = hops[node] + 1
                waiting.append(target)
    got = {r["node"]: r["hops"] for r in graph_jobs.link_distances(spark, sf_small, start).collect()}
    assert got == {node: hops.get(node) for node in nodes}


def test_fences_of_a_small_group(spark):
    values = spark.createDataFrame([(1, v) for v in (1, 2, 3, 4, 100)] + [(2, 7)], "station long, value long")
    assert {tuple(r) for r in stats.quartile_fences(values, "station", "value").collect()} == {(1, -1.0, 7.0), (2, 7.0, 7.0)}


@pytest.mark.parametrize("include_current", [True, False])
def test_last_known_value_crosses_ranges(spark, include_current):
    rows = spark.range(0, 400).select((F.col("id") % 2).alias("g"), "id", F.when(F.col("id") % 150 < 2, F.col("id")).alias("v"))
    got = ordering.last_known(rows, "g", "id", "v", "known", include_current, buckets=7).collect()
    assert len(got) == 400
    for r in got:
        seen = [i for i in range(r["id"] + include_current) if i % 2 == r["g"] and i % 150 < 2]
        assert r["known"] == (seen[-1] if seen else None)
