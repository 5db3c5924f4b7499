"""Phrase search from the stored index, strongly connected components and products of matrix columns."""

from __future__ import annotations

import random

import pytest

from tessera.operators import linalg, phrases
from tessera.operators.strong_components import _numbered, strong_components
from tessera.plans import phrase_jobs

LINES = [
    (1, 1, "a a,"), (2, 1, "..."), (3, 1, "a b"), (4, 1, "Überall a"), (5, 2, "b a b a b"), (6, 3, "b"), (7, 3, ""), (8, 3, "A b")]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("index") / "words")
    phrases.write_word_index(spark.createDataFrame(LINES, "line_id long, work_id long, line string"), folder)
    return folder


@pytest.mark.parametrize(
    "phrase,expected",
    [
        ("a a", [(1, 1, 1, 1), (1, 1, 2, 3)]),
        ("a, b!", [(1, 3, 1, 3), (2, 5, 2, 5), (2, 5, 4, 5)]),
        ("b a b", [(2, 5, 1, 5), (2, 5, 3, 5)]),
        ("b Überall", [(1, 3, 2, 4)]),
        ("b A b", [(3, 6, 1, 8)]),
        ("a b b", []),
        ("never", []),
        (" .,", []),
    ],
)
def test_phrases_across_lines_but_not_works(spark, index, phrase, expected):
    assert sorted(map(tuple, phrases.find_phrase(spark, index, phrase).collect())) == expected


def test_a_phrase_reads_only_the_folders_of_its_words(spark, index):
    plan = phrases.find_phrase(spark, index, "a b")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert "PushedFilters: [In(word" in plan


def test_word_pairs_example(spark, table_dir):
    folder = table_dir(script_lines=([("a b, a c",), ("x",), ("",)], "line string"))
    found = {tuple(r)[:3]: r["lift"] for r in phrase_jobs.word_pairs_job(spark, folder).collect()}
    assert found == {("a", "b", 1): 1.5, ("b", "a", 1): 3.0, ("a", "c", 1): 1.5}


@pytest.mark.parametrize("seed", range(3))
def test_strong_components_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i}" for i in range(60)]
    links = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30 + 40 * seed)] + [(f"c{i}", f"c{i + 1}") for i in range(12)]
    links += [("c12", "c5"), ("c3", "c3"), ("c3", "c4")]
    nodes += [f"c{i}" for i in range(13)]

    def reached(start: str) -> set[str]:
        seen, open_ = {start}, [start]
        while open_:
            at = open_.pop()
            new = {b for a, b in links if a == at} - seen
            seen |= new
            open_ += new
        return seen

    reach = {n: reached(n) for n in nodes}
    groups = {n: [m for m in reach[n] if n in reach[m]] for n in nodes}
    frames = spark.createDataFrame(links, "src string, dst string"), spark.createDataFrame([(n,) for n in nodes], "node string")
    found = {r["node"]: (r["component"], r["size"]) for r in strong_components(*frames).collect()}
    assert found == {n: (min(group), len(group)) for n, group in groups.items()}


def test_components_without_links(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    rows = strong_components(spark.createDataFrame([("a", "a")], "src string, dst string"), nodes).collect()
    assert sorted(map(tuple, rows)) == [("a", "a", 1), ("b", "b", 1)]


@pytest.mark.parametrize("cells_per_block", [1, 3, 2000])
def test_gram_matrix_with_long_rows(spark, cells_per_block):
    rng = random.Random(1)
    cells = [(i, j, rng.randint(-3, 3)) for i in range(4) for j in range(12 if i == 0 else 3)] + [(0, 1, 5)]
    matrix: dict[int, dict[int, int]] = {}
    for i, j, value in cells:
        matrix.setdefault(i, {})[j] = matrix.get(i, {}).get(j, 0) + value
    expected: dict[tuple, int] = {}
    for row in matrix.values():
        for j in row:
            for k in row:
                expected[j, k] = expected.get((j, k), 0) + row[j] * row[k]
    frame = spark.createDataFrame(cells, "i long, j long, value long")
    found = {(r["j"], r["k"]): r["value"] for r in linalg.gram_matrix(frame, cells_per_block).collect()}
    assert found == expected


def test_gram_matrix_forms_products_once(spark):
    cells = spark.createDataFrame([(None, 1, 2), (0, None, 3), (0, 1, None), (0, 2, 4)], "i long, j long, value long")
    gram = linalg.gram_matrix(cells)
    assert {tuple(r) for r in gram.collect()} == {(1, 1, None), (1, 2, None), (2, 1, None), (2, 2, 16)}
    assert gram._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1


def test_numbers_of_nodes_follow_their_names(spark, tmp_path):
    names = ["b", "a", "B", "é", "\U0001f600", "\uffee", "ab", "a b"]
    links = spark.createDataFrame(list(zip(names, names[1:] + names[:1], strict=True)), "src string, dst string").repartition(4)
    numbered = _numbered(links, f"{tmp_path}/numbers").orderBy("node").collect()
    assert [r["name"] for r in numbered] == sorted(names)
    assert {r["component"] for r in strong_components(links, links.select(links.src.alias("node"))).collect()} == {"B"}
