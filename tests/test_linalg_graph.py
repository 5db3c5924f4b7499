"""Matrix-vector products and PageRank: goldens, edge cases and brute-force checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, linalg
from tessera.plans import graph_jobs, matrix_jobs

MVM_LINES = [
    "M,0,0,3", "M,0,1,2", "M,0,2,1", "",
    "M,1,0,5", "M,1,1,4", "M,1,2,3", "",
    "M,2,0,7", "M,2,1,8", "M,2,2,9", "",
    "V,0,1", "V,1,2", "V,2,3",
]


def _matrix_dir(table_dir, lines):
    return table_dir(matrix_lines=([(i + 1, s) for i, s in enumerate(lines)], "line_id long, line string"))


def test_matvec_golden(spark, table_dir, tmp_path):
    d = _matrix_dir(table_dir, MVM_LINES)
    got = dict(map(tuple, matrix_jobs.matvec_job(spark, d, output_dir=str(tmp_path / "out")).collect()))
    assert got == {0: 10, 1: 22, 2: 50}
    (run,) = list((tmp_path / "out").iterdir())
    assert (run / "products").exists()
    text = "".join(p.read_text() for p in sorted((run / "added").glob("part-*")))
    assert sorted(text.splitlines()) == ["0\t10", "1\t22", "2\t50"]


def test_parse_odd_matrix_lines(spark, table_dir):
    # Made-up lines for the test, some with unknown tags or malformed fields.
    lines = ["m, 1 , 11, 2", "M,11,1,5", "X,1,2,3", "M,1,2", "V,11,3", "v, 1, 10", "M,1,11,4", "M,a,1,1", "  ", "V,5,0", "M,7,5,0"]
    d = _matrix_dir(table_dir, lines)
    parsed = {r["line_id"]: (r["kind"], r["i"], r["j"], r["value"]) for r in matrix_jobs.parse_matrix_vector(spark, d).collect()}
    assert parsed == {
        1: ("M", 1, 11, 2), 2: ("M", 11, 1, 5), 5: ("V", None, 11, 3), 6: ("V", None, 1, 10),
        7: ("M", 1, 11, 4), 10: ("V", None, 5, 0), 11: ("M", 7, 5, 0),
    }
    products = {(r["i"], r["j"]): r["product"] for r in matrix_jobs.cell_products(spark, d).collect()}
    assert products == {(1, 11): 18, (11, 1): 50, (7, 5): 0}
    sums = dict(map(tuple, linalg.matvec(matrix_jobs.cell_products(spark, d)).collect()))
    assert sums == {1: 18, 11: 50, 7: 0}


def test_matvec_is_linear(spark):
    cells = spark.createDataFrame([(0, 0, 2), (0, 3, -1), (4, 3, 5), (4, 4, 1)], "i long, j long, value long")
    v1 = spark.createDataFrame([(0, 1), (3, 2), (4, 7)], "j long, value long")
    v2 = spark.createDataFrame([(0, 5), (3, -3), (4, 1)], "j long, value long")
    v12 = spark.createDataFrame([(0, 6), (3, -1), (4, 8)], "j long, value long")

    def y(v):
        return dict(map(tuple, linalg.matvec(linalg.cell_products(cells, v)).collect()))

    a, b, ab = y(v1), y(v2), y(v12)
    assert ab == {i: a[i] + b[i] for i in ab}


LINKS = ["A\tB", "B\tC\tD", "C\tA\tD", "D\tA\tB"]


def _link_dir(table_dir, lines):
    return table_dir(link_lines=([(i + 1, s) for i, s in enumerate(lines)], "line_id long, line string"))


def test_pagerank_golden_one_step(spark, table_dir, tmp_path):
    d = _link_dir(table_dir, LINKS)
    got = dict(map(tuple, graph_jobs.pagerank_job(spark, d, output_dir=str(tmp_path / "out")).collect()))
    assert got == pytest.approx({"A": 0.25, "B": 0.375, "C": 0.125, "D": 0.25})
    (run,) = list((tmp_path / "out").iterdir())
    assert (run / "matrix").exists() and (run / "vector").exists()


def test_undamped_limit(spark, table_dir):
    d = _link_dir(table_dir, LINKS)
    edges, nodes = graph_jobs._graph(spark, d)
    ranks = dict(map(tuple, graph.pagerank(edges, nodes, damping=1.0, iterations=None, tolerance=1e-12).collect()))
    assert ranks == pytest.approx({"A": 5 / 23, "B": 8 / 23, "C": 4 / 23, "D": 6 / 23}, rel=1e-6)


def test_adjacency_edge_cases(spark, table_dir):
    lines = ["n1\tn2\tn2\tn1\t", "n3", "n1\tn4", "n5\t\tn6\t\t"]
    d = _link_dir(table_dir, lines)
    links = [(r["line_id"], r["pos"], r["src"], r["dst"]) for r in graph_jobs.parse_adjacency(spark, d).orderBy("line_id", "pos").collect()]
    assert links == [(1, 1, "n1", "n2"), (1, 2, "n1", "n2"), (1, 3, "n1", "n1"), (3, 1, "n1", "n4"), (4, 1, "n5", "n6")]
    weights = {(r["src"], r["dst"]): r["weight"] for r in graph_jobs.transition_matrix(spark, d).collect()}
    assert weights == {("n1", "n2"): 1 / 3, ("n1", "n1"): 1 / 3, ("n1", "n4"): 1 / 3, ("n5", "n6"): 1.0}


def _brute_force(lines, damping, iterations=None, tol=None):
    edges = set()
    names = set()
    for line in lines:
        parts = line.split("\t")
        names.add(parts[0])
        for t in parts[1:]:
            if t:
                edges.add((parts[0], t))
                names.add(t)
    order = sorted(names)
    idx = {n: i for i, n in enumerate(order)}
    n = len(order)
    out = {u: [v for (s, v) in edges if s == u] for u in order}
    rank = np.full(n, 1.0 / n)
    step = 0
    while True:
        if iterations is not None and step >= iterations:
            break
        incoming = np.zeros(n)
        dangling = 0.0
        for u in order:
            if out[u]:
                for v in out[u]:
                    incoming[idx[v]] += rank[idx[u]] / len(out[u])
            else:
                dangling += rank[idx[u]]
        new = (1 - damping) / n + damping * (incoming + dangling / n)
        change = np.abs(new - rank).sum()
        rank = new
        step += 1
        if tol is not None and change < tol:
            break
    return {name: rank[idx[name]] for name in order}


def test_damped_pagerank_matches_brute_force(spark, table_dir, sf_small):
    lines = [r["line"] for r in spark.read.parquet(f"{sf_small}/link_lines.parquet").collect()]
    expected = _brute_force(lines, 0.85, iterations=20)
    got = dict(map(tuple, graph_jobs.pagerank_damped(spark, sf_small).collect()))
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-15)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert min(got.values()) >= 0.15 / len(got) - 1e-15


def test_converged_pagerank_is_the_fixed_point(spark, sf_small):
    lines = [r["line"] for r in spark.read.parquet(f"{sf_small}/link_lines.parquet").collect()]
    expected = _brute_force(lines, 0.85, tol=1e-14)
    got = dict(map(tuple, graph_jobs.pagerank_converged(spark, sf_small).collect()))
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_pagerank_handles_self_loops_and_sinks(spark, table_dir):
    lines = ["a\ta\tb", "b", "c\ta", "c\ta"]
    d = _link_dir(table_dir, lines)
    got = dict(map(tuple, graph_jobs.pagerank_damped(spark, d, iterations=7).collect()))
    expected = _brute_force(lines, 0.85, iterations=7)
    assert got == pytest.approx(expected, rel=1e-12)


def test_source_without_targets_is_a_node(spark, table_dir):
    folder = table_dir(link_lines=([(1, "a\tb"), (2, "lonely"), (3, "b\t")], "line_id long, line string"))
    ranks = dict(map(tuple, graph_jobs.pagerank_damped(spark, folder).collect()))
    assert set(ranks) == {"a", "b", "lonely"} and sum(ranks.values()) == pytest.approx(1.0)


def test_links_of_a_hub_spread_over_tasks(spark):
    lines = ["hub\t" + "\t".join(f"n{i}" for i in range(60)), *(f"n{i}\thub\tn{i + 1}" for i in range(0, 60, 2)), "n1\tn2"]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    links = graph.adjacency_links(frame)
    edges = graph.transition_matrix(links)
    others, spread = graph.split_hubs(edges, spark.createDataFrame([("hub",)], "src string"), 8)
    assert others.filter("src = 'hub'").isEmpty() and spread.count() == 60
    assert spread.groupBy(F.spark_partition_id()).count().count() > 4
    got = dict(map(tuple, graph.pagerank(edges, graph.graph_nodes(links), iterations=5, links_per_partition=20).collect()))
    assert got == pytest.approx(_brute_force(lines, 0.85, iterations=5), rel=1e-12)


def test_separate_circles_converge_in_few_steps(spark):
    links = [("a", "b"), ("b", "a"), ("x", "a"), ("y", "a"), ("z", "c"), ("c", "d"), ("d", "c")]
    edges = graph.transition_matrix(spark.createDataFrame(links, "src string, dst string"))
    # Plain steps take more than 100, as the share of each circle settles by a factor of 0.85 a step.
    found = graph.pagerank(edges, graph.graph_nodes(edges), iterations=None, tolerance=1e-10, max_iterations=40)
    ranks = dict(map(tuple, found.collect()))
    base = 0.15 / 7
    for node, rank in ranks.items():
        assert rank == pytest.approx(base + 0.85 * sum(ranks[src] for src, dst in links if dst == node), rel=1e-7)


def test_extrapolations_are_rarer_for_weaker_damping():
    assert [graph.extrapolation_period(d) for d in (0.5, 0.85, 1.0)] == [16, 16, None]
    for damping in (0.9, 0.95, 0.99):
        period, share = graph.extrapolation_period(damping), damping**graph.EXTRAPOLATION_SPAN
        assert period % 2 == 0 and 2 * damping**period / (1 - share) <= 0.5
