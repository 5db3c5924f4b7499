"""Jobs over tab-separated adjacency lists (``link_lines``): links, weights and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, strong_components
from tessera.session import new_run_dir
from tessera.sources.tables import read_table
from tessera.sources.text import parse_tab_pair, read_text_values, write_kv_text


def parse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, pos, src, dst``: one row per link of every adjacency line."""
    return graph.adjacency_links(read_table(spark, data_dir, "link_lines", ["line_id", "line"]))


PARSE_ADJACENCY_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, src, dst FROM (
  SELECT line_id, split_part(line, chr(9), 1) AS src, unnest(t) AS dst, unnest(generate_series(1, len(t))) AS pos
  FROM (SELECT line_id, line, regexp_extract_all(line, '\t([^\t]+)', 1) AS t FROM link_lines))
"""


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, weight``: distinct links weighted by one over the source's out-degree."""
    return graph.transition_matrix(parse_adjacency(spark, data_dir))


_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({PARSE_ADJACENCY_SQL})"
TRANSITION_MATRIX_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e
"""


_NODES_SQL = f"""
SELECT split_part(line, chr(9), 1) AS node FROM link_lines WHERE split_part(line, chr(9), 1) <> ''
UNION SELECT dst FROM ({PARSE_ADJACENCY_SQL})"""


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    links = parse_adjacency(spark, data_dir)
    sources = graph.adjacency_sources(read_table(spark, data_dir, "link_lines", ["line"]))
    return graph.transition_matrix(links), graph.graph_nodes(links).union(sources).distinct()


def pagerank_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, partitions: int = 4) -> DataFrame:
    """One undamped PageRank step from the uniform vector.

    Writes the transition matrix (``<run>/matrix``) and start vector
    (``<run>/vector``) as intermediate Parquet outputs, then ``node<TAB>rank`` text
    (``<run>/output-final``); returns the ranks read back.
    """
    run = new_run_dir(spark, "pr", output_dir)
    edges, nodes = _graph(spark, data_dir)
    edges.write.mode("errorifexists").parquet(f"{run}/matrix")
    nodes.write.mode("errorifexists").parquet(f"{run}/nodes")
    nodes = spark.read.parquet(f"{run}/nodes")
    n = nodes.count()
    start = nodes.select("node", F.lit(1.0 / n if n else None).cast("double").alias("rank"))
    start.write.mode("errorifexists").parquet(f"{run}/vector")
    ranks = graph.one_step_rank(spark.read.parquet(f"{run}/matrix"), nodes, n)
    write_kv_text(ranks, f"{run}/output-final", "node", "rank", partitions)
    return parse_tab_pair(read_text_values(spark, f"{run}/output-final"), "node", "rank", "string", "double", last_tab=True)


PAGERANK_SQL = f"""
WITH e AS ({TRANSITION_MATRIX_SQL}),
nodes AS ({_NODES_SQL}),
n AS (SELECT count(*) AS n FROM nodes),
inc AS (SELECT dst AS node, sum(weight) AS w FROM e GROUP BY dst)
SELECT nodes.node, coalesce(inc.w, 0.0) / (SELECT n FROM n) AS rank FROM nodes LEFT JOIN inc USING (node)
"""


def pagerank_damped(spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """``node, rank`` after ``iterations`` damped steps with dangling rank spread evenly."""
    edges, nodes = _graph(spark, data_dir)
    return graph.pagerank(edges, nodes, damping=damping, iterations=iterations)


def pagerank_converged(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """``node, rank`` at the fixed point: steps repeat until the L1 change is below ``tolerance``."""
    edges, nodes = _graph(spark, data_dir)
    return graph.pagerank(edges, nodes, damping=damping, iterations=None, tolerance=tolerance)


def _damped_pagerank_sql(iterations: int, damping: float) -> str:
    """DuckDB SQL for :func:`pagerank_damped`: one CTE per iteration."""
    steps = [
        f"e AS ({TRANSITION_MATRIX_SQL})",
        f"nodes AS ({_NODES_SQL})",
        "dangling AS (SELECT node FROM nodes WHERE node NOT IN (SELECT src FROM e))",
        "r0 AS (SELECT node, 1.0 / (SELECT count(*) FROM nodes) AS rank FROM nodes)",
    ]
    for k in range(1, iterations + 1):
        prev = f"r{k - 1}"
        steps.append(
            f"r{k} AS (SELECT nodes.node, "
            f"(1 - {damping}) / (SELECT count(*) FROM nodes) + {damping} * (coalesce(inc.s, 0) "
            f"+ coalesce((SELECT sum(rank) FROM {prev} WHERE node IN (SELECT node FROM dangling)), 0) / (SELECT count(*) FROM nodes)) AS rank "
            f"FROM nodes LEFT JOIN (SELECT e.dst AS node, sum(e.weight * {prev}.rank) AS s FROM e JOIN {prev} ON e.src = {prev}.node "
            f"GROUP BY e.dst) inc USING (node))"
        )
    return "WITH " + ",\n".join(steps) + f"\nSELECT node, rank FROM r{iterations}"


PAGERANK_DAMPED_SQL = _damped_pagerank_sql(20, 0.85)


def pagerank_top_nodes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``position, node, rank, in_degree`` of the ``k`` nodes ranked highest by :func:`pagerank_damped`."""
    return graph.top_ranked(pagerank_damped(spark, data_dir), parse_adjacency(spark, data_dir), k)


PAGERANK_TOP_NODES_SQL = f"""
WITH ranks AS ({PAGERANK_DAMPED_SQL}), degrees AS (SELECT dst AS node, count(*) AS n FROM ({_EDGES_SQL}) GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY round(rank, 12) DESC, node) AS INTEGER) AS position, node, rank, coalesce(n, 0) AS in_degree
FROM ranks LEFT JOIN degrees USING (node) ORDER BY position LIMIT 10
"""


def link_distances(spark: SparkSession, data_dir: str, start: str = "n1") -> DataFrame:
    """``node, hops``: the fewest links that lead from ``start`` to every node, null if none do."""
    links = parse_adjacency(spark, data_dir).filter("src <> ''")
    sources = graph.adjacency_sources(read_table(spark, data_dir, "link_lines", ["line"]))
    return graph.link_distances(links, graph.graph_nodes(links).union(sources), start)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``node, component, size``: groups of nodes that all reach each other; a component is named after its least node."""
    links = parse_adjacency(spark, data_dir).filter("src <> ''")
    sources = graph.adjacency_sources(read_table(spark, data_dir, "link_lines", ["line"]))
    return strong_components.strong_components(links, graph.graph_nodes(links).union(sources))


LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({PARSE_ADJACENCY_SQL}) WHERE src <> ''),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e UNION SELECT split_part(line, chr(9), 1) FROM link_lines WHERE split_part(line, chr(9), 1) <> ''),
reach AS (SELECT node AS a, node AS b FROM nodes UNION SELECT reach.a, e.dst FROM reach JOIN e ON reach.b = e.src),
named AS (SELECT r.a AS node, min(r.b) AS component FROM reach r JOIN reach s ON r.a = s.b AND r.b = s.a GROUP BY r.a)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM named
"""
