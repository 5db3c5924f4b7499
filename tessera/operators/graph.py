"""Link graphs: adjacency parsing, transition weights and PageRank.

PageRank iterates joins and aggregations: each step joins the edges with the current
ranks on the source, sums contributions per target (combined on the map side, so a
popular target costs one partial row per task) and adds the teleport and dangling
terms. The ranks are checkpointed to the session's checkpoint folder after every
two steps, so the lineage stays short and a lost executor recomputes at most two
steps.
"""

from __future__ import annotations

import logging
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, new_run_dir

log = logging.getLogger(__name__)

#: Steps between the two rank vectors that an extrapolation combines; even, and a multiple of short circles' lengths.
EXTRAPOLATION_SPAN = 6


def adjacency_links(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per non-empty target of a tab-separated ``src dst1 dst2 ...`` line.

    Columns: ``keep``, ``pos`` (1-based among the line's non-empty targets), ``src``
    and ``dst``. The source is the text before the first tab.
    """
    targets = F.regexp_extract_all(F.col(text), F.lit("\t([^\t]+)"), 1)
    src = F.substring_index(F.col(text), "\t", 1)
    exploded = lines.select(*keep, src.alias("src"), F.posexplode(targets).alias("_p", "dst"))
    return exploded.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "src", "dst")


def adjacency_sources(lines: DataFrame, text: str = "line") -> DataFrame:
    """``node``: the source named by every line, also by one without targets."""
    source = F.substring_index(F.col(text), "\t", 1)
    return lines.select(source.alias("node")).filter(F.col("node") != "").distinct()


def transition_matrix(links: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` per distinct edge, ``weight = 1 / outdegree(src)``."""
    edges = links.select("src", "dst").distinct()
    outdegree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    return edges.join(outdegree, "src").select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("weight"))


def graph_nodes(links: DataFrame) -> DataFrame:
    """Every name that appears as a source or a target, once."""
    return links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()


def one_step_rank(edges: DataFrame, nodes: DataFrame, node_count: int) -> DataFrame:
    """One undamped step from the uniform vector, without redistributing dangling rank."""
    start = F.lit(1.0 / node_count) if node_count else F.lit(None).cast("double")
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("weight") * start).alias("_in"))
    return nodes.join(incoming, "node", "left").select("node", F.coalesce(F.col("_in"), F.lit(0.0)).alias("rank"))


def split_hubs(edges: DataFrame, hubs: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame]:
    """The links of all other sources, and those of ``hubs`` (``src``) spread by their targets."""
    few = F.broadcast(hubs)
    return edges.join(few, "src", "left_anti"), edges.join(few, "src", "left_semi").repartition(partitions, "dst")


def _step(links: DataFrame, ranks: DataFrame, base: float, damping: float, hubs: DataFrame | None, hub_links: DataFrame | None) -> DataFrame:
    """One PageRank step: every node's new rank, with its previous rank and static columns."""
    # The cached links are partitioned and sorted by source once, so each step sorts only
    # the ranks, and neither side has to fit in memory.
    current = ranks.select(F.col("node").alias("src"), "rank", "dangling", "to_dangling").hint("merge")
    joined = links.join(current, "src")
    if hub_links is not None:
        copied = current.join(F.broadcast(hubs), "src", "left_semi")
        joined = joined.unionByName(hub_links.join(F.broadcast(copied), "src"))
    return joined.groupBy(F.col("dst").alias("node")).agg(
        (F.lit(base) + F.lit(damping) * F.sum(F.col("weight") * F.col("rank"))).alias("rank"),
        F.max(F.when(F.col("_self"), F.col("rank"))).alias("_prev"),
        F.max(F.when(F.col("_self"), F.col("dangling"))).alias("dangling"),
        F.max(F.when(F.col("_self"), F.col("to_dangling"))).alias("to_dangling"),
    )


def extrapolation_period(damping: float, shortest: int = 16) -> int | None:
    """Steps from one extrapolation to the next, an even number; None if ``damping`` allows none.

    An extrapolation can enlarge an error up to ``2 c / (1 - c)`` times over its span, ``c`` being
    ``damping ** EXTRAPOLATION_SPAN``. The period is long enough for the plain steps to at least
    halve the error all the same, whatever the graph.
    """
    if not 0 < damping < 1:
        return None
    steps = math.log((1 - damping**EXTRAPOLATION_SPAN) / 4) / math.log(damping)
    return max(shortest, 2 * math.ceil(steps / 2))


def _extrapolate(ranks: DataFrame, earlier: DataFrame, share: float) -> DataFrame:
    """``(rank - share * earlier rank) / (1 - share)`` for every node."""
    past = earlier.select("node", F.col("rank").alias("_earlier"))
    ahead = (F.col("rank") - F.lit(share) * F.col("_earlier")) / F.lit(1.0 - share)
    return ranks.join(past, "node").select("node", ahead.alias("rank"), "dangling", "to_dangling")


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    iterations: int | None = 20,
    tolerance: float | None = None,
    max_iterations: int = 10_000,
    links_per_partition: int = 1_000_000,
) -> DataFrame:
    """Damped PageRank with the rank of dangling nodes spread over all nodes.

    ``rank'(v) = (1 - d)/N + d * (sum over (u, v) of weight * rank(u) + D / N)``,
    ``D`` being the rank held by nodes without outgoing edges. Runs exactly
    ``iterations`` steps, or, when ``tolerance`` is given, until the L1 change of a
    step falls below it (an error after ``max_iterations`` steps; the run may take
    one step more than needed). Returns ``(node, rank)``.

    Every node also gets a zero-weight link to itself, so one join of links with
    ranks and one aggregation per target produce every node's new rank together with
    its previous rank and static columns. Two steps run per job: the dangling mass
    after the first is ``|dangling| * b + d * sum(rank(u) * to_dangling(u))``, where
    ``b`` is the first step's constant term and ``to_dangling(u)`` the weight ``u``
    sends to dangling nodes, and that sum is observed with the ranks before the
    job. The ranks are checkpointed after every job, which keeps the lineage two
    steps long; the totals the next job needs are observed while checkpointing.

    Groups of nodes that rank flows into but never leaves, such as two pages that link only to
    each other, hold errors that shrink by no more than ``damping`` a step. With a ``tolerance``, the
    ranks are therefore extrapolated now and then (power extrapolation): the part of the error
    that shrank by ``damping ** 6`` in six steps is taken out at once, which saves more than half
    of the steps. The change that ends the run is always that of a plain step.

    Links lie with their source. A source with more than ``links_per_partition`` links is a
    hub: its links are spread over all tasks, and each gets a copy of its rank. There are
    fewer hubs than partitions, so these copies are small.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    sources = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("_out"))
    flagged = nodes.select("node").join(sources, "node", "left").select(
        "node", F.col("_out").isNull().alias("dangling"), F.coalesce(F.col("_out") > links_per_partition, F.lit(False)).alias("hub")
    )
    flagged = flagged.checkpoint(eager=True)
    dangling_nodes = flagged.filter("dangling").select(F.col("node").alias("dst"))
    to_dangling = edges.join(dangling_nodes, "dst").groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("to_dangling"))
    state = flagged.join(to_dangling, "node", "left").select(
        "node", "dangling", F.coalesce(F.col("to_dangling"), F.lit(0.0)).alias("to_dangling")
    )
    state = state.checkpoint(eager=True)
    counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("dangling").alias("dangling"), F.count_if("hub").alias("hubs")).first()
    n, dangling_count = int(counts["n"]), int(counts["dangling"])
    if n == 0:
        return state.select("node", F.lit(None).cast("double").alias("rank"))
    self_links = state.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("weight"), F.lit(True).alias("_self")
    )
    edges = edges.select("src", "dst", "weight", F.lit(False).alias("_self"))
    cores = spark.sparkContext.defaultParallelism
    hubs = hub_links = None
    if counts["hubs"]:
        hubs = flagged.filter("hub").select(F.col("node").alias("src"))
        edges, hub_links = split_hubs(edges, hubs, max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))
        hub_links = hub_links.persist(StorageLevel.MEMORY_AND_DISK)
    links = edges.unionByName(self_links)
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    # Every step joins against this layout, so it is sized to the data: partitions of
    # about ``links_per_partition`` links, at least one per executor core.
    parts = max(cores, math.ceil(links.count() / links_per_partition))
    cached = links
    links = links.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    links.count()
    cached.unpersist()
    start = state.withColumn("rank", F.lit(1.0 / n))
    totals = start.agg(F.sum(F.col("rank") * F.col("to_dangling")).alias("sent")).first()
    ranks = start
    dangling_mass = dangling_count / n
    sent_to_dangling = float(totals["sent"] or 0.0)
    d = float(damping)
    step = 0
    period = extrapolation_period(d) if tolerance is not None else None
    share = d**EXTRAPOLATION_SPAN
    while True:
        remaining = None if iterations is None or tolerance is not None else iterations - step
        if remaining is not None and remaining <= 0:
            break
        if step >= max_iterations:
            raise RuntimeError(f"PageRank did not converge within {max_iterations} iterations")
        base = (1.0 - d) / n + d * dangling_mass / n
        nxt = _step(links, ranks, base, d, hubs, hub_links)
        step += 1
        if remaining is None or remaining >= 2:
            next_mass = dangling_count * base + d * sent_to_dangling
            nxt = _step(links, nxt.drop("_prev"), (1.0 - d) / n + d * next_mass / n, d, hubs, hub_links)
            step += 1
        observed = Observation(f"pagerank_step_{step}")
        nxt = nxt.observe(
            observed,
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
            F.sum(F.col("rank") * F.col("to_dangling")).alias("sent"),
            F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("change"),
        )
        ranks = nxt.select("node", "rank", "dangling", "to_dangling").checkpoint(eager=True)
        totals = observed.get
        dangling_mass = float(totals.get("dangling") or 0.0)
        sent_to_dangling = float(totals.get("sent") or 0.0)
        change = float(totals.get("change") or 0.0)
        log.info("pagerank step %d: L1 change %.3e", step, change)
        if tolerance is not None and change < tolerance:
            break
        if period and step % period == period - EXTRAPOLATION_SPAN:
            earlier = ranks, dangling_mass, sent_to_dangling
        elif period and step % period == 0:
            ranks = _extrapolate(ranks, earlier[0], share)
            # Both totals are linear in the ranks, so they follow without another pass.
            dangling_mass, sent_to_dangling = (
                (now - share * then) / (1.0 - share) for now, then in zip((dangling_mass, sent_to_dangling), earlier[1:], strict=True)
            )
    links.unpersist()
    if hub_links is not None:
        hub_links.unpersist()
    return ranks.select("node", "rank")


def top_ranked(ranks: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """``position, node, rank, in_degree`` of the ``k`` highest ranks, a report of bounded size.

    Ranks that agree to 12 decimals tie and are ordered by name. ``in_degree`` counts the
    distinct sources that link to a node.
    """
    order = [F.round("rank", 12).desc(), F.col("node").asc()]
    top = ranks.orderBy(*order).limit(k).withColumn("position", F.row_number().over(Window.orderBy(*order)))
    sources = links.join(top.select(F.col("node").alias("dst")), "dst", "left_semi").select("src", "dst").distinct()
    degrees = sources.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return top.join(degrees, "node", "left").select("position", "node", "rank", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"))


def link_distances(links: DataFrame, nodes: DataFrame, start: str) -> DataFrame:
    """``node, hops``: the fewest links from ``start`` to each node, null where none lead.

    Breadth first: every step follows the links of the nodes reached last and stores those not
    reached before in a folder of their own, so a lost executor repeats one step at most. There
    are as many steps as the longest distance.
    """
    spark = links.sparkSession
    reached = new_run_dir(spark, "link_distances")
    edges = links.filter("src <> dst").select("src", "dst").distinct().repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    nodes.filter(F.col("node") == start).select("node").distinct().write.parquet(f"{reached}/hops=0")
    hops = 0
    while not (latest := spark.read.schema("node string").parquet(f"{reached}/hops={hops}")).isEmpty():
        hops += 1
        known = spark.read.schema("node string, hops long").parquet(reached).select("node")
        following = edges.join(latest.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node")).distinct()
        following.join(known, "node", "left_anti").write.parquet(f"{reached}/hops={hops}")
    edges.unpersist()
    return nodes.select("node").distinct().join(spark.read.schema("node string, hops long").parquet(reached), "node", "left")
