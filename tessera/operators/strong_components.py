"""Strongly connected components of a link graph, by forward and backward reachability.

Every node learns the least node that reaches it and the least node that it reaches. Where both
are the same node, that node is in a circle with it: these nodes are one component. Nodes of
one component always learn the same two names, so links between nodes with different names
can be cut, and the search goes on in the pieces that are left, all at once.

The search works on numbers that are in the order of the names: they are smaller to send and
faster to compare. The names are put back at the end.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, new_run_dir

#: Links followed per Spark job; more save fixed costs, fewer save work after the last change.
STEPS_PER_JOB = 3


def _spread(ways: DataFrame, names: DataFrame) -> DataFrame:
    """Pass names over one link: ``least_before`` along it, ``least_after`` against it; ``changed`` tells if a node's names fell."""
    sent = ways.join(names.select("node", "least_before", "least_after"), "node")
    own = F.col("way") == "stay"
    before = F.when(F.col("way") != "against", F.col("least_before"))
    after = F.when(F.col("way") != "along", F.col("least_after"))
    changed = (F.max(F.when(own, before)) > F.min(before)) | (F.max(F.when(own, after)) > F.min(after))
    return sent.groupBy(F.col("to").alias("node")).agg(
        F.min(before).alias("least_before"), F.min(after).alias("least_after"), changed.alias("changed")
    )


def _least_names(links: DataFrame) -> DataFrame:
    """``node, least_before, least_after`` for every node with a link; takes as many steps as the longest way."""
    along = links.select(F.col("src").alias("node"), F.col("dst").alias("to"), F.lit("along").alias("way"))
    against = links.select(F.col("dst").alias("node"), F.col("src").alias("to"), F.lit("against").alias("way"))
    # A way from every node to itself carries its names on, so a step is one join and one aggregation.
    node = F.col("node")
    stay = along.select("node").union(against.select("node")).distinct().select(node, node.alias("to"), F.lit("stay").alias("way"))
    ways = along.unionByName(against).unionByName(stay).repartition("node").persist(StorageLevel.MEMORY_AND_DISK)
    names = ways.filter("way = 'stay'").select(node, node.alias("least_before"), node.alias("least_after"))
    changes = 1
    while changes:
        for _ in range(STEPS_PER_JOB):
            names = _spread(ways, names)
        last_step = Observation()
        names = names.observe(last_step, F.count_if("changed").alias("changes")).checkpoint(eager=True)
        changes = last_step.get["changes"]
    ways.unpersist()
    return names


def _numbered(links: DataFrame, folder: str) -> DataFrame:
    """``name, node``: a number for every node with a link, ascending with the name; stored, so that it stays the same."""
    names = links.select(F.col("src").alias("name")).union(links.select("dst")).distinct()
    # Numbers ascend within a partition and from one to the next, and so do sorted names.
    names.orderBy("name").withColumn("node", F.monotonically_increasing_id()).write.parquet(folder)
    return links.sparkSession.read.schema("name string, node long").parquet(folder)


def strong_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, component, size`` for all ``nodes`` and links ``src, dst``; ``component`` is its least node.

    A node that no other one reaches and is reached by is a component of its own. Components are
    stored as they are found, and the names are checkpointed, so a lost executor repeats a few
    steps at most. A chain of links takes a step per link.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "strong_components")
    named = links.filter("src <> dst").select("src", "dst").distinct()
    numbers = _numbered(named, f"{run}/numbers")
    starts, ends = (numbers.select(F.col("name").alias(end), F.col("node").alias(f"{end}_node")) for end in ("src", "dst"))
    rest, cut = named.join(starts, "src").join(ends, "dst").select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")), 0
    while True:
        rest.write.parquet(f"{run}/links/{cut}")
        rest = spark.read.schema("src long, dst long").parquet(f"{run}/links/{cut}")
        if rest.isEmpty():
            break
        names = _least_names(rest)
        circles = names.filter("least_before = least_after")
        circles.select("node", F.col("least_before").alias("component")).write.parquet(f"{run}/found/cut={cut}")
        open_names = names.filter("least_before <> least_after").select("node", F.struct("least_before", "least_after").alias("names"))
        ends = [open_names.select(F.col("node").alias(end), F.col("names").alias(f"{end}_names")) for end in ("src", "dst")]
        rest = rest.join(ends[0], "src").join(ends[1], "dst").filter("src_names = dst_names").select("src", "dst")
        cut += 1
    schema = "node long, component long, cut int"
    found = spark.read.schema(schema).parquet(f"{run}/found") if cut else spark.createDataFrame([], schema)
    least = numbers.select(F.col("node").alias("component"), F.col("name").alias("least"))
    found = found.join(numbers, "node").join(least, "component").select(F.col("name").alias("node"), F.col("least").alias("component"))
    everyone = nodes.select("node").distinct().join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = everyone.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return everyone.join(sizes, "component").select("node", "component", "size")
