"""A Merkle tree over the rows of a table, and proofs that rows belong to it.

Every row becomes a leaf digest. The leaves of each group, in order, form a tree in which eight
consecutive nodes give one parent; the groups' tops, in order, form one more tree, whose top is
the root of the table. Anyone who holds the root can check a row with the row's proof alone.

Proofs are made as an octopus multiproof. The rows are dealt into parts of neighbouring leaves.
A part first works out which nodes its proofs need that don't follow from its own leaves, each
once however many proofs share it. It then fetches them together, derives the nodes above its
leaves and expands the proof of every row on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.llm.storage import stored

#: Nodes that form one parent.
RUN = 8
#: Levels that one task adds above the nodes of its block.
LIFT = 4
#: Neighbouring leaves whose proofs are made together.
PART = RUN**4
#: Number of the tree that joins the tops of all groups; the groups count from 0.
TOP_TREE = -1

DIGEST_LENGTH = 64
NODE_SCHEMA = "tree long, level int, place long, digest string"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256, in lowercase hex, of the values: ``-`` for null, else UTF-8 byte count, ``:`` and value."""

    def item(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[item(c) for c in columns]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))


# ---------------------------------------------------------------- the tree, in numpy


def join_runs(places: np.ndarray, digests: Sequence[str]) -> tuple[np.ndarray, list[str]]:
    """The parents' places, and what each parent hashes: its children's digests in a row.

    ``places`` ascend and hold all children of every parent.
    """
    parents, first = np.unique(places // RUN, return_index=True)
    bounds = [*first.tolist(), len(places)]
    return parents, ["".join(digests[a:b]) for a, b in zip(bounds, bounds[1:])]


def hash_runs(joined: list[str]) -> list[str]:
    return [sha256(text.encode()).hexdigest() for text in joined]


def missing_nodes(places: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per level, the fewest nodes that the proofs of the leaves at ``places`` lack.

    A node is lacking if it is a sibling on some leaf's way up and doesn't follow from the
    leaves and the nodes lacking below. ``size`` is the number of leaves in the tree.
    """
    known = np.unique(places)
    while size > 1:
        parents = np.unique(known // RUN)
        children = (parents[:, None] * RUN + np.arange(RUN)).ravel()
        yield np.setdiff1d(children[children < size], known, assume_unique=True)
        known, size = parents, -(-size // RUN)


def sibling_steps(places: np.ndarray, digests: list[str], fetched: dict[int, tuple[np.ndarray, list[str]]], size: int):
    """Walk up from the leaves at ``places``, which ascend; return the levels passed and the top.

    A level is ``(places, before, after)``: for each node there, the digests of its siblings to
    the left and to the right. ``fetched`` gives the lacking nodes of each level.
    """
    levels, level = [], 0
    while size > 1:
        more, theirs = fetched.get(level, (np.zeros(0, np.int64), []))
        order = np.argsort(np.concatenate([places, more]), kind="stable")
        everyone = np.concatenate([places, more])[order]
        both = digests + theirs
        parents, joined = join_runs(everyone, [both[i] for i in order])
        of = np.searchsorted(parents, places // RUN)
        at = (places % RUN) * DIGEST_LENGTH
        pairs = list(zip(of.tolist(), at.tolist()))
        levels.append((places, [joined[p][:a] for p, a in pairs], [joined[p][a + DIGEST_LENGTH :] for p, a in pairs]))
        places, digests, size, level = parents, hash_runs(joined), -(-size // RUN), level + 1
    return levels, digests[0]


# ---------------------------------------------------------------- building


@dataclass
class Manifest:
    """The stored tree of a table.

    ``leaves``: the kept columns, ``__tree``, ``__place`` and ``__leaf``, the digest.
    ``trees``: one row per group with its number ``__tree``, its leaves ``__size`` and its top ``__subroot``.
    ``nodes``: all nodes above the leaves, as ``tree, level, place, digest``.
    """

    leaves: DataFrame
    trees: DataFrame
    nodes: DataFrame
    keep: list[str]


def _placed(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """Store ``rows`` in ranges of ``tree`` and ``order`` and add ``__place``, from 0 in each tree.

    Places come from the rows' places in their range and the sizes of the ranges before, so no
    task sees more than a range, however large a tree is.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = stored(ranged.withColumn("__at", F.monotonically_increasing_id()), name)
    # The upper bits of the id number the range, the lower 33 the rows in it.
    ranged = ranged.withColumn("__range", F.shiftright("__at", 33))
    ranges = ranged.groupBy(F.col(tree).alias("__of"), F.col("__range").alias("__r"))
    ranges = ranges.agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__of").orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")
    # Stored, so that Spark knows the size of this table and broadcasts it only if it is small.
    shifts = stored(ranges.select("__of", "__r", shift.alias("__shift")), f"{name}-ranges")
    same = F.col(tree).eqNullSafe(F.col("__of")) & (F.col("__range") == F.col("__r"))
    joined = ranged.join(shifts, same).withColumn("__place", F.col("__at") + F.col("__shift"))
    return joined.drop("__at", "__range", "__of", "__r", "__shift")


def _lift(nodes: DataFrame) -> DataFrame:
    """Up to ``LIFT`` levels above ``nodes`` (``tree, level, place, digest, size``), and tops of one leaf.

    ``size`` is the number of nodes that a tree has on the level given; it shrinks upwards.
    """

    def lift(block: pa.Table) -> pa.Table:
        tree, level, size = (block.column(c)[0].as_py() for c in ("tree", "level", "size"))
        places = block.column("place").to_numpy()
        order = np.argsort(places)
        digests = block.column("digest").to_pylist()
        places, digests = places[order], [digests[i] for i in order]
        made = [(level, places, digests)] if size == 1 and level == 0 else []
        for _ in range(LIFT):
            if size == 1:
                break
            places, joined = join_runs(places, digests)
            digests, level, size = hash_runs(joined), level + 1, -(-size // RUN)
            made.append((level, places, digests))
        levels = np.concatenate([np.full(len(p), x, np.int32) for x, p, _ in made])
        flat = [d for _, _, of in made for d in of]
        columns = [np.full(len(flat), tree, np.int64), levels, np.concatenate([p for _, p, _ in made]), pa.array(flat, pa.string())]
        return pa.table(columns, names=["tree", "level", "place", "digest"])

    block = F.expr(f"place div {RUN**LIFT}")
    return nodes.groupBy("tree", block).applyInArrow(lift, NODE_SCHEMA)


def _grow(leaves: DataFrame, most: int, name: str) -> DataFrame:
    """All nodes above ``leaves`` (``tree, place, digest, size``), the largest tree having ``most`` leaves."""
    below, made, level = leaves.withColumn("level", F.lit(0)), None, 0
    while made is None or most > 1:
        new = stored(_lift(below), f"{name}-{level}")
        made = new if made is None else made.unionByName(new)
        level, most = level + LIFT, -(-most // RUN**LIFT)
        sizes = leaves.select("tree", "size").distinct()
        left = F.ceil(F.col("size") / F.lit(RUN**level)).cast("long")
        below = new.filter(F.col("level") == level).join(sizes, "tree").withColumn("size", left).filter("size > 1")
    return made


def build_manifest(
    rows: DataFrame, columns: Sequence[str], group: str = "lang", order: str = "doc_id", keep: Sequence[str] | None = None
) -> Manifest:
    """Hash the ``columns`` of every row and store the tree over all rows.

    Groups are ordered by ``group`` and the leaves of a group by ``order``, nulls first and
    strings by their UTF-8 bytes; a null group is a group. Rows that tie are ordered by digest, so
    the root doesn't depend on how the table is stored. An empty table has no tree. ``keep``
    names the columns stored beside the leaves, by default only ``order``.
    """
    keep = [order] if keep is None else list(keep)
    read = rows.select(
        *[F.col(c).alias(f"__keep{i}") for i, c in enumerate(keep)], F.col(group).alias("__group"), F.col(order).alias("__order"),
        row_digest(columns).alias("__leaf"),
    )
    placed = _placed(stored(read, "manifest-rows"), "__group", ["__order", "__leaf"], "manifest-leaves")
    groups = stored(placed.groupBy("__group").agg(F.count(F.lit(1)).alias("__size")), "manifest-groups")
    numbered = _placed(groups.withColumn("__all", F.lit(0)), "__all", ["__group"], "manifest-trees")
    trees = stored(numbered.select(F.col("__group").alias("__of"), F.col("__place").alias("__tree"), "__size"), "manifest-sizes")
    leaves = placed.join(trees, F.col("__group").eqNullSafe(F.col("__of"))).drop("__of", "__group", "__order")

    n_trees, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("__size"), F.lit(0))).first()
    below = leaves.select(
        F.col("__tree").alias("tree"), F.col("__place").alias("place"), F.col("__leaf").alias("digest"), F.col("__size").alias("size")
    )
    nodes = _grow(below, largest, "manifest-nodes")
    # A tree's top is the only node of its last level.
    height = sum(((F.col("__size") > F.lit(RUN**k)).cast("int") for k in range(21)), F.lit(0))
    at_top = (F.col("tree") == F.col("__tree")) & (F.col("level") == height)
    trees = stored(trees.join(nodes, at_top).select("__tree", "__size", F.col("digest").alias("__subroot")), "manifest-subroots")
    tops = trees.select(
        F.lit(TOP_TREE).cast("long").alias("tree"), F.col("__tree").alias("place"), F.col("__subroot").alias("digest"),
        F.lit(n_trees).cast("long").alias("size"),
    )
    return Manifest(leaves, trees, nodes.unionByName(_grow(tops, n_trees, "manifest-top")), keep)


# ---------------------------------------------------------------- proving


def _wanted_nodes(leaves: DataFrame, n_trees: int) -> DataFrame:
    """Per part of ``leaves``, the nodes that its proofs lack: ``__tree, __part, tree, level, place``."""

    def wanted(part: pa.Table) -> pa.Table:
        tree, number, size = (part.column(c)[0].as_py() for c in ("__tree", "__part", "__size"))
        rows = []
        for of, places, n in ((tree, part.column("__place").to_numpy(), size), (TOP_TREE, np.array([tree]), n_trees)):
            for level, lacking in enumerate(missing_nodes(places, n)):
                rows += [(tree, number, of, level, place) for place in lacking.tolist()]
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["__tree", "__part", "tree", "level", "place"])

    narrow = leaves.select("__tree", "__part", "__place", "__size")
    return narrow.groupBy("__tree", "__part").applyInArrow(wanted, "__tree long, __part long, tree long, level int, place long")


def prove_rows(manifest: Manifest, which: Column | None = None) -> DataFrame:
    """The kept columns with ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    ``proof`` lists the steps from the leaf over its group's top to the root; each has the digests
    of the siblings ``before`` and ``after`` the node, joined. :func:`fold_proof` checks it.
    ``which``, a condition on the kept columns, limits the result to some rows. A new column
    replaces a kept one of the same name.
    """
    n_trees = manifest.trees.count()
    leaves = manifest.leaves.withColumn("__part", F.expr(f"__place div {PART}"))
    proven = leaves
    if which is not None:
        named = leaves.withColumnsRenamed({f"__keep{i}": c for i, c in enumerate(manifest.keep)})
        proven = named.filter(which).withColumnsRenamed({c: f"__keep{i}" for i, c in enumerate(manifest.keep)})

    own = leaves.select(F.col("__tree").alias("tree"), F.lit(0).alias("level"), F.col("__place").alias("place"), F.col("__leaf").alias("digest"))
    tops = manifest.trees.select(
        F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("__tree").alias("place"), F.col("__subroot").alias("digest")
    )
    # The top node of a tree of one leaf is stored on level 0 as well.
    nodes = manifest.nodes.filter("level > 0").unionByName(own).unionByName(tops)
    wanted = stored(_wanted_nodes(proven, n_trees), "manifest-wanted")
    fetched = wanted.join(nodes, ["tree", "level", "place"]).select("__tree", "__part", "tree", "level", "place", "digest")

    kept = {f"__keep{i}": c for i, c in enumerate(manifest.keep) if c.lower() not in ("leaf", "subroot", "root", "proof")}
    step = pa.struct([("before", pa.string()), ("after", pa.string())])

    def expand(part: pa.Table, lacking: pa.Table) -> pa.Table:
        part = part.sort_by("__place")
        tree, size = part.column("__tree")[0].as_py(), part.column("__size")[0].as_py()
        found: dict[int, dict[int, tuple]] = {tree: {}, TOP_TREE: {}}
        if lacking.num_rows:
            lacking = lacking.sort_by([("tree", "ascending"), ("level", "ascending"), ("place", "ascending")])
            of, level = lacking.column("tree").to_numpy(), lacking.column("level").to_numpy()
            starts = np.flatnonzero(np.diff(of, prepend=of[0] - 1) | np.diff(level, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(of)]):
                run = lacking.slice(a, b - a)
                found[int(of[a])][int(level[a])] = (run.column("place").to_numpy(), run.column("digest").to_pylist())
        places = part.column("__place").to_numpy()
        levels, subroot = sibling_steps(places, part.column("__leaf").to_pylist(), found[tree], size)
        above, root = sibling_steps(np.array([tree]), [subroot], found[TOP_TREE], n_trees)

        # Row by row, the number of the node passed on each level, among the nodes of all levels.
        passed, offset = [], 0
        for height, (there, _, _) in enumerate(levels):
            passed.append(np.searchsorted(there, places // RUN**height) + offset)
            offset += len(there)
        passed += [np.full(len(places), offset + i) for i in range(len(above))]
        before = pa.array([x for _, b, _ in levels + above for x in b], pa.string())
        after = pa.array([x for _, _, a in levels + above for x in a], pa.string())
        at = pa.array(np.stack(passed, axis=1).ravel() if passed else np.zeros(0, np.int64))
        steps = pa.StructArray.from_arrays([before.take(at), after.take(at)], fields=list(step))
        bounds = pa.array(np.arange(len(places) + 1, dtype=np.int32) * len(passed))
        columns = [part.column(c) for c in kept]
        columns += [part.column("__leaf"), pa.array([subroot] * len(places)), pa.array([root] * len(places))]
        names = [*kept.values(), "leaf", "subroot", "root", "proof"]
        return pa.table([*columns, pa.ListArray.from_arrays(bounds, steps)], names=names)

    fields = [StructField(name, manifest.leaves.schema[c].dataType) for c, name in kept.items()]
    added = StructType.fromDDL("leaf string, subroot string, root string, proof array<struct<before: string, after: string>>")
    groups = proven.groupBy("__tree", "__part"), fetched.groupBy("__tree", "__part")
    return groups[0].cogroup(groups[1]).applyInArrow(expand, StructType(fields + added.fields))
