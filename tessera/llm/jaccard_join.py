"""Near duplicates by the Jaccard similarity of word shingles, with adaptive multi-match prefixes.

All shingles are ordered from rare to frequent. Two sets that are similar enough must share a
shingle among the first few of this order, their prefixes, so only sets that meet in a prefix
shingle are candidates. With l - 1 more shingles in both prefixes they must even share l. Each
document picks its own l by the estimated cost of its candidates: where prefix shingles are
frequent, a longer prefix and more matches spare more comparisons than they cost.

Documents with equal sets are one node. Groups of near copies never yield all their pairs:
first every node is compared only with the most typical node of each prefix shingle, the one
whose own prefix is the least rare and so the likely origin of the copies. That joins most
groups, and then only pairs of nodes are formed that are still unconnected. Texts put together
from common paragraphs still meet in many prefix shingles, so the join also compares a sketch of
each whole set: one bit per class of shingles, telling whether their number is odd. Two sets
differ in at least as many shingles as their sketches differ in bits. No pair is left out for
any other reason than that it cannot be similar or is connected already.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import broadcast_if_small, stored
from tessera.llm.texts import Texts, find_words, hash_spans, mix, slices, texts_of, window_hashes

#: Cells of the table that estimates how frequent shingles are, and bits of a hash beyond them.
CELL_BITS = 20
CHUNK = 1 << 14
#: Cost of comparing one shingle of a candidate, relative to reading one prefix match.
COMPARE_COST = 1 / 32
MOST_MATCHES = 4
#: Words of 64 bits in the sketch of a set. It tells sets of up to about 1,500 shingles apart.
SKETCH_WORDS = 16


def shingle_sets(part: Texts, length: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle."""
    part = part.lowered()
    words = find_words(part)
    hashes = hash_spans(part.data, words.starts, words.ends)
    whole = window_hashes(hashes, length)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= length:
            sets.append(np.unique(whole[low : high - length + 1]))
        else:
            sets.append(window_hashes(hashes[low:high], length)[:1])
    return sets


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int((mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))).view(np.int64)[0])


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``n`` shares with any set it is similar to."""
    return -(-percent * n // 100)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per class of shingles: whether the set holds an odd number of them."""
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(texts: DataFrame, length: int) -> DataFrame:
    """(id, n, node) per document, and rows with a chunk that hold counts of shingles per cell."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for low, high, part in slices(texts_of(batch.column(1))):
                sets = shingle_sets(part, length)
                total += np.bincount(_cells(np.concatenate(sets)), minlength=len(total)).astype(np.uint32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0).slice(low, high - low),
                        "n": pa.array([len(s) for s in sets], pa.int64()),
                        "node": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                        "chunk": pa.nulls(len(sets), pa.int32()),
                        "counts": pa.nulls(len(sets), pa.binary()),
                    }
                )
        for chunk in range(len(total) // CHUNK) if total.any() else ():
            counts = total[chunk * CHUNK : (chunk + 1) * CHUNK].astype(np.int64).tobytes()
            row = {"id": [None], "n": [None], "node": [None], "chunk": [chunk], "counts": [counts]}
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))

    return texts.mapInArrow(describe, "id long, n long, node long, chunk int, counts binary")


def _frequencies(described: DataFrame) -> np.ndarray:
    """Shingles per cell over all documents; the table has a fixed size.

    The tables of all tasks are added up in two rounds, so no call gets more than a small share of them.
    """

    def add(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([counts.tobytes()], pa.binary())})

    tables = described.filter("chunk is not null").select("chunk", "counts", (F.spark_partition_id() % 1000).alias("part"))
    some = tables.groupBy("chunk", "part").applyInArrow(add, "chunk int, counts binary")
    total = np.zeros(1 << CELL_BITS, np.int64)
    for chunk, counts in some.groupBy("chunk").applyInArrow(add, "chunk int, counts binary").collect():
        total[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(counts, np.int64)
    return total


def choose_prefix(shingles: np.ndarray, often: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int, int, float]:
    """The prefix of a set, its length for one match, how many matches it asks for, and how typical it is.

    ``often`` estimates how frequent each shingle is, ``usual`` what unrelated shingles add to it.
    """
    order = np.lexsort((shingles, often))
    n, needed = len(shingles), _least_overlap(len(shingles), percent)
    base, most = n - needed + 1, min(MOST_MATCHES, needed)
    read = np.cumsum(np.maximum(often[order[: base + most - 1]] - usual, 0))[base - 1 :]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(read + matches + read / matches * n * COMPARE_COST)) + 1
    return shingles[order[: base + best - 1]], base, best, float(read[0] / base)


def _prefixes(texts: DataFrame, length: int, percent: int, often: np.ndarray) -> DataFrame:
    """(node, n, base, matches, typical, prefix, sketch); copies within one slice of documents give one row."""
    shared, usual = texts.sparkSession.sparkContext.broadcast(often), float(often.mean())

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        for batch in batches:
            for _, _, part in slices(texts_of(batch.column(0))):
                sets = {_set_id(s): s for s in shingle_sets(part, length) if len(s)}
                chosen = [choose_prefix(s, cells[_cells(s)], usual, percent) for s in sets.values()]
                offsets = np.concatenate([[0], np.cumsum([len(c[0]) for c in chosen])])
                tokens = np.concatenate([c[0] for c in chosen] or [np.zeros(0, np.uint64)]).view(np.int64)
                sketches = np.concatenate([sketch(s) for s in sets.values()] or [np.zeros(0, np.int64)])
                bounds = pa.array(np.arange(len(sets) + 1) * SKETCH_WORDS, pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": pa.array(list(sets), pa.int64()),
                        "n": pa.array([len(s) for s in sets.values()], pa.int64()),
                        "base": pa.array([c[1] for c in chosen], pa.int32()),
                        "matches": pa.array([c[2] for c in chosen], pa.int32()),
                        "typical": pa.array([c[3] for c in chosen], pa.float64()),
                        "prefix": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens)),
                        "sketch": pa.ListArray.from_arrays(bounds, pa.array(sketches)),
                    }
                )

    columns = "node long, n long, base int, matches int, typical double, prefix array<long>, sketch array<long>"
    return texts.select("text").mapInArrow(choose, columns)


def _can_match(a: str, b: str, percent: int) -> Column:
    """Length and position allow enough common shingles if this is the first one in the order."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(na - F.col(f"{a}.place"), nb - F.col(f"{b}.place"))
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & ((100 + percent) * left >= percent * (na + nb))


def _alike(a: str, b: str, percent: int) -> Column:
    """The sketches differ in few enough bits for similar sets."""
    differing = [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)]
    return (100 + percent) * functools.reduce(Column.__add__, differing) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _unconnected_pairs(placed: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of different groups that share a prefix shingle and can be similar."""
    mixed = placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    open_ = placed.join(mixed.select("token"), "token", "left_semi")
    open_ = open_.join(prefixes.select("node", "sketch").dropDuplicates(["node"]), "node")
    a, b = open_.alias("a"), open_.alias("b")
    apart = (F.col("a.token") == F.col("b.token")) & (F.col("a.group") < F.col("b.group"))
    pairs = a.join(b, apart & _can_match("a", "b", percent) & _alike("a", "b", percent))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _verified(pairs: DataFrame, prefixes: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes that are similar, as links between their least documents."""
    pairs = stored(pairs.filter("a <> b").distinct(), "similar-candidates")
    if pairs.isEmpty():
        return pairs
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "similar-nodes")
    own = prefixes.join(broadcast_if_small(wanted), "node", "left_semi").dropDuplicates(["node"])

    def side(name: str) -> DataFrame:
        return own.select(F.col("node").alias(name), F.struct("base", "matches", "prefix").alias(f"{name}_own"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    matches = F.least("a_own.matches", "b_own.matches")
    first = [F.slice(F.col(f"{x}_own.prefix"), F.lit(1), F.col(f"{x}_own.base") + matches - 1) for x in "ab"]
    likely = stored(both.filter(F.size(F.array_intersect(*first)) >= matches).select("a", "b"), "similar-likely")

    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node"), "similar-texts")
    chosen = texts.join(broadcast_if_small(wanted.select("node", F.col("doc").alias("id"))), "id")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, part in slices(texts_of(batch.column(2))):
                sets = pa.array([s.tobytes() for s in shingle_sets(part, length)], pa.binary())
                rows = [batch.column(i).slice(low, high - low) for i in range(2)]
                yield pa.RecordBatch.from_arrays([*rows, sets], names=["node", "doc", "shingles"])

    sets = chosen.select("node", "id", "text").mapInArrow(full, "node long, doc long, shingles binary")
    sets = stored(sets.dropDuplicates(["node"]), "similar-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    left, right = (sets.select(F.col("node").alias(x), F.col("doc").alias(f"{x}_doc"), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    compared = likely.join(left, "a").join(right, "b").select("a_doc", "b_doc", "a_set", "b_set")
    return stored(compared.mapInArrow(compare, "a_doc long, b_doc long").toDF("a", "b"), "similar-links")


def link_similar(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``: the least id among the documents linked to this one.

    Words are separated by blanks, with A-Z lowered. A document's set holds its distinct runs
    of ``shingle`` words; one with fewer words has the whole sequence as its only shingle, and
    one without text or words has none and is linked with nothing. Two documents are linked if
    their sets have a Jaccard similarity of ``percent`` or more, and links are followed from
    one to the next. Ids should be unique; rows that repeat one share a result. Rows without
    an id are not compared and get null. Columns named like a new one are replaced.
    """
    texts = docs.filter(docs[id_col].isNotNull())
    texts = texts.select(docs[id_col].cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    described = stored(_describe(texts, shingle), "similar-documents")
    nodes = described.filter("node is not null").groupBy("node").agg(F.min("id").alias("doc"))
    nodes = stored(nodes, "similar-representatives")
    prefixes = stored(_prefixes(texts, shingle, percent, _frequencies(described)), "similar-prefixes")

    prefix = F.slice("prefix", F.lit(1), F.col("base"))
    base = prefixes.select("node", "n", "typical", F.posexplode(prefix).alias("place", "token"))
    ends = base.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = stored(base.join(ends.filter("low < high").select("token"), "token"), "similar-shared")
    centre = shared.groupBy("token").agg(F.max(F.struct("typical", "node", "n", "place")).alias("centre"), F.count("*").alias("rows"))
    others = stored(shared.drop("typical").join(centre, "token").filter("node <> centre.node"), "similar-others")

    to_centre = others.select(F.struct("node", "n", "place").alias("a"), F.col("centre").alias("b"))
    pairs = to_centre.filter(_can_match("a", "b", percent)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    links = _verified(pairs, prefixes, nodes, texts, shingle, percent)

    known = connected_components(links).withColumnsRenamed({"node": "doc", "component": "group"})
    grouped = nodes.join(known, "doc", "left").select("node", F.coalesce("group", "doc").alias("group"))
    # The centre has met all others of its shingle, so new pairs need two of them.
    placed = others.filter("rows > 2").select("token", "node", "n", "place").join(grouped, "node")
    placed = stored(placed.distinct(), "similar-placed")
    pairs = _unconnected_pairs(placed, prefixes, percent)
    links = links.union(_verified(pairs, prefixes, nodes, texts, shingle, percent))

    final = nodes.join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left")
    final = final.select("node", F.coalesce("component", "doc").alias("__component"))
    found = described.filter("chunk is null").join(final, "node", "left").select(F.col("id").alias("__id"), F.col("n").alias("__n"), "__component")
    found = found.dropDuplicates(["__id"])
    kept = [c for c in docs.columns if c.lower() not in ("n_shingles", "component_id")]
    joined = docs.select(*kept).join(found, F.col(id_col).cast("long") == F.col("__id"), "left")
    component = F.coalesce("__component", F.col(id_col).cast("long"))
    return joined.select(*kept, F.col("__n").alias("n_shingles"), component.alias("component_id"))
