"""Sharding by size with a histogram sort.

Documents are ordered by a random key, the hash of the text and then of the id. The borders
between shards are found by counting: each round places candidate borders, counts the exact
bytes between them across all partitions and narrows every border to the gap that holds its
target. Once all borders are within the tolerance, the rows are exchanged once, in cells that
are far smaller than a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

KEY_DIGITS = 32
#: Leading digits of the hashes of text and id that name a cell: about a million cells, and
#: 4096 for the copies of a single text.
TEXT_DIGITS, ID_DIGITS = 2, 3


@dataclass
class Border:
    """A border still sought: it lies in (low, high], with ``below`` bytes under ``low``."""

    target: float
    low: int
    high: int
    below: int


def _order_key(text: Column, row_id: Column) -> Column:
    """128 random bits as hexadecimal digits; equal texts are neighbours."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (text, row_id)])


def _digits(key: int) -> str:
    return f"{key:0{KEY_DIGITS}X}"


def _count_between(keys: DataFrame, probes: list[str]) -> list[tuple[int, int, int, str, str]]:
    """Per gap between sorted ``probes``: its number, rows, bytes, least and greatest key."""
    borders = np.array(probes, dtype=f"S{KEY_DIGITS}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = batch["key"].to_numpy().astype(borders.dtype)
            order = np.argsort(key)
            key = key[order]
            total = np.concatenate([[0], np.cumsum(batch["size"].to_numpy()[order])])
            edges = np.concatenate([[0], np.searchsorted(key, borders, "left"), [len(key)]])
            gap = np.flatnonzero(np.diff(edges))
            low, high = edges[gap], edges[gap + 1]
            yield pd.DataFrame(
                {
                    "gap": gap,
                    "n": high - low,
                    "bytes": total[high] - total[low],
                    "least": key[low].astype(str),
                    "greatest": key[high - 1].astype(str),
                }
            )

    found = keys.mapInPandas(count, "gap long, n long, bytes long, least string, greatest string")
    summed = found.groupBy("gap").agg(F.sum("n"), F.sum("bytes"), F.min("least"), F.max("greatest"))
    return sorted(tuple(row) for row in summed.collect())


def find_borders(keys: DataFrame, parts: int, tolerance: float, probes_each: int = 32) -> list[str]:
    """Keys that cut ``keys`` (key, size) into ``parts`` runs of nearly equal bytes.

    A border is accepted when the bytes below it are within ``tolerance`` (a fraction of a
    part) of its target, or when only rows of one key remain in its gap. Only counts reach
    the driver: at most ``parts * probes_each`` gaps a round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    end = 16**KEY_DIGITS - 1
    sought = {i: Border(total * i / parts, 0, end, 0) for i in range(1, parts)}
    settled: dict[int, str] = {}
    slack = tolerance * total / parts
    while sought and total:
        spread = {
            b.low + (b.high - b.low) * k // probes_each + (k > 0)
            for b in sought.values()
            for k in range(probes_each + 1)
        }
        probes = sorted(min(key, end) for key in spread)
        gaps = _count_between(keys, [_digits(key) for key in probes])
        below = [0, *accumulate(gap[2] for gap in gaps)]
        for i, border in list(sought.items()):
            at = int(np.searchsorted(below, border.target, "right")) - 1
            at = min(at, len(gaps) - 1)
            _, _, size, least, greatest = gaps[at]
            under, over = border.target - below[at], below[at] + size - border.target
            if min(under, over) <= slack or least == greatest:
                after = _digits(min(int(greatest, 16) + 1, end))
                settled[i] = least if under <= over else after
                del sought[i]
            else:
                sought[i] = Border(border.target, int(least, 16), int(greatest, 16), below[at])
    return [settled.get(i, _digits(end)) for i in range(1, parts)]


def keep_texts_whole(keys: DataFrame, borders: list[str]) -> list[str]:
    """Move every border that cuts a group of equal texts to the group's nearer end.

    A group larger than a shard is still cut, since it has to be.
    """
    digits = KEY_DIGITS // 2
    cuts = keys.sparkSession.createDataFrame([(b[:digits], b) for b in set(borders)], "text string, border string")
    own = keys.withColumn("text", F.substring("key", 1, digits)).join(F.broadcast(cuts), "text")
    under = F.sum(F.when(F.col("key") < F.col("border"), F.col("size")).otherwise(0))
    groups = {border: (size, below) for border, size, below in own.groupBy("border").agg(F.sum("size"), under).collect()}
    most = (keys.agg(F.sum("size")).first()[0] or 0) / (len(borders) + 1)

    def moved(border: str) -> str:
        size, below = groups.get(border, (0, 0))
        if not 0 < below < size or size > most:
            return border
        first = int(border[:digits], 16) << (4 * digits)
        return _digits(first if below <= size / 2 else min(first + (1 << (4 * digits)), 16**KEY_DIGITS - 1))

    return sorted(map(moved, borders))


def shard_by_size(
    docs: DataFrame,
    shards: int = 24,
    text_col: str = "text",
    id_col: str = "doc_id",
    tolerance: float = 0.01,
) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes, in a random but fixed order.

    Adds ``size`` (UTF-8 bytes of the text plus 8 for the id; a null text has none), ``shard``
    from 0 and ``slot``, the gapless place in the shard from 0. Equal texts share a shard unless they
    take more bytes than one; a null text equals an empty one. Rows that repeat both id and text
    keep together. An empty table gives an empty result; columns named like a new one are
    replaced. Slots are dealt cell by cell, from the number of rows in earlier cells, so a shard
    spreads over as many tasks as the session's shuffles have.
    """
    text, row_id = docs[text_col], docs[id_col]
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
    key = _order_key(F.coalesce(text, F.lit("")), row_id)
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    borders = find_borders(keys, shards, tolerance / 2)
    borders = keep_texts_whole(keys, borders) if borders else borders

    def cell(of: Column) -> dict[str, Column]:
        shard = F.size(F.filter(F.lit(borders), lambda border: border <= of)) if borders else F.lit(0)
        digits = F.concat(F.substring(of, 1, TEXT_DIGITS), F.substring(of, KEY_DIGITS // 2 + 1, ID_DIGITS))
        return {"__shard": shard, "__cell": digits}

    counts = keys.withColumns(cell(F.col("key"))).groupBy("__shard", "__cell").count()
    earlier = Window.partitionBy("__shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__shard", "__cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__shard", "__cell").orderBy("__key")) - 1
    placed = docs.withColumns({"size": size, "__key": key}).withColumns(cell(F.col("__key"))).withColumn("__place", place)
    joined = placed.join(before, ["__shard", "__cell"])
    return joined.withColumns({"slot": F.col("__before") + F.col("__place"), "shard": F.col("__shard")}).drop(
        "__shard", "__cell", "__key", "__place", "__before"
    )
