"""Small summaries that can be merged: distinct values per hour, and the most frequent words.

* A HyperLogLog sketch of at most a few kilobytes stands for the distinct values of a group in one
  hour. Sketches of any hours merge into that of the whole period, counting a value once.
* A Misra-Gries summary keeps a fixed number of counters for a stream of words. Its counts are
  too low by a bounded share of all occurrences, whatever the words and their order.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two to this power registers keep the standard error at 1.6%.
SKETCH_SIZE = 12

HOUR = 3_600_000_000


def hourly_distinct(rows: DataFrame, group: str, value: str, time: str) -> DataFrame:
    """``group, hour, sketch``: the distinct values of each hour; ``hour`` counts from 1970 in UTC."""
    hour = F.floor(F.unix_micros(time) / F.lit(HOUR))
    return rows.groupBy(group, hour.alias("hour")).agg(F.hll_sketch_agg(value, SKETCH_SIZE).alias("sketch"))


def _hour_number(time: dt.datetime) -> int:
    aware = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    seconds = aware.timestamp()
    if seconds % 3600:
        raise ValueError(f"not a whole hour: {time}")
    return int(seconds // 3600)


def distinct_in_period(
    sketches: DataFrame, group: str, name: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """``group`` and ``name``, the estimated distinct values from ``start`` until before ``end``, whole hours both."""
    if start is not None:
        sketches = sketches.filter(F.col("hour") >= _hour_number(start))
    if end is not None:
        sketches = sketches.filter(F.col("hour") < _hour_number(end))
    merged = sketches.groupBy(group).agg(F.hll_union_agg("sketch").alias("_all"))
    return merged.select(group, F.hll_sketch_estimate("_all").alias(name))


def counters_for(error: float) -> int:
    """Counters that keep every count of :func:`reduce_counts` within ``error`` times all occurrences."""
    return math.ceil(1 / error)


def reduce_counts(counts: DataFrame, counters: int, word: str = "word", count: str = "count") -> DataFrame:
    """Keep at most ``counters`` words, each count lowered by that of the first word left out.

    Every unit taken off a count is also taken off at least ``counters`` others, so however often
    counts are added up and reduced again, no word loses more than 1 / (counters + 1) of all
    occurrences.
    """
    top = counts.select(count).orderBy(F.desc(count)).limit(counters + 1)
    n, least = top.agg(F.count(F.lit(1)), F.min(count)).first()
    off = least if n > counters else 0
    return counts.filter(F.col(count) > off).select(word, (F.col(count) - off).alias(count))
