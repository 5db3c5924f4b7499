"""Global and per-group orderings.

* :func:`range_sorted` lays rows out in ``n`` non-overlapping, internally sorted
  ranges, the layout of a total-order sort.
* :func:`with_global_position` numbers rows 1..N in sorted order without moving all
  rows to one task: it buckets rows by quantiles of the leading key, turns bucket
  sizes into offsets (one row per bucket) and numbers rows inside each bucket.
* :func:`secondary_sort` puts every group in one partition, sorted inside.
* :func:`prefix_max_before` gives, for each row, the maximum of a value over all rows
  that come strictly earlier, using buckets of the ordering column instead of a
  window over the whole table.
* :func:`last_known`, :func:`sum_before` and :func:`number_versions` look along the rows of each
  group; large groups are cut at quantiles of the ordering column and spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(
    df: DataFrame,
    order: Sequence[str | Column],
    partitions: int | None = None,
    range_keys: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Range-partition on ``range_keys`` (default ``order``) and sort each range by ``order``.

    Equal range keys always share a partition, so ranges of the range keys never
    overlap between partitions.
    """
    n = partitions or default_partitions(df)
    keys = _cols(range_keys if range_keys is not None else order)
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*_cols(order))


def _bucket_of(key: Column, bounds: list[float]) -> Column:
    """Number of ``bounds`` at or below ``key``, as a balanced tree of comparisons."""

    def pick(lo: int, hi: int) -> Column:
        # Answer lies in [lo, hi]; bounds[lo:hi] decide it.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= F.lit(bounds[mid]), pick(mid + 1, hi)).otherwise(pick(lo, mid))

    return pick(0, len(bounds))


def quantile_bucket(df: DataFrame, order: str, buckets: int | None = None) -> Column:
    """Number of the range of ``order`` a row falls in, cut at approximate quantiles.

    There are at most ``buckets`` ranges, by default four per shuffle partition, however
    sparse the values are; only their bounds come to the driver.
    """
    n = buckets or 4 * default_partitions(df)
    bounds = sorted(set(df.stat.approxQuantile(order, [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    return _bucket_of(F.col(order), bounds)


def _range_bounds(df: DataFrame, key: str, ranges: int) -> list[float]:
    """Up to ``ranges - 1`` numbers that cut ``key`` into ranges, none of them empty.

    The cuts are approximate quantiles of the rows. Where one value holds so many rows that
    quantiles coincide, quantiles of the distinct values make up for them.
    """
    if ranges < 2:
        return []
    probabilities = [i / ranges for i in range(ranges)]
    found = df.stat.approxQuantile(key, probabilities, 0.001)
    lowest, bounds = min(found, default=None), set(found[1:])
    bounds.discard(lowest)
    if found and len(bounds) < ranges - 1:
        # Several cuts for every one that is missing, as some fall on values cut already.
        finer = [i / (4 * ranges) for i in range(1, 4 * ranges + 1)]
        others = set(df.select(key).distinct().stat.approxQuantile(key, finer, 0.0001)) - bounds - {lowest}
        missing = min(ranges - 1 - len(bounds), len(others))
        others = sorted(others)
        bounds |= {others[len(others) * i // missing] for i in range(missing)}
    return sorted(bounds)


def with_global_position(
    df: DataFrame,
    leading_key: Column,
    order: Sequence[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Rows laid out in non-overlapping sorted ranges, with ``name`` = 1-based position.

    ``leading_key`` is a numeric column that ascends with ``order`` (for example
    ``-count`` for a descending count, or ``unix_micros(ts)``); ``order`` is the full
    sort order. Approximate quantiles of the leading key (``partitions - 1`` numbers
    on the driver) split rows into buckets by a pure function of the key, so every
    pass over the input assigns the same bucket. Bucket sizes come from a partial
    aggregation (one row per bucket, broadcast as offsets); every bucket becomes one
    partition and numbered by a window inside each bucket, which reuses that
    partitioning and sort. Rows with equal leading keys share a bucket, so the ranges
    of the leading key never overlap between partitions. There are ``partitions`` of them
    unless the leading key has fewer different values.
    """
    n = partitions or default_partitions(df)
    keyed = df.withColumn("_key", leading_key)
    bounds = _range_bounds(keyed, "_key", n)
    bucketed = keyed.withColumn("_bucket", _bucket_of(F.col("_key"), bounds)).drop("_key")
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most ``partitions`` rows: one per bucket.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    laid_out = bucketed.repartitionById(len(bounds) + 1, F.col("_bucket")).sortWithinPartitions("_bucket", *_cols(order))
    within = Window.partitionBy("_bucket").orderBy(*_cols(order))
    numbered = laid_out.withColumn("_n", F.row_number().over(within)).join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_n")).cast("long")).drop("_bucket", "_n", "_offset")


def secondary_sort(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], partitions: int | None = None
) -> DataFrame:
    """Hash-partition on ``group`` and sort each partition by ``group`` then ``order``.

    Every group lies wholly in one partition; a later window or aggregate on
    ``group`` reuses this partitioning and ordering without another shuffle.
    """
    n = partitions or default_partitions(df)
    return df.repartition(n, *_cols(group)).sortWithinPartitions(*_cols(group), *_cols(order))


def sorted_group_values(
    df: DataFrame, group: Sequence[str], value: str, sep: str | None = None, name: str = "values", many_equal: bool = True
) -> DataFrame:
    """One row per group with its values in ascending order, duplicates kept.

    With ``sep`` the values are joined into one string, with no trailing separator. With
    ``many_equal`` equal values are counted first, so that large groups shuffle distinct values;
    small groups are faster without. Nulls are left out, and a group of only nulls gives no row.
    """
    if not many_equal:
        values = F.sort_array(F.collect_list(value))
        joined = values if sep is None else F.array_join(values.cast("array<string>"), sep)
        return df.filter(F.col(value).isNotNull()).groupBy(*group).agg(joined.alias(name))
    counted = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).cast("int").alias("_times"))
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("value"), "_times")))
    values = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["value"], p["_times"])))
    if sep is not None:
        values = F.array_join(values.cast("array<string>"), sep)
    return counted.groupBy(*group).agg(values.alias(name))


def prefix_max_before(
    df: DataFrame,
    order: str,
    value: str,
    name: str = "front",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows whose integer ``order`` is strictly smaller.

    Rows are split at quantiles of ``order`` into at most ``buckets`` ranges, by default
    four per shuffle partition, however sparse the ids are. A window inside each bucket
    gives the running maximum of earlier rows; the maxima of earlier buckets, one row per
    bucket, are combined in a small window and broadcast back. The first row overall gets
    null.
    """
    with_bucket = df.withColumn("_bucket", quantile_bucket(df, order, buckets))
    within = Window.partitionBy("_bucket").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    local = with_bucket.withColumn("_local", F.max(value).over(within))
    # One row per bucket: the per-bucket maxima and their running maximum.
    bucket_max = with_bucket.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carried), "_bucket")
    return joined.withColumn(name, F.greatest(F.col("_local"), F.col("_carry"))).drop("_bucket", "_local", "_carry")


def last_known(
    df: DataFrame, group: str, order: str, value: str, name: str, include_current: bool = True, buckets: int | None = None
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the row's group, null if there is none yet.

    Looks at the rows of smaller ``order``, a unique number, and with ``include_current`` at
    the row itself. Each range of ``order`` is filled on its own; what a group's earlier ranges
    end with comes from one row per group and range.
    """
    cut = df.withColumn("_bucket", quantile_bucket(df, order, buckets))
    until = Window.currentRow if include_current else -1
    within = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, until)
    local = cut.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    known_at = F.when(F.col(value).isNotNull(), F.col(order))
    ends = cut.groupBy(group, "_bucket").agg(F.max_by(value, known_at).alias("_end"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(group, "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    joined = local.join(carried, [group, "_bucket"])
    return joined.withColumn(name, F.coalesce("_local", "_carry")).drop("_bucket", "_local", "_carry")


def sum_before(df: DataFrame, group: str, order: str, value: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows of smaller ``order``, a unique number; 0 for the first.

    Ranges of ``order`` are summed on their own, and one row per group and range carries the sum
    of the ranges before.
    """
    cut = df.withColumn("_bucket", quantile_bucket(df, order, buckets))
    earlier = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(group, "_bucket").agg(F.sum(value).alias("_size"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_carry"))
    local = cut.withColumn("_local", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    joined = local.join(carried, [group, "_bucket"])
    return joined.withColumn(name, F.col("_local") + F.col("_carry")).drop("_bucket", "_local", "_carry")


def number_versions(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], start: str) -> DataFrame:
    """Add ``version``, 1, 2, ... along ``order`` in each group, and ``next_start``, the next row's ``start``.

    ``bucket`` ascends with ``order`` and cuts large groups: rows are numbered inside (group,
    bucket), and one row per such part carries the sizes before it and the start after it.
    """
    within = Window.partitionBy(*group, bucket).orderBy(*order)
    local = df.withColumn("_n", F.row_number().over(within)).withColumn("_next", F.lead(start).over(within))
    first = F.min_by(start, F.struct(*order))
    parts = df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_size"), first.alias("_first"))
    along = Window.partitionBy(*group).orderBy(bucket)
    before = F.coalesce(F.sum("_size").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parts.select(*group, bucket, before.alias("_before"), F.lead("_first").over(along).alias("_after"))
    joined = local.join(placed, [*group, bucket])
    return (
        joined.withColumn("version", (F.col("_before") + F.col("_n")).cast("long"))
        .withColumn("next_start", F.coalesce("_next", "_after"))
        .drop("_n", "_next", "_before", "_after")
    )
