"""Sums, means, moment sums and Pearson correlation.

Each statistic is one aggregation, so every task combines its rows before anything
is shuffled and a global result needs a single small final merge. Correlation uses
Spark's streaming covariance and standard deviation, guarded so that an undefined
coefficient is null rather than an error or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_above(values: DataFrame, value: str, threshold: int) -> DataFrame:
    """One row: ``total`` of values strictly above ``threshold`` (null if none)."""
    return values.filter(F.col(value) > F.lit(threshold)).agg(F.sum(value).cast("long").alias("total"))


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``name``, ``n`` (non-null values) and ``mean``."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n_{c}, mean_{c}" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (name, n, mean)").select(
        "name", F.col("n").cast("long").alias("n"), F.col("mean").cast("double").alias("mean")
    )


def complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows where both ``x`` and ``y`` are present."""
    return df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())


def moment_sums(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``sum_x``, ``sum_y``, ``sum_xx``, ``sum_yy``, ``sum_xy`` over complete pairs."""
    pairs = complete_pairs(df, x, y)
    return pairs.groupBy(*by).agg(*_moment_aggs(F.col(x), F.col(y)))


def _moment_aggs(x: Column, y: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.sum(x * x).alias("sum_xx"),
        F.sum(y * y).alias("sum_yy"),
        F.sum(x * y).alias("sum_xy"),
    ]


def guarded_correlation(x: Column, y: Column) -> Column:
    """Pearson's r as an aggregate: null when undefined, clamped to [-1, 1].

    ``covar_pop / (stddev_pop(x) * stddev_pop(y))`` equals the textbook formula on
    moment sums. Merged partial results can leave a constant column a tiny variance, so a
    constant column is recognised by its extremes.
    Rows must already be restricted to complete pairs.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    # greatest and least skip nulls, so the clamp applies to defined values only.
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group (or overall): ``n``, ``mean_x``, ``mean_y``, the moment sums and ``r``.

    Only complete pairs count. With ``by``, every group of ``df`` appears, also one
    whose pairs are all incomplete (``n`` = 0, ``r`` null).
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    px, py = F.when(both, F.col(x)), F.when(both, F.col(y))
    return df.groupBy(*by).agg(
        F.count_if(both).cast("long").alias("n"),
        F.avg(px).alias("mean_x"),
        F.avg(py).alias("mean_y"),
        F.sum(px).alias("sum_x"),
        F.sum(py).alias("sum_y"),
        F.sum(px * px).alias("sum_xx"),
        F.sum(py * py).alias("sum_yy"),
        F.sum(px * py).alias("sum_xy"),
        guarded_correlation(px, py).alias("r"),
    )


def regression(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group ``n``, ``slope`` and ``intercept`` of the least-squares line through its pairs.

    Pairs with a null or a number that is not finite are left out. Both numbers are null
    where no single line fits best: with fewer than two pairs, or where all ``x`` are equal.
    """
    both = F.lit(True)
    for c in (x, y):
        both = both & F.coalesce(~F.isnan(c) & (F.abs(F.col(c)) < float("inf")), F.lit(False))
    px, py = F.when(both, F.col(x)), F.when(both, F.col(y))
    level = F.min(py) == F.max(py)
    slope = F.when(F.min(px) < F.max(px), F.when(level, 0.0).otherwise(F.try_divide(F.covar_pop(px, py), F.var_pop(px))))
    sums = df.groupBy(*by).agg(F.count_if(both).alias("n"), slope.alias("slope"), F.avg(px).alias("_x"), F.when(level, F.min(py)).otherwise(F.avg(py)).alias("_y"))
    return sums.select(*by, "n", "slope", (F.col("_y") - F.col("slope") * F.col("_x")).alias("intercept"))


def sampled_count(
    df: DataFrame, keep: Column, exponent: int, by: Sequence[str] = (), name: str = "estimate"
) -> DataFrame:
    """Count rows kept by the ``keep`` draw and scale by ``2**exponent``.

    Without ``by`` the result is one row (0 for no kept row); with ``by`` only
    groups that kept a row appear. The filter runs before the aggregation.
    """
    scale = F.lit(1 << exponent)
    if not by:
        return df.agg((F.count_if(keep) * scale).cast("long").alias(name))
    return df.filter(keep).groupBy(*by).agg((F.count(F.lit(1)) * scale).cast("long").alias(name))


def hit_ratio(df: DataFrame, hit: Column, scale: float = 1.0, name: str = "ratio") -> DataFrame:
    """One row: ``n`` rows, ``hits`` satisfying ``hit`` and ``scale * hits / n``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"), F.count_if(hit).cast("long").alias("hits")).withColumn(
        name, F.try_divide(F.lit(scale) * F.col("hits"), F.col("n"))
    )


def union_sum(frames: Sequence[DataFrame], key: str, value: str) -> DataFrame:
    """Stack keyed frames (UNION ALL by column name) and sum ``value`` per ``key``.

    Each input is combined on the map side before the shuffle, so stacking adds no
    extra exchange.
    """
    if not frames:
        raise ValueError("union_sum needs at least one frame")
    stacked = frames[0].select(key, value)
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame.select(key, value))
    return stacked.groupBy(key).agg(F.sum(value).alias(value))


def sum_numbers(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row: ``total`` of the space-separated integers of all lines (null if none).

    A token that is not a decimal integer fails the query.
    """
    from tessera.operators.records import space_separated_integers

    values = space_separated_integers(lines, text, keep=())
    return values.agg(F.sum("value").cast("long").alias("total"))


def quartile_fences(df: DataFrame, group: str, value: str, factor: float = 1.5) -> DataFrame:
    """``group, low, high``: exact quartiles widened by ``factor`` times their distance.

    Equal values are counted first, so a large group costs its distinct values. With ``n``
    values in ascending order the quartiles stand at ``(n - 1) / 4`` and ``3 (n - 1) / 4`` from
    the first, interpolated linearly.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_times"))
    of_group = Window.partitionBy(group)
    ranked = counts.select(
        group, "_v", F.sum("_times").over(of_group.orderBy("_v")).alias("_upto"), F.sum("_times").over(of_group).alias("_n")
    )

    def at(place: str) -> Column:
        return F.min(F.when(F.col("_upto") > F.expr(place), F.col("_v")))

    def quartile(k: int) -> Column:
        lower, upper = at(f"({k} * (_n - 1)) div 4"), at(f"({k} * (_n - 1) + 3) div 4")
        return lower + F.max(F.expr(f"({k} * (_n - 1)) % 4")) / 4 * (upper - lower)

    quartiles = ranked.groupBy(group).agg(quartile(1).alias("_q1"), quartile(3).alias("_q3"))
    reach = F.lit(float(factor)) * (F.col("_q3") - F.col("_q1"))
    return quartiles.select(group, (F.col("_q1") - reach).alias("low"), (F.col("_q3") + reach).alias("high"))
