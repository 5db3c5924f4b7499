"""Jobs over paired measurements (``observations``) and sampling estimates over edits."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import hashing
from tessera.operators import stats
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def _observations(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "observations", list(cols))


def pearson_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pearson correlation of x and y over all complete pairs, with its inputs.

    One pass computes everything; the means (``<run>/means``), moment sums
    (``<run>/moments``) and coefficient (``<run>/corr``) are written as separate
    outputs. Returns ``n, mean_x, mean_y, r`` read back from ``<run>/corr``.
    """
    run = new_run_dir(spark, "pearson", output_dir)
    summary = stats.pearson(_observations(spark, data_dir, "x", "y"), "x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary.select("n", "mean_x", "mean_y").write.mode("errorifexists").parquet(f"{run}/means")
        summary.select("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy").write.mode("errorifexists").parquet(f"{run}/moments")
        summary.select("n", "mean_x", "mean_y", "r").write.mode("errorifexists").parquet(f"{run}/corr")
    finally:
        summary.unpersist()
    return spark.read.parquet(f"{run}/corr")


_PAIRS = "(SELECT x, y FROM observations WHERE x IS NOT NULL AND y IS NOT NULL)"

# Pearson's r from population covariance and deviations; null when undefined, and
# only a defined value is clamped to [-1, 1].
_CLAMP = "CASE WHEN r IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, r)) END"

PEARSON_SQL = f"""
SELECT n, mean_x, mean_y, {_CLAMP} AS r FROM (
  SELECT CAST(count(*) AS BIGINT) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
         CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL
              ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
  FROM {_PAIRS})
"""


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows, ``x`` and ``y``: ``name, n, mean`` of each column on its own."""
    return stats.column_means(_observations(spark, data_dir, "x", "y"), ["x", "y"])


COLUMN_MEANS_SQL = """
SELECT 'x' AS name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean FROM observations
UNION ALL
SELECT 'y' AS name, CAST(count(y) AS BIGINT) AS n, avg(y) AS mean FROM observations
"""


def moment_sums_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: ``n`` complete pairs and their first and second moment sums."""
    return stats.moment_sums(_observations(spark, data_dir, "series", "x", "y"), "x", "y", by=("series",))


MOMENT_SUMS_BY_SERIES_SQL = """
SELECT series, CAST(count(*) AS BIGINT) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
       sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
FROM observations WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY series
"""


def pearson_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: ``series, n, r``; every series appears, r null when undefined."""
    return stats.pearson(_observations(spark, data_dir, "series", "x", "y"), "x", "y", by=("series",)).select("series", "n", "r")


PEARSON_BY_SERIES_SQL = f"""
SELECT series, n, {_CLAMP} AS r FROM (
  SELECT series, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n,
    CASE
      WHEN stddev_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) = 0
        OR stddev_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) = 0 THEN NULL
      ELSE covar_pop(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
           / (stddev_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
              * stddev_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS r
  FROM observations GROUP BY series)
"""


def regression_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``series, n, slope, intercept``: the straight line that fits the measurements of every series best."""
    return stats.regression(_observations(spark, data_dir, "series", "x", "y"), "x", "y", by=("series",))


REGRESSION_BY_SERIES_SQL = """
WITH p AS (SELECT series, CASE WHEN isfinite(x) AND isfinite(y) THEN x END AS x, CASE WHEN isfinite(x) AND isfinite(y) THEN y END AS y FROM observations)
SELECT series, count(x) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope, CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM p GROUP BY series
"""

# ---------------------------------------------------------------- sampling estimates


def _edits(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "edit_events", list(cols))


def hit_ratio_pi_estimate(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Estimate pi from one pseudo-random unit-square point per stored edit row.

    The point's coordinates are two draws from ``seed`` and ``event_id``, so
    repeated deliveries share a point. Returns ``n, hits, pi_estimate``.
    """
    edits = _edits(spark, data_dir, "event_id")
    x = hashing.uniform(seed, F.col("event_id"), F.lit(0))
    y = hashing.uniform(seed, F.col("event_id"), F.lit(1))
    return stats.hit_ratio(edits, x * x + y * y <= F.lit(1.0), scale=4.0, name="pi_estimate")


def sampled_counter_job(spark: SparkSession, data_dir: str, exponent: int = 3, seed: int = 42) -> DataFrame:
    """One row: ``estimate`` of the stored edit rows from one-in-``2**exponent`` sampling."""
    keep = hashing.keep_one_in_power_of_two(exponent, seed, F.col("event_id"))
    return stats.sampled_count(_edits(spark, data_dir, "event_id"), keep, exponent)


def sampled_count_by_user(spark: SparkSession, data_dir: str, exponent: int = 3, seed: int = 42) -> DataFrame:
    """Per user (null users together): ``user_name, estimate`` from sampled edit rows."""
    keep = hashing.keep_one_in_power_of_two(exponent, seed, F.col("event_id"))
    return stats.sampled_count(_edits(spark, data_dir, "event_id", "user_name"), keep, exponent, by=("user_name",))
