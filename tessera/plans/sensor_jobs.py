"""Jobs over raw daily sensor readings (``sensor_lines``): parsing and secondary sorts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import ordering, records, stats
from tessera.session import new_run_dir, output_root, path_exists
from tessera.sources.tables import read_table
from tessera.sources.text import parse_tab_pair, read_text_values, write_kv_text

READING_COLUMNS = ["line_id", "station_id", "year", "month", "day", "value"]


def _parsed(spark: SparkSession, data_dir: str | None) -> DataFrame:
    return records.sensor_readings(read_table(spark, data_dir, "sensor_lines", ["line_id", "station_id", "line"]))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the valid lines, with ``year_month``; invalid lines are skipped."""
    parsed = _parsed(spark, data_dir).filter("valid")
    return parsed.select(*READING_COLUMNS, records.year_month(F.col("year"), F.col("month")).alias("year_month"))


def parse_sensor_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed readings of the valid lines; invalid lines go to a quarantine output.

    One pass parses every line and writes the result once, partitioned by validity
    (``<run>/parsed``); the invalid part is then copied as ``line_id`` and raw
    ``line`` to ``<run>/quarantine``. Returns the typed readings of the valid part.
    """
    run = new_run_dir(spark, "sensor_records", output_dir)
    _parsed(spark, data_dir).write.mode("errorifexists").partitionBy("valid").parquet(f"{run}/parsed")
    quarantine_schema = "line_id long, line string"
    if path_exists(spark, f"{run}/parsed/valid=false"):
        invalid = spark.read.schema(quarantine_schema).parquet(f"{run}/parsed/valid=false")
    else:
        invalid = spark.createDataFrame([], quarantine_schema)
    invalid.write.mode("errorifexists").parquet(f"{run}/quarantine")
    if not path_exists(spark, f"{run}/parsed/valid=true"):
        return spark.createDataFrame([], "line_id long, station_id long, year int, month int, day int, value long")
    return spark.read.parquet(f"{run}/parsed/valid=true").select(*READING_COLUMNS)


def quarantined_lines(spark: SparkSession, run: str) -> DataFrame:
    """The quarantined lines of a :func:`parse_sensor_records` run folder."""
    return spark.read.parquet(f"{run}/quarantine").select("line_id", "line")


_VALID_SQL = r"""
  SELECT line_id, station_id, CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS month,
         CAST(f[3] AS INTEGER) AS day, CAST(f[4] AS BIGINT) AS value
  FROM (SELECT line_id, station_id, regexp_extract_all(line, '[^, ]+') AS f FROM sensor_lines)
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
    AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY(make_date(CAST(f[1] AS BIGINT), CAST(f[2] AS BIGINT), CAST(f[3] AS BIGINT))) IS NOT NULL
"""

PARSE_SENSOR_RECORDS_SQL = f"SELECT * FROM ({_VALID_SQL})"


def secondary_sort_job(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None, partitions: int = 2
) -> DataFrame:
    """Per calendar month, the readings in ascending order as one space-joined string.

    Malformed lines are written to ``<run>/quarantine``; the months go to
    ``<run>/sorted`` as ``year_month<TAB>readings`` in ``partitions`` files, each month
    wholly in one file. Every run writes a new ``<run>`` folder below ``output_dir``
    (default ``<output root>/secondary_sort``), so earlier results are never removed. The
    lines come from ``data_dir`` (default: the setting ``spark.tessera.inputRoot``).
    Returns the rows read back from ``<run>/sorted``.
    """
    out = new_run_dir(spark, "secosort", output_dir or f"{output_root(spark)}/secondary_sort")
    parsed = _parsed(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.filter(~F.col("valid")).select("line_id", "line").write.mode("errorifexists").parquet(f"{out}/quarantine")
        readings = parsed.filter("valid").select("value", records.year_month(F.col("year"), F.col("month")).alias("year_month"))
        months = ordering.sorted_group_values(readings, ["year_month"], "value", sep=" ", name="readings")
        write_kv_text(months, f"{out}/sorted", "year_month", "readings", partitions)
    finally:
        parsed.unpersist()
    return parse_tab_pair(read_text_values(spark, f"{out}/sorted"), "year_month", "readings", "string", "string", last_tab=False)


SECONDARY_SORT_SQL = f"""
SELECT printf('%04d-%02d', year, month) AS year_month,
       string_agg(CAST(value AS VARCHAR), ' ' ORDER BY value) AS readings
FROM ({_VALID_SQL}) GROUP BY year, month
"""


def sensor_readings_secondary_sorted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """One row per valid reading with ``seq``, its position in its month by value.

    Readings are hash-partitioned by month and sorted by (month, value, line_id); the
    numbering window reuses that partitioning and order, so the job shuffles once.
    The layout is written to ``<run>`` with each month wholly in one file, sorted by
    value, and the rows are returned from there.
    """
    run = new_run_dir(spark, "sensor_secondary_sorted", output_dir)
    readings = valid_readings(spark, data_dir)
    laid_out = ordering.secondary_sort(readings, ["year_month"], ["value", "line_id"], partitions)
    w = Window.partitionBy("year_month").orderBy("value", "line_id")
    numbered = laid_out.withColumn("seq", F.row_number().over(w).cast("long"))
    numbered.select("year_month", "seq", "value", "station_id", "line_id").write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)


SENSOR_READINGS_SECONDARY_SORTED_SQL = f"""
SELECT printf('%04d-%02d', year, month) AS year_month,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY value, line_id) AS BIGINT) AS seq,
       value, station_id, line_id
FROM ({_VALID_SQL})
"""


def station_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: ``readings``, the values in ascending order."""
    readings = valid_readings(spark, data_dir)
    return ordering.sorted_group_values(readings, ["station_id", "year_month"], "value", name="readings", many_equal=False)


STATION_MONTH_VALUES_SQL = f"""
SELECT station_id, printf('%04d-%02d', year, month) AS year_month, list(value ORDER BY value) AS readings
FROM ({_VALID_SQL}) GROUP BY station_id, year, month
"""


def _value_summary(readings: DataFrame, *group: str) -> DataFrame:
    return readings.groupBy(*group).agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def sensor_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: ``readings`` (valid lines), ``min_value``, ``max_value`` and ``mean_value``.

    One aggregation over the valid readings, combined per task before the shuffle;
    repeated lines count each time.
    """
    return _value_summary(valid_readings(spark, data_dir), "year_month")


SENSOR_MONTHLY_SUMMARY_SQL = f"""
SELECT printf('%04d-%02d', year, month) AS year_month, CAST(count(*) AS BIGINT) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ({_VALID_SQL}) GROUP BY year, month
"""


def station_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of :func:`sensor_monthly_summary` for every station and month."""
    return _value_summary(valid_readings(spark, data_dir), "station_id", "year_month")


STATION_MONTHLY_STATS_SQL = f"""
SELECT station_id, printf('%04d-%02d', year, month) AS year_month, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ({_VALID_SQL}) GROUP BY station_id, year, month
"""


def sensor_outliers(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """``line_id, station_id, day, value, low, high``: readings far outside their station's quartiles.

    ``low`` and ``high`` lie ``factor`` times the quartile distance below the lower and above
    the upper quartile of the station's valid readings.
    """
    readings = valid_readings(spark, data_dir)
    fences = stats.quartile_fences(readings, "station_id", "value", factor)
    day = F.make_date("year", "month", "day").alias("day")
    outside = readings.join(fences, "station_id").filter("value < low or value > high")
    return outside.select("line_id", "station_id", day, "value", "low", "high")


SENSOR_OUTLIERS_SQL = f"""
WITH r AS ({_VALID_SQL}),
q AS (SELECT station_id, quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.75) AS q3 FROM r GROUP BY station_id)
SELECT line_id, station_id, make_date(year, month, day) AS day, value, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM r JOIN q USING (station_id) WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""
