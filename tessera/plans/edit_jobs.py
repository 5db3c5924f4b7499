"""Batch jobs over the wiki edit feed (``edit_events``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ordering, sketches, timeline
from tessera.session import new_run_dir
from tessera.sources.tables import read_table

EDIT_COLUMNS = ["event_id", "ts", "user_name", "page_title", "summary", "byte_diff"]


def total_order_sort_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Every stored edit with ``seq``, its 1-based position by ``(ts, event_id)``.

    Rows are range-partitioned on event time into at most ``partitions`` files whose
    ``(ts, event_id)`` ranges do not overlap and are sorted inside; identical repeated
    rows share a key and sit next to each other. Written to ``<run>`` and returned
    from there.
    """
    run = new_run_dir(spark, "sorted_edits", output_dir)
    edits = read_table(spark, data_dir, "edit_events", EDIT_COLUMNS)
    order = [F.col("ts"), F.col("event_id")]
    numbered = ordering.with_global_position(edits, F.unix_micros("ts"), order, "seq", partitions)
    numbered.select("seq", *EDIT_COLUMNS).write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)


TOTAL_ORDER_SORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, event_id) AS BIGINT) AS seq, event_id, ts, user_name, page_title, summary, byte_diff
FROM edit_events
"""


def late_edit_report(spark: SparkSession, data_dir: str, allowed_lateness_seconds: float = 60.0) -> DataFrame:
    """Edits whose event time lags the latest earlier-arrived event time by more than allowed.

    Arrival order is ``event_id``. The running maximum of ``ts`` over earlier
    arrivals is computed per bucket of ``event_id`` plus a carried maximum of the
    earlier buckets, so no step holds the whole feed in one task. Repeated
    deliveries give one row: ``event_id, ts, user_name, lag_seconds``.
    """
    edits = read_table(spark, data_dir, "edit_events", ["event_id", "ts", "user_name"])
    fronted = ordering.prefix_max_before(edits, "event_id", "ts", name="front")
    lag = (F.unix_micros(F.col("front")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    late = fronted.withColumn("lag_seconds", lag).filter(F.col("lag_seconds") > F.lit(float(allowed_lateness_seconds)))
    return late.select("event_id", "ts", "user_name", "lag_seconds").dropDuplicates(["event_id"])


LATE_EDIT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT event_id, ts, user_name FROM edit_events),
f AS (SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front FROM d)
SELECT event_id, ts, user_name, (epoch_us(front) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM f WHERE (epoch_us(front) - epoch_us(ts)) / 1000000.0 > 60
"""


def distinct_edits(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Every edit once, however often it was delivered."""
    return read_table(spark, data_dir, "edit_events", ["event_id", *columns]).dropDuplicates(["event_id"])


def contested_pages_job(spark: SparkSession, data_dir: str, gap_seconds: float = 60.0) -> DataFrame:
    """``page_title, clashes, edits``: how often different users edit a page at nearly the same time.

    A clash is a pair of edits by different users at most ``gap_seconds`` apart; ``edits`` are the
    different edits in such pairs. Edits without a user are left out.
    """
    edits = distinct_edits(spark, data_dir, ["page_title", "user_name", "ts"]).filter("user_name is not null")
    return timeline.clashes(edits, "page_title", "user_name", "ts", gap_seconds)


CONTESTED_PAGES_SQL = """
WITH e AS (SELECT DISTINCT event_id, page_title, user_name, ts FROM edit_events WHERE user_name IS NOT NULL),
p AS (SELECT a.page_title, a.event_id AS one, b.event_id AS two FROM e a JOIN e b
      ON a.page_title = b.page_title AND a.user_name <> b.user_name AND a.event_id < b.event_id
      AND b.ts BETWEEN a.ts - INTERVAL 60 SECOND AND a.ts + INTERVAL 60 SECOND)
SELECT page_title, count(*) // 2 AS clashes, count(DISTINCT edit) AS edits
FROM (SELECT page_title, unnest([one, two]) AS edit FROM p) GROUP BY page_title
"""


def edit_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``level, day, user_name, edits, net_bytes, pages`` per day and user, per day, per user and in total.

    Edits without a user count as those of one more user, whose name is null. Days are UTC. The
    edits are first summed per day, user and page, so every level works on those sums, and
    the pages of a level are its rows.
    """
    edits = distinct_edits(spark, data_dir, ["ts", "user_name", "page_title", "byte_diff"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    figures = [F.sum("edits").alias("edits"), F.sum("net_bytes").alias("net_bytes")]
    rows = edits.select(day.alias("day"), "user_name", "page_title", F.lit(1).alias("edits"), F.col("byte_diff").alias("net_bytes"))
    per_page = rows.groupBy("day", "user_name", "page_title").agg(*figures)
    keys = ["day", "user_name", "page_title"]
    # A page has one row per day and user, so that level counts rows; the others have to merge pages first.
    sets = [["day", "user_name"], ["day", "page_title"], ["user_name", "page_title"], ["page_title"]]
    # Bit 2 of the grouping id is set where the day is summed up, bit 1 where the user is.
    levels = per_page.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(F.grouping_id().alias("_set"), *figures, F.count(F.lit(1)).alias("_rows"))
    level = F.element_at(F.array(*map(F.lit, ["day_user", "day", "user", "total"])), (F.shiftright("_set", 1) + 1).cast("int"))
    pages = F.when(level == "day_user", F.col("_rows")).otherwise(F.lit(1))
    counted = levels.select(level.alias("level"), "day", "user_name", "edits", "net_bytes", pages.alias("pages"))
    # Without any edit there is still a total, of zeros.
    nothing = spark.sql("SELECT 'total' AS level, CAST(NULL AS DATE) AS day, CAST(NULL AS STRING) AS user_name, 0L AS edits, 0L AS net_bytes, 0 AS pages")
    return counted.unionByName(nothing).groupBy("level", "day", "user_name").agg(*figures, F.sum("pages").alias("pages"))


EDIT_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT event_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_name, page_title, byte_diff FROM edit_events)
SELECT ['day_user', 'day', 'user', 'total'][grouping(day, user_name) + 1] AS level, day, user_name, count(*) AS edits,
       CAST(coalesce(sum(byte_diff), 0) AS BIGINT) AS net_bytes, count(DISTINCT page_title) AS pages
FROM e GROUP BY GROUPING SETS ((day, user_name), (day), (user_name), ())
"""


def store_page_editors(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store a small summary of each page's editors for every hour with an edit, in the new ``folder``."""
    edits = read_table(spark, data_dir, "edit_events", ["page_title", "user_name", "ts"]).filter("user_name is not null")
    sketches.hourly_distinct(edits, "page_title", "user_name", "ts").write.mode("errorifexists").parquet(folder)


def page_editors(spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """``page_title, editors``: about how many users edited each page from ``start`` until before ``end``.

    Reads only the summaries in ``folder``. Both times are whole hours, in UTC unless they carry
    a time zone; without them the period is open.
    """
    return sketches.distinct_in_period(spark.read.parquet(folder), "page_title", "editors", start, end)


def page_editors_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Store hourly summaries of the editors of every page and estimate the editors in a period from them."""
    folder = new_run_dir(spark, "page_editors", output_dir)
    store_page_editors(spark, data_dir, folder)
    return page_editors(spark, folder, start, end)
