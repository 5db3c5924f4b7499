"""Jobs over key-value maps: a snapshot, a week of writes and a set of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import keyed
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_snapshot", ["map_name", "k", "v", "written_ts"])


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_puts", ["put_id", "map_name", "k", "v", "put_ts"])


def _gets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_gets", ["get_id", "map_name", "k"])


def kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``get_id, map_name, k, v``: every lookup answered from the snapshot, null on a miss."""
    return keyed.lookup(_gets(spark, data_dir), _snapshot(spark, data_dir)).select("get_id", "map_name", "k", "v")


KV_LOOKUP_SQL = """
SELECT g.get_id, g.map_name, g.k, s.v FROM kv_gets g LEFT JOIN kv_snapshot s ON g.map_name = s.map_name AND g.k = s.k
"""


def kv_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The merged map state, one row per key, written as a table and read back.

    Columns ``map_name, k, v, updated_ts, source``; the table goes to ``<run>``.
    """
    run = new_run_dir(spark, "kv_state", output_dir)
    keyed.upsert_state(_snapshot(spark, data_dir), _puts(spark, data_dir)).write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)


KV_UPSERT_SQL = """
WITH w AS (
  SELECT map_name, k, v, written_ts AS ts, 0 AS prio, NULL::BIGINT AS put_id, 'snapshot' AS source FROM kv_snapshot
  UNION ALL
  SELECT map_name, k, v, put_ts, 1, put_id, 'put' FROM kv_puts)
SELECT map_name, k, arg_max(v, (prio, ts, put_id)) AS v, arg_max(ts, (prio, ts, put_id)) AS updated_ts,
       arg_max(source, (prio, ts, put_id)) AS source
FROM w GROUP BY map_name, k
"""


def kv_put_get_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all writes, store the merged state (``<run>/state``) and answer every lookup from it."""
    run = new_run_dir(spark, "kv_put_get", output_dir)
    state = keyed.upsert_state(_snapshot(spark, data_dir), _puts(spark, data_dir))
    state.write.mode("errorifexists").parquet(f"{run}/state")
    stored = spark.read.parquet(f"{run}/state")
    return keyed.lookup(_gets(spark, data_dir), stored).select("get_id", "map_name", "k", "v")


KV_PUT_GET_SQL = f"""
WITH st AS ({KV_UPSERT_SQL})
SELECT g.get_id, g.map_name, g.k, st.v FROM kv_gets g LEFT JOIN st ON g.map_name = st.map_name AND g.k = st.k
"""


def kv_history_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every value each key has held with its time span, written as a table (``<run>``) and read back."""
    run = new_run_dir(spark, "kv_history", output_dir)
    keyed.history(_snapshot(spark, data_dir), _puts(spark, data_dir)).write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)


KV_HISTORY_SQL = """
WITH w AS (
  SELECT map_name, k, v, written_ts AS ts, 0 AS prio, NULL::BIGINT AS put_id FROM kv_snapshot
  UNION ALL
  SELECT DISTINCT map_name, k, v, put_ts, 1, put_id FROM kv_puts)
SELECT map_name, k, row_number() OVER o AS version, v, ts AS valid_from, lead(ts) OVER o AS valid_to
FROM w WINDOW o AS (PARTITION BY map_name, k ORDER BY prio, ts, put_id)
"""
