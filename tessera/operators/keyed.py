"""Key-value maps as tables: last-write-wins merges and lookups.

A map's state is a table with one row per key. Merging writes is an aggregation
with ``max_by`` over the write order, which Spark combines on the map side, so a hot
key costs one partial row per task; snapshot rows take part with a lower priority,
so no join is needed. Lookups are left joins on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import number_versions, quantile_bucket

KEY = ("map_name", "k")


def upsert_state(snapshot: DataFrame, puts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Merged state: per key the latest put (by ``put_ts``, then ``put_id``), else the snapshot.

    ``snapshot`` has ``key``, ``v`` and ``written_ts``; ``puts`` has ``key``, ``v``,
    ``put_ts`` and ``put_id``. Output: ``key``, ``v``, ``updated_ts`` and
    ``source`` ('put' or 'snapshot'). Any put beats the snapshot.
    """
    snap = snapshot.select(
        *key, "v", F.col("written_ts").alias("ts"), F.lit(0).alias("_prio"), F.lit(None).cast("long").alias("put_id"),
        F.lit("snapshot").alias("source"),
    )
    writes = puts.select(
        *key, "v", F.col("put_ts").alias("ts"), F.lit(1).alias("_prio"), F.col("put_id").cast("long"),
        F.lit("put").alias("source"),
    )
    winner = F.max_by(F.struct("v", "ts", "source"), F.struct("_prio", "ts", "put_id"))
    merged = snap.unionByName(writes).groupBy(*key).agg(winner.alias("_w"))
    return merged.select(*key, F.col("_w.v").alias("v"), F.col("_w.ts").alias("updated_ts"), F.col("_w.source").alias("source"))


def latest_puts(puts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per key, the put with the latest ``put_ts``, ties broken by the larger ``put_id``."""
    winner = F.max_by(F.struct("v", "put_ts", "put_id"), F.struct("put_ts", "put_id"))
    return puts.groupBy(*key).agg(winner.alias("_w")).select(
        *key, F.col("_w.v").alias("v"), F.col("_w.put_ts").alias("put_ts"), F.col("_w.put_id").alias("put_id")
    )


def history(snapshot: DataFrame, puts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Every value a key has held: ``key, version, v, valid_from, valid_to``.

    The snapshot's value comes first, then the puts by ``put_ts`` and ``put_id``, retried ones
    once; ``valid_to`` is null for the last. The writes of a busy key are cut by time.
    """
    writes = puts.dropDuplicates(["put_id"]).select(*key, "v", F.col("put_ts").alias("valid_from"), "put_id")
    period = quantile_bucket(puts.select(F.unix_micros("put_ts").alias("_at")), "_at")
    writes = writes.withColumn("_at", F.unix_micros("valid_from")).withColumn("_period", period).drop("_at")
    first = snapshot.select(
        *key, "v", F.col("written_ts").alias("valid_from"), F.lit(None).cast("long").alias("put_id"), F.lit(-1).alias("_period")
    )
    versions = number_versions(first.unionByName(writes), key, "_period", ["valid_from", "put_id"], "valid_from")
    return versions.select(*key, "version", "v", "valid_from", F.col("next_start").alias("valid_to"))


def lookup(gets: DataFrame, table: DataFrame, key: Sequence[str] = KEY, value: str = "v") -> DataFrame:
    """Every request with the table's value for its key, or null for a miss."""
    return gets.join(table.select(*key, value), list(key), "left")
