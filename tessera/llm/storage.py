"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_base, run_stamp


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_base(spark)}/tables/{name}-{run_stamp()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """Mark a stored table for broadcast if it takes few bytes on disk; else leave the join to Spark."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(table) if int(str(size)) <= most_bytes else table
