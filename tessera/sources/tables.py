"""Reading the raw input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import input_root, table_path


def read_table(spark: SparkSession, data_dir: str | None, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; selecting columns lets the scan prune the rest.

    Without ``data_dir`` the folder is the setting ``spark.tessera.inputRoot``.
    """
    df = spark.read.parquet(table_path(data_dir or input_root(spark), name))
    return df.select(*columns) if columns else df
