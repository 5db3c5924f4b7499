"""Jobs over lines of space-separated integers (``number_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records, stats
from tessera.session import new_run_dir
from tessera.sources.tables import read_table
from tessera.sources.text import parse_tab_pair, read_text_values


def parse_number_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, pos, value``: one typed row per integer; a non-integer fails the job."""
    return records.space_separated_integers(read_table(spark, data_dir, "number_lines", ["line_id", "line"]))


PARSE_NUMBER_TOKENS_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, CAST(token AS BIGINT) AS value FROM (
  SELECT line_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT line_id, regexp_extract_all(line, '[^ ]+') AS toks FROM number_lines))
"""


def number_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``total`` of all integers (null when there is none)."""
    values = records.space_separated_integers(read_table(spark, data_dir, "number_lines", ["line"]), keep=())
    return values.agg(F.sum("value").cast("long").alias("total"))


def number_sum_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sum all integers and write ``sum<TAB>total`` to a new output folder.

    Partial sums are combined in each task, so the final merge sees one row per task.
    Returns the total read back from the written file.
    """
    run = new_run_dir(spark, "sum", output_dir)
    total = number_total(spark, data_dir)
    line = F.concat_ws("\t", F.lit("sum"), F.coalesce(F.col("total").cast("string"), F.lit("")))
    total.select(line.alias("value")).coalesce(1).write.mode("errorifexists").text(run)
    back = parse_tab_pair(read_text_values(spark, run), "name", "total", "string", "string", last_tab=False)
    return back.select(F.when(F.col("total") != "", F.col("total").cast("long")).alias("total"))


NUMBER_SUM_SQL = r"""
SELECT CAST(sum(CAST(t AS BIGINT)) AS BIGINT) AS total
FROM (SELECT unnest(regexp_extract_all(line, '[^ ]+')) AS t FROM number_lines)
"""


def sum_above_job(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """One row: ``total`` of the integers strictly above ``threshold``."""
    values = records.space_separated_integers(read_table(spark, data_dir, "number_lines", ["line"]), keep=())
    return stats.sum_above(values, "value", threshold)


SUM_ABOVE_SQL = r"""
SELECT CAST(sum(v) AS BIGINT) AS total FROM (
  SELECT CAST(unnest(regexp_extract_all(line, '[^ ]+')) AS BIGINT) AS v FROM number_lines) WHERE v > 5
"""
