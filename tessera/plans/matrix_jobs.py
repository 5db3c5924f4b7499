"""Jobs over a sparse matrix and vector stored as tagged text (``matrix_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import linalg, records
from tessera.session import new_run_dir
from tessera.sources.tables import read_table
from tessera.sources.text import parse_tab_pair, read_text_values, write_kv_text


def parse_matrix_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, kind, i, j, value`` for every matrix cell and vector entry line."""
    return records.matrix_vector_entries(read_table(spark, data_dir, "matrix_lines", ["line_id", "line"]))


_PARSED_SQL = r"""
  SELECT line_id, upper(f[1]) AS kind, len(f) AS n,
         TRY_CAST(CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN f[2] END AS BIGINT) AS a,
         TRY_CAST(CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN f[3] END AS BIGINT) AS b,
         TRY_CAST(CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN f[4] END AS BIGINT) AS c
  FROM (SELECT line_id, string_split_regex(trim(line, ' '), ' *, *') AS f FROM matrix_lines)
"""
_ENTRIES_SQL = f"""
  SELECT line_id, kind,
         CASE WHEN kind = 'M' THEN a END AS i,
         CASE WHEN kind = 'M' THEN b ELSE a END AS j,
         CASE WHEN kind = 'M' THEN c ELSE b END AS value
  FROM ({_PARSED_SQL})
  WHERE (kind = 'M' AND n = 4 AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL)
     OR (kind = 'V' AND n = 3 AND a IS NOT NULL AND b IS NOT NULL)
"""
PARSE_MATRIX_VECTOR_SQL = f"SELECT * FROM ({_ENTRIES_SQL})"


def cell_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """``i, j, product``: summed cells times the summed vector entry of their column.

    The tagged lines are read and parsed once for both the cells and the vector.
    """
    return linalg.cell_products_from_entries(parse_matrix_vector(spark, data_dir))


CELL_PRODUCTS_SQL = f"""
WITH e AS ({_ENTRIES_SQL}),
m AS (SELECT i, j, sum(value) AS value FROM e WHERE kind = 'M' GROUP BY i, j),
v AS (SELECT j, sum(value) AS value FROM e WHERE kind = 'V' GROUP BY j)
SELECT m.i, m.j, CAST(m.value * v.value AS BIGINT) AS product FROM m JOIN v USING (j)
"""


def matvec_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, partitions: int = 4) -> DataFrame:
    """Matrix times vector from one tagged text table.

    Writes the per-cell products (``<run>/products``, Parquet) and then the row sums
    as ``i<TAB>y`` text (``<run>/added``); returns the sums read back.
    """
    run = new_run_dir(spark, "mvm", output_dir)
    cell_products(spark, data_dir).write.mode("errorifexists").parquet(f"{run}/products")
    sums = linalg.matvec(spark.read.parquet(f"{run}/products"))
    write_kv_text(sums, f"{run}/added", "i", "y", partitions)
    return parse_tab_pair(read_text_values(spark, f"{run}/added"), "i", "y", "long", "long", last_tab=False)


MATVEC_SQL = f"""
SELECT i, CAST(sum(product) AS BIGINT) AS y FROM ({CELL_PRODUCTS_SQL}) GROUP BY i
"""


def gram_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``j, k, value``: products of all pairs of matrix columns, as a least-squares fit needs them."""
    entries = parse_matrix_vector(spark, data_dir)
    return linalg.gram_matrix(entries.filter("kind = 'M'").select("i", "j", "value"))


GRAM_MATRIX_SQL = f"""
WITH m AS (SELECT i, j, sum(value) AS value FROM ({_ENTRIES_SQL}) WHERE kind = 'M' GROUP BY i, j)
SELECT a.j, b.j AS k, CAST(sum(a.value * b.value) AS BIGINT) AS value FROM m a JOIN m b USING (i) GROUP BY a.j, b.j
"""
