"""Sparse matrix products on ``(i, j, value)`` cells and ``(j, value)`` vector entries.

The matrix-vector product is an equi-join on the column index followed by a sum per row. Cells
sharing a column meet their vector entry in the join instead of being copied; a
column shared by many rows is a skewed join key, which adaptive execution splits,
and a vector small enough at run time is broadcast by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed_cells(cells: DataFrame) -> DataFrame:
    """Cells given more than once summed per ``(i, j)``."""
    return cells.groupBy("i", "j").agg(F.sum("value").cast("long").alias("value"))


def summed_entries(vector: DataFrame) -> DataFrame:
    """Vector entries given more than once summed per ``j``."""
    return vector.groupBy("j").agg(F.sum("value").cast("long").alias("value"))


def cell_products(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """``(i, j, product)`` for every summed cell whose column has a vector entry."""
    m = summed_cells(cells)
    v = summed_entries(vector).withColumnRenamed("value", "entry")
    return m.join(v, "j").select("i", "j", (F.col("value") * F.col("entry")).cast("long").alias("product"))


def matvec(products: DataFrame) -> DataFrame:
    """``(i, y)``: the sum of the cell products of each row."""
    return products.groupBy("i").agg(F.sum("product").cast("long").alias("y"))


def cell_products_from_entries(entries: DataFrame) -> DataFrame:
    """:func:`cell_products` from one frame of tagged ``kind, i, j, value`` entries.

    Cells and vector entries are summed in a single aggregation; the split into the
    two sides filters on an aggregate output, which the optimizer cannot push below
    the aggregation, so both sides reuse one exchange and the input is read once.
    """
    summed = entries.groupBy("kind", "i", "j").agg(
        F.sum("value").cast("long").alias("value"), F.max("kind").alias("_tag")
    )
    cells = summed.filter(F.col("_tag") == "M").select("i", "j", "value")
    vector = summed.filter(F.col("_tag") == "V").select("j", F.col("value").alias("entry"))
    return cells.join(vector, "j").select("i", "j", (F.col("value") * F.col("entry")).cast("long").alias("product"))


def gram_matrix(cells: DataFrame, cells_per_block: int = 2_000) -> DataFrame:
    """``(j, k, value)``: the transposed matrix times the matrix, for all columns that share a row.

    Every pair of cells of a row gives one product, so a long row is the heavy part, not a popular
    column, whose products are summed before the shuffle. The cells of a long row are dealt into
    ``g`` groups, and each of the ``g * g`` blocks of that grid is joined on its own. Only
    products with ``j <= k`` are formed; the rest follows by symmetry.
    """
    summed = summed_cells(cells)
    # Counting values, not rows, keeps the sums needed here too, so both uses share one aggregation.
    lengths = summed.groupBy("i").agg(F.ceil(F.count("value") / F.lit(cells_per_block)).cast("int").alias("_groups"))
    dealt = summed.join(lengths.filter("_groups > 1"), "i", "left").withColumn("_groups", F.coalesce("_groups", F.lit(1)))
    own = F.pmod(F.xxhash64("j"), F.col("_groups")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))
    left = dealt.select("i", "j", F.col("value").alias("_left"), own.alias("_a"), every.alias("_b"))
    right = dealt.select("i", F.col("j").alias("k"), F.col("value").alias("_right"), own.alias("_b"), every.alias("_a"))
    products = left.join(right, ["i", "_a", "_b"]).filter("j <= k")
    upper = products.groupBy("j", "k").agg(F.sum(F.col("_left") * F.col("_right")).cast("long").alias("value"))
    pair, mirrored = F.struct("j", "k"), F.struct(F.col("k").alias("j"), F.col("j").alias("k"))
    # Both halves come from the same rows: a union would form all products once for each.
    pairs = F.explode(F.when(F.col("j") < F.col("k"), F.array(pair, mirrored)).otherwise(F.array(pair)))
    return upper.select(pairs.alias("_pair"), "value").select("_pair.j", "_pair.k", "value")
