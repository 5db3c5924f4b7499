"""A bounded sample of labelled documents for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, row_id: Column, text: Column, label: Column, per_label: int) -> tuple[list[str], list]:
    """The texts and labels of at most ``per_label`` documents of each label.

    The choice follows a hash of the id, so it is random but the same in every run. Only ids
    are ranked; the chosen texts are fetched afterwards. Null texts and labels are left out.

    Of a frequent label, only ids with a low hash are ranked at all. The limit lets about twice as many
    pass as are wanted, so what a task ranks depends on ``per_label`` alone and not on the table.
    """
    labelled = docs.select(row_id.alias("id"), text.alias("text"), label.alias("label")).filter("text is not null and label is not null")
    counts = labelled.groupBy("label").count().collect()
    if not counts:
        return [], []

    def limit(n: int) -> Column:
        """The hash, spread evenly over all 64-bit integers, up to which ids of a label with ``n`` rows pass."""
        share = min((2 * per_label + 50) / n, 1.0)
        return F.lit(min(int(share * 2.0**64), 2**64 - 1) - 2**63).cast("long")

    limits = F.create_map(*[x for label, n in counts for x in (F.lit(label), limit(n))])
    low = labelled.select("id", "label").filter(F.xxhash64("id") <= limits[F.col("label")])
    ranked = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    ids = low.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= per_label)
    chosen = labelled.join(F.broadcast(ids.select("id").distinct()), "id", "left_semi").orderBy("id", "text").toArrow()
    return chosen.column("text").to_pylist(), chosen.column("label").to_pylist()
