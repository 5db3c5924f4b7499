"""Mixing sources to target weights, with DataFrame operations only.

Every document gets a hash-random key. Keys are cut into ranges, so the words taken before
any document of its source are a sum over whole ranges plus a running sum inside one range,
and no task ever holds a whole source. A source is cut exactly where its budget ends; one
whose budget exceeds its size is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Leading bits of the random key that name a range: 65,536 ranges a source.
RANGE_BITS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size
    by weight. A target stops at ``most_repeats`` times its source, and the excess is shared
    out again: in order of size per weight, the capped sources come first, and the rest get
    one common number of words per unit of weight. The windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weight = F.get(F.lit([float(w) for w in weights]), turn)
    full = most_repeats * F.col("source_size").cast("double")
    ranked = sizes.withColumn("weight", weight).withColumn("full_at", full / F.col("weight"))
    by_full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, onward = by_full.rowsBetween(Window.unboundedPreceding, -1), by_full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.when(F.col("level") <= F.col("full_at"), F.col("level"))
    common = F.min_by(fits, F.when(fits.isNotNull(), F.struct("full_at", "level"))).over(everything)
    target = F.least(full, F.coalesce(common, F.col("full_at")) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: int = 3,
    seed: int = 0,
    whole_documents: bool = False,
    text_col: str = "text",
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add how many words of each document the mix takes.

    New columns: ``size`` (words; a null text has none), ``source_size``, ``target`` (words the
    mix wants of the source) and ``taken`` (words taken, repeats counted). The document at the
    cut gives only the words that still fit; with ``whole_documents`` it is taken whole if at
    least half of it fits. The choice depends on ``seed`` and the ids, not on the partitions.
    Rows repeating an id count separately. A null source is a source of its own; an empty
    table gives an empty result; columns named like a new one are replaced.
    """
    key = F.xxhash64(F.lit(seed), docs[id_col])
    part = F.shiftrightunsigned(key, 64 - RANGE_BITS).cast("int")
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    named, name = docs[source_col].isNotNull(), F.coalesce(docs[source_col], F.lit(""))
    keyed = docs.withColumns({"size": size, "__key": key, "__part": part, "__named": named, "__name": name})

    ranges = keyed.groupBy("__named", "__name", "__part").agg(F.sum("size").alias("words"))
    ranges = stored(ranges, "source-ranges")
    source = F.when(F.col("__named"), F.col("__name")).alias("source")
    sizes = ranges.groupBy(source).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats).select(
        F.col("source").isNotNull().alias("__named"), F.coalesce("source", F.lit("")).alias("__name"), "source_size", "target"
    )
    lower = Window.partitionBy("__named", "__name").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("__named", "__name", "__part", F.coalesce(F.sum("words").over(lower), F.lit(0)).alias("__offset"))
    offsets = offsets.join(targets, ["__named", "__name"])

    inside = (
        Window.partitionBy("__named", "__name", "__part")
        .orderBy("__key", id_col, "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = keyed.withColumn("__until", F.sum("size").over(inside)).drop("source_size", "target", "taken")
    placed = summed.join(offsets, ["__named", "__name", "__part"])
    until = F.col("__offset") + F.col("__until")
    return placed.withColumn("taken", _taken(until, whole_documents)).drop(
        "__named", "__name", "__part", "__key", "__until", "__offset"
    )


def _taken(until: Column, whole_documents: bool) -> Column:
    """Words taken of a document that ends ``until`` words into its source."""
    size, total = F.col("size"), F.greatest(F.col("source_size"), F.lit(1))
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / total).cast("long")
    fits = F.least(F.greatest(budget - epochs * total - (until - size), F.lit(0)), size)
    last = F.when(2 * fits >= size, size).otherwise(0) if whole_documents else fits
    return (epochs * size + last).cast("long")


def repeat_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per epoch that takes a document, with its text.

    Expects the columns of :func:`mix_sources`. ``epoch`` counts from 0; documents of which
    nothing is taken go, and one that is cut keeps its first words, joined by blanks.
    """
    size = F.greatest(F.col("size"), F.lit(1))
    times = F.ceil(F.col("taken") / size).cast("int")
    rows = mixed.filter("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
    left = (F.col("taken") - F.col("epoch") * size).cast("int")
    part = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), F.lit(1), left), " ")
    return rows.withColumn(text_col, F.when(left >= size, F.col(text_col)).otherwise(part))
