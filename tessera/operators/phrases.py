"""A stored word index that answers phrases, and counts of neighbouring words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tokens import delimiter_tokens
from tessera.operators.ordering import sum_before

#: Folders that the index is split into by word; a phrase reads only those of its words.
BUCKETS = 64
INDEX_SCHEMA = "word string, work_id long, place long, line_id long, pos int, bucket int"


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_places(lines: DataFrame) -> DataFrame:
    """``word, work_id, place, line_id, pos``: every word with its place in the line and in the whole work, both from 1."""
    words = lines.select("work_id", "line_id", delimiter_tokens("line").alias("_words")).filter(F.size("_words") > 0)
    numbered = sum_before(words.withColumn("_n", F.size("_words")), "work_id", "line_id", "_n", "_before")
    single = numbered.select("work_id", "line_id", "_before", F.posexplode("_words").alias("_at", "word"))
    return single.select(
        "word", "work_id", (F.col("_before") + F.col("_at") + 1).cast("long").alias("place"), "line_id", (F.col("_at") + 1).alias("pos")
    )


def write_word_index(lines: DataFrame, folder: str) -> None:
    """Store :func:`word_places` in the new ``folder``, split by word and sorted inside.

    Ranges of (word, place) are spread over the tasks, so a very common word fills several files.
    """
    places = word_places(lines).withColumn("bucket", _bucket(F.col("word")))
    ranged = places.repartitionByRange("bucket", "word", "work_id", "place").sortWithinPartitions("bucket", "word", "work_id", "place")
    ranged.write.mode("errorifexists").partitionBy("bucket").parquet(folder)


def find_phrase(spark: SparkSession, folder: str, phrase: str) -> DataFrame:
    """``work_id, line_id, pos, last_line_id`` wherever the words of ``phrase`` follow each other in a work.

    Reads only the index, and of it only the phrase's words. Each of their places tells where the
    phrase would begin; it does where all its words agree, so a place is looked at once and no
    two words are joined. A phrase without words occurs nowhere.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(folder)
    phrase_words = spark.range(1).select(F.posexplode(delimiter_tokens(F.lit(phrase))).alias("nth", "word"), _bucket(F.col("word")).alias("bucket"))
    wanted: dict[str, list[int]] = {}
    buckets = set()
    for nth, word, bucket in phrase_words.collect():
        wanted.setdefault(word, []).append(nth)
        buckets.add(bucket)
    read = index.filter(F.col("bucket").isin(list(buckets)) & F.col("word").isin(list(wanted)))
    offsets = F.lit(None).cast("array<int>")
    for word, places in wanted.items():
        offsets = F.when(F.col("word") == word, F.array(*map(F.lit, places))).otherwise(offsets)
    begins = read.select("work_id", "place", "line_id", "pos", F.explode(offsets).alias("nth"))
    found = begins.groupBy("work_id", (F.col("place") - F.col("nth")).alias("begin")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("place", "line_id", "pos")).alias("_first"), F.max(F.struct("place", "line_id")).alias("_last")
    )
    whole = found.filter(F.col("_n") == sum(map(len, wanted.values())))
    return whole.select("work_id", F.col("_first.line_id").alias("line_id"), F.col("_first.pos").alias("pos"), F.col("_last.line_id").alias("last_line_id"))


def word_pairs(lines: DataFrame) -> DataFrame:
    """``first, second, count, lift`` of words that directly follow each other in a line.

    ``lift`` compares the count with what chance would give: ``count * pairs / (pairs with this
    first word * pairs with this second word)``.
    """
    words = lines.select(delimiter_tokens("line").alias("_words")).filter(F.size("_words") > 1)
    seconds = F.slice("_words", 2, F.size("_words") - 1)
    firsts = F.slice("_words", 1, F.size("_words") - 1)
    pairs = words.select(F.explode(F.arrays_zip(firsts.alias("first"), seconds.alias("second"))).alias("pair")).select("pair.first", "pair.second")
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    begin = counts.groupBy("first").agg(F.sum("count").alias("_begin"))
    end = counts.groupBy("second").agg(F.sum("count").alias("_end"))
    chance = F.col("_begin").cast("double") * F.col("_end") / F.lit(float(total))
    return counts.join(begin, "first").join(end, "second").select("first", "second", "count", (F.col("count") / chance).alias("lift"))
