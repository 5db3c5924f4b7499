"""Text operators: tokenizing, word counts, line filters and speaker statistics.

Tokens come from built-in regular-expression functions and are exploded in the same
stage as the scan; counts use ``groupBy(...).count()``, so Spark combines counts on
the map side before the shuffle and a frequent word costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import hashing
from tessera.functions.tokens import (
    delimiter_tokens,
    speaker_name,
    word_tokens,
    word_tokens_keep_empty,
)
from tessera.operators.ordering import last_known

Tokenizer = Callable[[Column], Column]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(
    lines: DataFrame,
    text: str = "line",
    tokenizer: Tokenizer = delimiter_tokens,
    keep: Sequence[str] = ("line_id",),
    token: str = "token",
    pos: str = "pos",
) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 1-based ``pos`` and ``token``."""
    exploded = lines.select(*keep, F.posexplode(tokenizer(F.col(text))).alias("_pos0", token))
    return exploded.select(*keep, (F.col("_pos0") + 1).cast("int").alias(pos), token)


def tokenize_delimited(lines: DataFrame, text: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Delimiter tokens with their positions."""
    return tokenize(lines, text, delimiter_tokens, keep)


def tokenize_nonword(
    lines: DataFrame, text: str = "line", keep: Sequence[str] = ("line_id",), keep_empty: bool = False
) -> DataFrame:
    """Runs of ASCII word characters with their positions; optionally the leading empty token."""
    return tokenize(lines, text, word_tokens_keep_empty if keep_empty else word_tokens, keep)


def word_count(
    lines: DataFrame,
    text: str | Column = "line",
    tokenizer: Tokenizer = delimiter_tokens,
    by: Sequence[str] = (),
    word: str = "word",
) -> DataFrame:
    """``(by..., word, count)``: occurrences of every distinct token."""
    tokens = lines.select(*by, F.explode(tokenizer(_col(text))).alias(word))
    return tokens.groupBy(*by, word).count()


def frequent_terms(counts: DataFrame, min_count: int = 2, word: str = "word") -> DataFrame:
    """``(count, word)`` for words counted at least ``min_count`` times."""
    return counts.filter(F.col("count") >= F.lit(min_count)).select("count", word)


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row: ``tokens`` (occurrences) and ``words`` (distinct tokens), 0 when empty."""
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).cast("long").alias("words"),
    )


def filter_lines(lines: DataFrame, needle: str, text: str = "line") -> DataFrame:
    """Lines holding ``needle`` as a case-sensitive substring."""
    return lines.filter(F.col(text).contains(F.lit(needle)))


def count_matching_lines(lines: DataFrame, needle: str, text: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``matching_lines`` holding ``needle`` and all ``lines``."""
    return lines.groupBy(*by).agg(
        F.count_if(F.col(text).contains(F.lit(needle))).cast("long").alias("matching_lines"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def speaker_turns(lines: DataFrame, text: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., speaker, turns)``: one turn per speaker line."""
    named = lines.select(*by, speaker_name(F.col(text)).alias("speaker"))
    return named.filter(F.col("speaker") != "").groupBy(*by, "speaker").agg(F.count(F.lit(1)).alias("turns"))


def split_speaker(
    lines: DataFrame, text: str = "line", keep: Sequence[str] = (), skip_prefix: str | None = "Quelle:"
) -> DataFrame:
    """``keep``, ``speaker`` (empty unless the line opens a turn) and ``rest``, the line after that name.

    Lines starting with ``skip_prefix`` are left out.
    """
    kept = lines if skip_prefix is None else lines.filter(~F.col(text).startswith(skip_prefix))
    named = kept.select(*keep, F.col(text).alias("_line"), speaker_name(F.col(text)).alias("speaker"))
    # The name is a prefix of its line; an empty name leaves the whole line.
    return named.select(*keep, "speaker", F.expr("substr(_line, char_length(speaker) + 1)").alias("rest"))


def speaker_word_stats(lines: DataFrame, text: str = "line", skip_prefix: str | None = "Quelle:") -> DataFrame:
    """``(kind, term, count)``: speaker turns and lower-cased word occurrences.

    Lines starting with ``skip_prefix`` are left out. A speaker line counts one turn
    for its speaker and the rest of the line counts as words; every other line
    counts as words only. Both kinds come from one scan and one aggregation.
    """
    per_line = split_speaker(lines, text, skip_prefix=skip_prefix).select("speaker", F.lower("rest").alias("rest"))
    has_speaker = F.col("speaker") != F.lit("")
    no_speaker = F.array().cast("array<string>")
    # The speaker, if any, goes first in each line's term array; position 0 marks it.
    terms = F.concat(F.when(has_speaker, F.array(F.col("speaker"))).otherwise(no_speaker), delimiter_tokens(F.col("rest")))
    exploded = per_line.select(has_speaker.alias("_has_speaker"), F.posexplode(terms).alias("_p", "term"))
    kind = F.when(F.col("_has_speaker") & (F.col("_p") == 0), F.lit("speaker")).otherwise(F.lit("word"))
    return exploded.select(kind.alias("kind"), "term").groupBy("kind", "term").count()


def top_k_per_group(
    counts: DataFrame, group: str, k: int = 10, value: str = "count", tie: str = "word", rank: str = "rank"
) -> DataFrame:
    """The ``k`` rows of largest ``value`` per ``group``, ties broken by ascending ``tie``.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group on the map side
    (window group limit) before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
    ranked = counts.withColumn(rank, F.row_number().over(w))
    return ranked.filter(F.col(rank) <= k).select(group, F.col(rank).cast("int").alias(rank), tie, value)


def sampled_token_count(
    lines: DataFrame,
    exponent: int = 3,
    seed: int = 42,
    text: str = "line",
    line_id: str = "line_id",
    tokenizer: Tokenizer = delimiter_tokens,
) -> DataFrame:
    """``(word, estimate)``: token occurrences kept with probability ``2**-exponent``, scaled up.

    The draw depends on ``seed``, the line id and the token's position only, and is
    applied before the shuffle, so only sampled occurrences move.
    """
    tokens = tokenize(lines, text, tokenizer, keep=(line_id,), token="word")
    kept = tokens.filter(hashing.keep_one_in_power_of_two(exponent, seed, F.col(line_id), F.col("pos")))
    return kept.groupBy("word").agg((F.count(F.lit(1)) * F.lit(1 << exponent)).cast("long").alias("estimate"))


def speaker_word_counts(lines: DataFrame) -> DataFrame:
    """``work_id, speaker, word, count, rank``: lower-cased words of each speaker's turns in a play.

    A turn lasts from its speaker line to the next one of the play; lines before the first
    belong to nobody. ``rank`` orders a speaker's words by count, then word.
    """
    split = split_speaker(lines, keep=("work_id", "line_id"))
    opened = split.withColumn("opens", F.nullif("speaker", F.lit(""))).drop("speaker")
    spoken = last_known(opened, "work_id", "line_id", "opens", "speaker").filter("speaker is not null")
    counts = word_count(spoken, F.lower("rest"), by=("work_id", "speaker"))
    by_count = Window.partitionBy("work_id", "speaker").orderBy(F.col("count").desc(), "word")
    return counts.withColumn("rank", F.row_number().over(by_count).cast("long"))


def speaker_replies(lines: DataFrame) -> DataFrame:
    """``work_id, speaker, replier, replies``: how often a turn of ``replier`` directly follows one of ``speaker``."""
    turns = lines.select("work_id", "line_id", speaker_name("line").alias("replier")).filter("replier <> ''")
    answered = last_known(turns, "work_id", "line_id", "replier", "speaker", include_current=False)
    pairs = answered.filter("speaker is not null").groupBy("work_id", "speaker", "replier")
    return pairs.agg(F.count(F.lit(1)).alias("replies"))


def characteristic_words(lines: DataFrame, document: str, documents: int, text: str = "line") -> DataFrame:
    """``document, word, count, files, weight``: words weighted by ``count * ln(documents / files)``.

    ``files`` is the number of documents that hold the word and ``documents`` that of all.
    """
    counts = word_count(lines, text, by=(document,))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") * F.log(F.lit(float(documents)) / F.col("files"))
    return counts.join(files, "word").select(document, "word", "count", "files", weight.alias("weight"))
