"""Jobs over stage-play lines (``script_lines``) and edit summaries.

Word counts, tokenizers, line filters, speaker statistics and their text and
SequenceFile outputs. All tokenizing is built-in regular expressions; counts are
combined on the map side before any shuffle.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tokens import word_tokens, word_tokens_keep_empty
from tessera.operators import ordering, text
from tessera.session import new_run_dir, output_root
from tessera.sources.sequence import read_sequence_file, write_sequence_file
from tessera.sources.tables import read_table
from tessera.sources.text import parse_tab_pair, read_lines, read_text_values, write_kv_text, write_sorted_text

log = logging.getLogger(__name__)

# Default needle of the line filters and counts.
DEFAULT_NEEDLE = "Liebe"


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "script_lines", list(columns))


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edit_events", ["summary"])


# ---------------------------------------------------------------- tokenizers

def tokenize_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimiter tokens of every play line: ``line_id, pos, token``."""
    return text.tokenize_delimited(_lines(spark, data_dir, "line_id", "line"))


TOKENIZE_DELIMITED_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT line_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT line_id, regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+') AS toks FROM script_lines))
"""


def tokenize_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ASCII word characters of every play line: ``line_id, pos, token``."""
    return text.tokenize_nonword(_lines(spark, data_dir, "line_id", "line"))


TOKENIZE_NONWORD_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT line_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT line_id, regexp_extract_all(line, '[A-Za-z0-9_]+') AS toks FROM script_lines))
"""


def tokenize_nonword_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`tokenize_nonword`, with the leading empty token of a regex split."""
    return text.tokenize_nonword(_lines(spark, data_dir, "line_id", "line"), keep_empty=True)


TOKENIZE_NONWORD_KEEP_EMPTY_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT line_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT line_id,
          CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
               THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
               ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END AS toks
        FROM script_lines))
"""

# ---------------------------------------------------------------- line filters


def filter_lines(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Play lines holding ``needle`` (case-sensitive): ``line_id, work_id, line``."""
    if needle == "":
        raise ValueError("needle must not be empty")
    return text.filter_lines(_lines(spark, data_dir, "line_id", "work_id", "line"), needle)


FILTER_LINES_SQL = """
SELECT line_id, work_id, line FROM script_lines WHERE contains(line, 'Liebe')
"""


def line_count_job(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """One row: ``matching_lines``, the play lines holding ``needle``."""
    return text.count_matching_lines(_lines(spark, data_dir, "line"), needle).select("matching_lines")


LINE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS matching_lines FROM script_lines WHERE contains(line, 'Liebe')
"""


def count_matching_lines_by_work(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per play: ``work_id, matching_lines, lines``."""
    return text.count_matching_lines(_lines(spark, data_dir, "work_id", "line"), needle, by=("work_id",))


COUNT_MATCHING_LINES_BY_WORK_SQL = """
SELECT work_id, CAST(count(*) FILTER (WHERE contains(line, 'Liebe')) AS BIGINT) AS matching_lines,
       CAST(count(*) AS BIGINT) AS lines
FROM script_lines GROUP BY work_id
"""

# ---------------------------------------------------------------- word counts


def delimiter_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` of delimiter tokens over all play lines."""
    return text.word_count(_lines(spark, data_dir, "line"))


WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM script_lines)
GROUP BY word
"""


def word_count_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """``work_id, word, count``: delimiter words counted per play."""
    return text.word_count(_lines(spark, data_dir, "work_id", "line"), by=("work_id",))


WORD_COUNT_BY_WORK_SQL = r"""
SELECT work_id, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT work_id, unnest(regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM script_lines)
GROUP BY work_id, word
"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``tokens`` and distinct ``words`` over all play lines."""
    return text.vocabulary_size(delimiter_word_counts(spark, data_dir))


VOCABULARY_SIZE_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT word) AS BIGINT) AS words
FROM (SELECT unnest(regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM script_lines)
"""


def frequent_terms(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """``count, word`` for delimiter words seen at least ``min_count`` times."""
    return text.frequent_terms(delimiter_word_counts(spark, data_dir), min_count)


FREQUENT_TERMS_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS count, word
FROM (SELECT unnest(regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM script_lines)
GROUP BY word HAVING count(*) >= 2
"""


def top_words_per_work(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``work_id, rank, word, count``: the ``k`` most frequent words of every play."""
    return text.top_k_per_group(word_count_by_work(spark, data_dir), "work_id", k)


TOP_WORDS_PER_WORK_SQL = r"""
SELECT work_id, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT work_id, word, count, row_number() OVER (PARTITION BY work_id ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT work_id, word, CAST(count(*) AS BIGINT) AS count
        FROM (SELECT work_id, unnest(regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM script_lines)
        GROUP BY work_id, word))
WHERE rank <= 10
"""


def union_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` over play lines and edit summaries together."""
    plays = _lines(spark, data_dir, "line").select(F.col("line").alias("text"))
    summaries = _summaries(spark, data_dir).select(F.col("summary").alias("text"))
    return text.word_count(plays.unionByName(summaries), "text")


UNION_WORD_COUNTS_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT unnest(regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM script_lines
  UNION ALL
  SELECT unnest(regexp_extract_all(summary, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM edit_events WHERE summary IS NOT NULL)
GROUP BY word
"""


def nonword_count_no_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` of runs of ASCII word characters, no empty token."""
    return text.word_count(_lines(spark, data_dir, "line"), tokenizer=word_tokens)


NONWORD_COUNT_NO_EMPTY_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM script_lines)
GROUP BY word
"""


def nonword_word_count_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Counts of non-word-split tokens, the leading empty token included.

    Writes ``(word,count)`` lines to ``<run>/count`` and a report with the token
    total and the number of distinct words to ``<run>/report``; returns the counts
    as written.
    """
    run = new_run_dir(spark, "nonword_word_count", output_dir)
    counts = text.word_count(_lines(spark, data_dir, "line"), tokenizer=word_tokens_keep_empty)
    counts = counts.select("word", "count").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_kv_text(counts, f"{run}/count", "word", "count", partitions=ordering.default_partitions(counts), style="tuple")
        totals = text.vocabulary_size(counts).first()
        report = spark.createDataFrame([("tokens", int(totals["tokens"])), ("words", int(totals["words"]))], "name string, value long")
        report.coalesce(1).write.mode("errorifexists").option("sep", "\t").csv(f"{run}/report")
        log.info("nonword word count: %s tokens, %s distinct words", totals["tokens"], totals["words"])
    finally:
        counts.unpersist()
    written = read_text_values(spark, f"{run}/count")
    # A written line is "(word,count)"; the word may hold commas, the count cannot.
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"
    return written.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("count"),
    )


NONWORD_WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT unnest(CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                     THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
                     ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END) AS word
  FROM script_lines)
GROUP BY word
"""


def word_count_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, partitions: int = 4, text_path: str | None = None
) -> DataFrame:
    """Delimiter word counts written as ``word<TAB>count`` text.

    Counts the words of the text files at ``text_path`` or, by default, those of all play lines.

    The output goes to a new folder named after the run time (never an existing
    one), in ``partitions`` files split by a hash of the word, each sorted by word.
    Returns the rows read back from those files.
    """
    run = new_run_dir(spark, "wc", output_dir)
    counts = text.word_count(read_lines(spark, text_path)) if text_path else delimiter_word_counts(spark, data_dir)
    write_kv_text(counts, run, "word", "count", partitions)
    return parse_tab_pair(read_text_values(spark, run), "word", "count", "string", "long", last_tab=True)


def ranked_word_count_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_count: int = 2, partitions: int = 4
) -> DataFrame:
    """Words seen at least ``min_count`` times, ranked by descending count.

    The full counts go to a SequenceFile (``<run>/counts``) for other jobs; the frequent
    ones are range-sorted on the count into ``partitions`` text files of ``count<TAB>word``
    whose count ranges do not overlap, ordered by count descending then word within and
    across files (``<run>/sorted``). There are fewer files only if the words have fewer
    different counts. The ranked rows also go to Parquet (``<run>/ranked``), which is returned.
    """
    run = new_run_dir(spark, "ranked_word_count", output_dir)
    # The counts are read several times (SequenceFile, quantiles, bucket sizes, layout);
    # they hold one row per word, so they are persisted rather than counted again.
    counts = delimiter_word_counts(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_sequence_file(counts, f"{run}/counts", "word", "count")
        kept = text.frequent_terms(counts, min_count)
        order = [F.col("count").desc(), F.col("word").asc()]
        ranked = ordering.with_global_position(kept, -F.col("count"), order, name="rank", partitions=partitions)
        ranked = ranked.select("count", "word", "rank").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_sorted_text(ranked, f"{run}/sorted", F.concat_ws("\t", F.col("count").cast("string"), F.col("word")))
            ranked.write.mode("errorifexists").parquet(f"{run}/ranked")
        finally:
            ranked.unpersist()
    finally:
        counts.unpersist()
    return spark.read.parquet(f"{run}/ranked")


RANKED_WORD_COUNT_SQL = r"""
SELECT count, word, CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS BIGINT) AS rank FROM (
  SELECT word, CAST(count(*) AS BIGINT) AS count
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+')) AS word FROM script_lines)
  GROUP BY word HAVING count(*) >= 2)
"""


def sequence_file_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts stored as a ``Text``/``LongWritable`` SequenceFile and read back."""
    run = new_run_dir(spark, "word_count_seq", output_dir)
    write_sequence_file(delimiter_word_counts(spark, data_dir), run, "word", "count")
    return read_sequence_file(spark, run, "word", "count")


# ---------------------------------------------------------------- speakers


def speaker_turns_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """``work_id, speaker, turns``: speaker lines counted per play."""
    return text.speaker_turns(_lines(spark, data_dir, "work_id", "line"), by=("work_id",))


SPEAKER_TURNS_BY_WORK_SQL = r"""
SELECT work_id, speaker, CAST(count(*) AS BIGINT) AS turns FROM (
  SELECT work_id, regexp_extract(line, '^(\p{Lu}[\p{Lu} -]*\p{Lu}) *(?:[:.(]|$)', 1) AS speaker FROM script_lines)
WHERE speaker <> '' GROUP BY work_id, speaker
"""


def speaker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kind, term, count``: speaker turns and lower-cased words of the plays."""
    return text.speaker_word_stats(_lines(spark, data_dir, "line"))


def speaker_stats_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, partitions: int = 4
) -> DataFrame:
    """Speaker and word statistics, written twice.

    ``<run>/count`` holds the ``(kind, term, count)`` table as Parquet, which is
    returned; ``<run>/final_sorted`` holds ``count<TAB>term`` for the terms counted
    at least twice, in ``partitions`` files sorted by descending count.
    """
    run = new_run_dir(spark, "speaker_stats", output_dir)
    speaker_stats(spark, data_dir).write.mode("errorifexists").parquet(f"{run}/count")
    stats = spark.read.parquet(f"{run}/count")
    frequent = stats.filter(F.col("count") >= 2)
    sorted_terms = ordering.range_sorted(
        frequent, [F.col("count").desc(), F.col("kind"), F.col("term")], partitions, range_keys=[F.col("count").desc()]
    )
    write_sorted_text(sorted_terms, f"{run}/final_sorted", F.concat_ws("\t", F.col("count").cast("string"), F.col("term")))
    return stats


SPEAKER_STATS_SQL = r"""
WITH kept AS (
  SELECT line, regexp_extract(line, '^(\p{Lu}[\p{Lu} -]*\p{Lu}) *(?:[:.(]|$)', 1) AS speaker
  FROM script_lines WHERE NOT starts_with(line, 'Quelle:')),
terms AS (
  SELECT 'speaker' AS kind, speaker AS term FROM kept WHERE speaker <> ''
  UNION ALL
  SELECT 'word' AS kind,
         unnest(regexp_extract_all(lower(CASE WHEN speaker <> '' THEN substr(line, length(speaker) + 1) ELSE line END),
                                   '[^ \r\n.,;:!?#"()''*-]+')) AS term
  FROM kept)
SELECT kind, term, CAST(count(*) AS BIGINT) AS count FROM terms GROUP BY kind, term
"""


def word_count_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """``work_id, speaker, word, count, rank``: the words of every speaker's turns, most used first."""
    return text.speaker_word_counts(_lines(spark, data_dir, "line_id", "work_id", "line"))


WORD_COUNT_BY_SPEAKER_SQL = r"""
WITH kept AS (
  SELECT work_id, line_id, line, regexp_extract(line, '^(\p{Lu}[\p{Lu} -]*\p{Lu}) *(?:[:.(]|$)', 1) AS name
  FROM script_lines WHERE NOT starts_with(line, 'Quelle:')),
spoken AS (
  SELECT work_id, last_value(nullif(name, '') IGNORE NULLS) OVER (PARTITION BY work_id ORDER BY line_id) AS speaker,
         lower(substr(line, length(name) + 1)) AS rest
  FROM kept),
words AS (
  SELECT work_id, speaker, unnest(regexp_extract_all(rest, '[^ \r\n.,;:!?#"()''*-]+')) AS word
  FROM spoken WHERE speaker IS NOT NULL)
SELECT work_id, speaker, word, count(*) AS count,
       row_number() OVER (PARTITION BY work_id, speaker ORDER BY count(*) DESC, word) AS rank
FROM words GROUP BY work_id, speaker, word
"""


def speaker_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``work_id, speaker, replier, replies``: who answers whom in each play."""
    return text.speaker_replies(_lines(spark, data_dir, "line_id", "work_id", "line"))


SPEAKER_REPLIES_SQL = r"""
WITH turns AS (
  SELECT work_id, line_id, regexp_extract(line, '^(\p{Lu}[\p{Lu} -]*\p{Lu}) *(?:[:.(]|$)', 1) AS replier FROM script_lines),
pairs AS (
  SELECT work_id, lag(replier) OVER (PARTITION BY work_id ORDER BY line_id) AS speaker, replier FROM turns WHERE replier <> '')
SELECT work_id, speaker, replier, count(*) AS replies FROM pairs WHERE speaker IS NOT NULL GROUP BY ALL
"""

# ---------------------------------------------------------------- folders of text files


def text_folder_keywords(spark: SparkSession, input_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """``file, word, count, files, weight``: how characteristic each word is of each text file.

    Reads the UTF-8 files of ``input_dir``, by default ``texts`` below the output root, names
    them without ``.txt`` and writes the rows to a new folder below ``output_dir``. Files
    without words count as files too.
    """
    folder = input_dir or f"{output_root(spark)}/texts"
    run = new_run_dir(spark, "keywords", output_dir)
    lines = spark.read.text(folder)
    # File names come percent-encoded, with a plus sign standing for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    named = lines.select(F.regexp_replace(name, r"\.txt$", "").alias("file"), "value")
    text.characteristic_words(named, "file", len(lines.inputFiles()), "value").write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)


# ---------------------------------------------------------------- sampling


def sampled_word_count(spark: SparkSession, data_dir: str, exponent: int = 3, seed: int = 42) -> DataFrame:
    """``word, estimate``: word frequencies from one-in-``2**exponent`` sampled occurrences."""
    return text.sampled_token_count(_lines(spark, data_dir, "line_id", "line"), exponent, seed)
