"""Jobs on words that follow each other in the plays (``script_lines``): phrase search and word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import phrases
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def store_word_index(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store an index of all words of the plays and their places in the new ``folder``."""
    phrases.write_word_index(read_table(spark, data_dir, "script_lines", ["work_id", "line_id", "line"]), folder)


def phrase_search_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, phrase: str = "Quelle: https") -> DataFrame:
    """``work_id, line_id, pos, last_line_id``: every place in the plays where ``phrase`` is said.

    Stores a new index first. To search it again, pass its folder to
    :func:`tessera.operators.phrases.find_phrase`.
    """
    folder = new_run_dir(spark, "word_index", output_dir)
    store_word_index(spark, data_dir, folder)
    return phrases.find_phrase(spark, folder, phrase)


PHRASE_SEARCH_SQL = r"""
WITH words AS (
  SELECT work_id, line_id, unnest(t) AS word, unnest(generate_series(1, len(t))) AS pos
  FROM (SELECT work_id, line_id, regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+') AS t FROM script_lines)),
pairs AS (SELECT *, lead(word) OVER w AS next_word, lead(line_id) OVER w AS last_line_id FROM words
          WINDOW w AS (PARTITION BY work_id ORDER BY line_id, pos))
SELECT work_id, line_id, CAST(pos AS INTEGER) AS pos, last_line_id FROM pairs WHERE word = 'Quelle' AND next_word = 'https'
"""


def word_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first, second, count, lift``: which word follows which, and how far that exceeds chance."""
    return phrases.word_pairs(read_table(spark, data_dir, "script_lines", ["line"]))


WORD_PAIRS_SQL = r"""
WITH lines AS (SELECT regexp_extract_all(line, '[^ \r\n.,;:!?#"()''*-]+') AS t FROM script_lines),
pairs AS (SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM lines WHERE len(t) > 1),
counts AS (SELECT first, second, count(*) AS count FROM pairs GROUP BY first, second)
SELECT first, second, count, count::DOUBLE * (sum(count) OVER ())::DOUBLE
       / ((sum(count) OVER (PARTITION BY first))::DOUBLE * (sum(count) OVER (PARTITION BY second))::DOUBLE) AS lift
FROM counts
"""
