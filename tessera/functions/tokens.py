"""Tokenizer and label patterns, as column expressions.

All patterns are Java regular expressions evaluated by Spark's built-in
``regexp_*`` functions, so tokenizing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate delimiter tokens: space, CR, LF and . , ; : ! ? # " ( ) - ' *
# Tab, slash, underscore, digits and every other character stay inside tokens.
DELIMITER_CHARACTERS = " \r\n.,;:!?#\"()-'*"
DELIMITER_TOKEN = r"""[^ \r\n.,;:!?#"()\-'*]+"""

# Word characters of the non-word tokenizer: ASCII letters, digits and underscore.
WORD_TOKEN = r"[A-Za-z0-9_]+"
# A line that starts with non-word characters and then has a word character; splitting
# such a line on non-word runs yields a leading empty token.
LEADING_SEPARATOR_THEN_WORD = r"^[^A-Za-z0-9_]+[A-Za-z0-9_]"

# A speaker label: two or more upper-case letters, spaces or hyphens inside, then
# optional spaces and ':', '.', '(' or the end of the line.
SPEAKER_NAME = r"\p{Lu}[\p{Lu} -]*\p{Lu}"
SPEAKER_LINE = r"^(" + SPEAKER_NAME + r") *(?:[:.(]|\z)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimiter_tokens(text: str | Column) -> Column:
    """Array of delimiter tokens of ``text``; never holds an empty token."""
    return F.regexp_extract_all(_col(text), F.lit(DELIMITER_TOKEN), 0)


def word_tokens(text: str | Column) -> Column:
    """Array of maximal runs of ASCII word characters."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_TOKEN), 0)


def word_tokens_keep_empty(text: str | Column) -> Column:
    """Tokens of a regular-expression split on non-word runs.

    Like :func:`word_tokens`, plus one leading empty token when the line is empty or
    begins with separators followed by a word character. Trailing separators give
    no empty token.
    """
    text = _col(text)
    tokens = word_tokens(text)
    leading_empty = (text == F.lit("")) | text.rlike(LEADING_SEPARATOR_THEN_WORD)
    return F.when(leading_empty, F.array_prepend(tokens, F.lit(""))).otherwise(tokens)


def speaker_name(text: str | Column) -> Column:
    """The speaker of a speaker line, or an empty string for any other line."""
    return F.regexp_extract(_col(text), SPEAKER_LINE, 1)
