"""Quality rules on repetition, measured with a suffix array over the words of each text.

The suffix array lists the places of a text in the order of the words that follow. Places
with a long common prefix stand next to each other, so the longest-common-prefix array gives
every maximal repeated passage. Their union tells how much of a text is repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import (
    NOT_BLANK,
    Texts,
    Words,
    add_text_columns,
    byte_set,
    covered,
    find_words,
    hash_spans,
    mix,
    runs,
    sum_by_text,
    window_hashes,
)

#: The characters # $ % & * < > |, which are rare in prose.
SYMBOLS = byte_set((0x23, 0x26), (0x2A, 0x2A), (0x3C, 0x3C), (0x3E, 0x3E), (0x7C, 0x7C))
NOT_NEWLINE = ~byte_set((0x0A, 0x0A))
#: True for every byte that begins a character.
FIRST_BYTE = ~byte_set((0x80, 0xBF))


@dataclass(frozen=True)
class RepetitionLimits:
    """When a text counts as too repetitive. Lengths are in words."""

    least_words: int = 50
    most_repeated_triples: float = 0.5
    passage_words: int = 10
    most_repeated_passages: float = 0.3
    most_longest_passage: float = 0.2


def suffix_order(symbols: np.ndarray, words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of each text, one after the other, by prefix doubling.

    Also returns, per doubling, ranks that are equal for suffixes of one text which share
    their first 1, 2, 4, ... words. Only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    text = words.text_of()
    order = np.lexsort((symbols, text))
    new = np.ones(n, bool)
    new[1:] = (symbols[order[1:]] != symbols[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, step, left = [rank.astype(np.int32)], 1, words.left_in_text()
    places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(places):
        suffix = order[places]
        ahead = np.where(left[suffix] > step, rank[np.minimum(suffix + step, n - 1)] + 1, 0)
        key = rank[suffix] * (n + 1) + ahead
        resorted = np.argsort(key, kind="stable")
        suffix, key = suffix[resorted], key[resorted]
        new = np.append(True, key[1:] != key[:-1])
        order[places] = suffix
        rank[suffix] = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
        levels.append(rank.astype(np.int32))
        places = places[~(new & np.append(new[1:], True))]
        step *= 2
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray], words: Words) -> np.ndarray:
    """Words that each suffix shares with the one before it in ``order``; 0 for the first."""
    n = len(order)
    shared = np.zeros(n, np.int64)
    text, last = words.text_of(), len(order) - 1
    pair = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1 if n else np.zeros(0, np.int64)
    a, b, length = order[pair - 1], order[pair], np.zeros(len(pair), np.int64)
    end = words.first[text[a] + 1]
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        same = (np.maximum(x, y) < end) & (levels[k][np.minimum(x, last)] == levels[k][np.minimum(y, last)])
        length += same * (1 << k)
    shared[pair] = length
    return shared


def _keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def _measure(limits: RepetitionLimits):
    def measure(part: Texts) -> list:
        words = find_words(part)
        n, text = len(words.starts), words.text_of()
        hashes = hash_spans(part.data, words.starts, words.ends)
        blank = NOT_BLANK[part.data]
        chars = sum_by_text(FIRST_BYTE[part.data] & blank, part.offsets)
        symbols = sum_by_text(SYMBOLS[part.data], part.offsets)

        low, high = runs(NOT_NEWLINE[part.data], part)
        filled = np.searchsorted(words.starts, high) > np.searchsorted(words.starts, low)
        low, high = low[filled], high[filled]
        line_text = np.searchsorted(part.offsets, low, "right") - 1
        _, first = np.unique(_keyed(hash_spans(part.data, low, high), line_text), return_index=True)
        repeated_lines = np.bincount(line_text, minlength=len(part)) - np.bincount(line_text[first], minlength=len(part))

        triple = np.flatnonzero(words.left_in_text() >= 3)
        _, back, count = np.unique(_keyed(window_hashes(hashes, 3)[triple], text[triple]), return_inverse=True, return_counts=True)
        twice = triple[count[back] > 1]
        in_triples = sum_by_text(covered(n, twice, twice + 3), words.first)

        order, levels = suffix_order(hashes, words)
        shared = common_prefixes(order, levels, words)
        longest = np.zeros(n, np.int64)
        longest[order] = np.maximum(shared, np.append(shared[1:], 0)[:n])
        begins = np.flatnonzero(longest >= limits.passage_words)
        in_passages = sum_by_text(covered(n, begins, begins + longest[begins]), words.first)
        top = np.zeros(len(part), np.int64)
        np.maximum.at(top, text[begins], longest[begins])
        return [words.counts, chars, symbols, repeated_lines, in_triples, in_passages, top]

    return measure


def judge_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Measure every text and decide whether it is kept.

    Words are separated by blanks. New columns, all counts of words unless said otherwise:
    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters rare in
    prose); ``n_dup_lines`` (lines with a word that equal an earlier one); ``n_repeat_words``
    (in three-word windows found twice or more); ``n_passage_words`` (in maximal repeated
    passages of at least ``limits.passage_words``); ``longest_passage``; ``base_failed`` (too
    short, or too many repeated triples) and ``kept``. A null or empty text has no words and
    is not kept. ``keep`` names the columns that stay, all by default; a new column replaces
    one of the same name.
    """
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_passage_words long, longest_passage long"
    measured = add_text_columns(docs, lambda: _measure(limits), counts, text_col, keep)
    n = F.col("n_words")
    failed = (n < limits.least_words) | (F.col("n_repeat_words") > limits.most_repeated_triples * n)
    calm = F.col("n_passage_words") <= limits.most_repeated_passages * n
    calm &= F.col("longest_passage") <= limits.most_longest_passage * n
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & calm)
