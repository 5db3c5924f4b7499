"""Licences in texts: their names, and blocks of text that hold the wording of a notice.

The second part is an exact set-similarity join of notices with blocks of the documents. A notice
is the set of its words, a block a run of as many words as the notice has, and they join if the
block holds at least ``threshold`` of the set. All words of the notices are ordered by how
often they occur in all documents, which gives three filters before any block is compared:

* prefix: a block that lacks more of the rarest words than it may lack in all can't join, so only
  blocks around one of those words are looked at;
* length: a text with fewer words than must match can't join;
* position: with a match at rank r, at most the words from r on can still match, and no more
  than the text has room for around the match.

What is left is counted exactly, for every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_notices import NOTICES, PHRASES
from tessera.llm.texts import ALPHANUMERIC, HashSet, Texts, Words, add_text_columns, find_words, hash_spans, slices, texts_of


def hashed_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """The words of ``texts``, runs of letters and digits with A-Z lowered, and their hashes."""
    lowered = texts.lowered()
    words = find_words(lowered, ALPHANUMERIC)
    return words, hash_spans(lowered.data, words.starts, words.ends)


def word_hashes(text: str) -> np.ndarray:
    return hashed_words(texts_of(pa.array([text])))[1]


def count_words(docs: DataFrame, text_col: str, wanted: np.ndarray) -> dict[int, int]:
    """How often each word whose hash is ``wanted`` occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashSet(wanted)
        total = np.zeros(len(known.hashes), np.int64)
        for batch in batches:
            for _, _, part in slices(texts_of(batch.column(0))):
                total += np.bincount(known.find(hashed_words(part)[1])[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(known.hashes.view(np.int64)), pa.array(total)], ["hash", "n"])

    counted = docs.select(text_col).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n"))
    return {h % (1 << 64): n for h, n in counted.collect()}


@dataclass
class Notice:
    """A notice as the set of its words, rarest first."""

    label: str
    words: np.ndarray
    length: int
    needed: int

    @classmethod
    def of(cls, label: str, text: str, threshold: float, counts: dict[int, int]) -> Notice:
        hashes = word_hashes(text)
        ranked = sorted(set(hashes.tolist()), key=lambda h: (counts.get(h, 0), h))
        # The small allowance keeps 0.9 * 10 from becoming 10.
        return cls(label, np.array(ranked, np.uint64), len(hashes), max(math.ceil(threshold * len(ranked) - 1e-9), 1))

    def prefix(self) -> np.ndarray:
        """The rarest words; a block without any of them lacks too many."""
        return self.words[: len(self.words) - self.needed + 1]


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``low[i]`` to ``high[i] - 1``, in a row."""
    lengths = high - low
    return np.arange(lengths.sum()) + np.repeat(low - (np.cumsum(lengths) - lengths), lengths)


def _merged(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges ordered by ``low`` and ``high``, with those that touch made one."""
    new = np.append(True, low[1:] > high[:-1])[: len(low)]
    return low[new], np.append(high[:-1][new[1:]], high[-1:])


def joined_blocks(notice: Notice, known: HashSet, at: np.ndarray, word: np.ndarray, words: Words, hashes: np.ndarray) -> list[tuple]:
    """``(text, start, end, contained)`` of every run of blocks that hold enough of ``notice``.

    ``at`` are the places of rare words in all texts and ``word`` their numbers in ``known``.
    """
    rare = np.isin(known.hashes[word], notice.prefix())
    at = at[rare]
    if not len(at):
        return []
    rank = np.argmax(hashes[at][:, None] == notice.prefix(), axis=1)
    text = np.searchsorted(words.first, at, "right") - 1
    low = np.maximum(at - notice.length + 1, words.first[text])
    high = np.minimum(at + notice.length, words.first[text + 1])
    near = np.minimum(len(notice.words) - rank, high - low) >= notice.needed
    if not near.any():
        return []
    # Ranges of neighbouring texts stay apart, since a range ends where its text does.
    low, high, text = low[near], high[near], text[near]
    edge = np.append(text[1:] != text[:-1], True)
    parts = [_merged(low[a:b], high[a:b]) for a, b in zip(np.append(0, np.flatnonzero(edge)[:-1] + 1), np.flatnonzero(edge) + 1)]
    low, high = (np.concatenate(side) for side in zip(*parts))

    places = _ranges(low, high)
    part = np.repeat(np.arange(len(low)), high - low)
    own = HashSet(notice.words)
    found, which = own.find(hashes[places])
    places, part = places[found], part[found]
    # A word counts for the blocks that begin after its last occurrence before this one.
    order = np.lexsort((places, which, part))
    places, part, which = places[order], part[order], which[order]
    again = np.append(False, (part[1:] == part[:-1]) & (which[1:] == which[:-1]))
    since = np.where(again, np.append(0, places[:-1]) + 1, 0)
    first = np.maximum(np.maximum(since, places - notice.length + 1), low[part])
    base = np.cumsum(high - low + 1) - (high - low + 1) - low
    size = int((high - low + 1).sum())
    steps = np.bincount(first + base[part], minlength=size) - np.bincount(places + 1 + base[part], minlength=size)
    held = np.cumsum(steps)
    starts = np.flatnonzero(held >= notice.needed)
    if not len(starts):
        return []
    of = np.searchsorted(low + base, starts, "right") - 1
    begin = starts - base[of]
    end = np.minimum(begin + notice.length, high[of])
    opens = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (begin[1:] > end[:-1])))
    closes = np.append(opens[1:], len(of)) - 1
    best = np.maximum.reduceat(held[starts], opens) / len(notice.words)
    inside = np.searchsorted(words.first, begin[opens], "right") - 1
    start, stop = begin[opens] - words.first[inside], end[closes] - words.first[inside]
    return list(zip(inside.tolist(), start.tolist(), stop.tolist(), best.tolist()))


def phrase_places(phrase: np.ndarray, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in it wherever the words of ``phrase`` stand in a row."""
    at = np.flatnonzero(hashes == phrase[0])
    text = np.searchsorted(words.first, at, "right") - 1
    fits = at + len(phrase) <= words.first[text + 1]
    at, text = at[fits], text[fits]
    same = (hashes[at[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
    return text[same], at[same] - words.first[text[same]]


def _scanner(notices: list[Notice], phrases: dict[str, str]) -> Callable[[Texts], list]:
    rare = HashSet(np.concatenate([n.prefix() for n in notices] or [np.zeros(0, np.uint64)]))
    named = [(label, word_hashes(phrase)) for phrase, label in phrases.items()]

    def scan(part: Texts) -> list:
        words, hashes = hashed_words(part)
        names: list[list] = [[] for _ in range(len(part))]
        blocks: list[list] = [[] for _ in range(len(part))]
        for label, phrase in named:
            for text, place in zip(*phrase_places(phrase, words, hashes)):
                names[text].append({"label": label, "word": int(place)})
        at, word = rare.find(hashes)
        for notice in notices:
            for text, start, end, contained in joined_blocks(notice, rare, at, word, words, hashes):
                blocks[text].append({"label": notice.label, "start": start, "end": end, "contained": contained})
        return [
            words.counts,
            [sorted(own, key=lambda x: (x["word"], x["label"])) for own in names],
            [sorted(own, key=lambda x: (x["start"], x["end"], x["label"])) for own in blocks],
        ]

    return scan


def find_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.9,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Find named licences and the wording of notices in whole texts.

    Adds ``n_words``, ``license_names`` (``label`` and ``word``, the place of its first word from 0,
    for every place where a phrase's words stand in a row) and ``license_blocks`` (``label``,
    ``start`` and ``end`` of the words, and the share ``contained`` of the notice's different
    words in the best block there; blocks that overlap are one row).

    A null or empty text has no words and no licence; an empty table gives an empty result. The
    notices go to every task with the code, so they must fit in memory many times over. ``keep``
    names the columns of ``docs`` that stay, all by default; a new column replaces one of the
    same name.
    """
    texts = [(label, text) for label, text in notices if len(word_hashes(text))]
    wanted = np.unique(np.concatenate([word_hashes(text) for _, text in texts] or [np.zeros(0, np.uint64)]))
    counts = count_words(docs, text_col, wanted) if len(wanted) else {}
    sets = [Notice.of(label, text, threshold, counts) for label, text in texts]
    added = (
        "n_words long, license_names array<struct<label: string, word: long>>, "
        "license_blocks array<struct<label: string, start: long, end: long, contained: double>>"
    )
    return add_text_columns(docs, lambda: _scanner(sets, phrases), added, text_col, keep)
