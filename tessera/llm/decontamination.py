"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window is the set of its
three-word shingles. A document that contains a window contains all of its shingles, so the
rarest one alone is the window's prefix: the join looks up only the prefixes. The place of a
match fixes where the window would begin, which must lie within the document, and the words
from there on are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import (
    ALPHANUMERIC,
    HashSet,
    Texts,
    Words,
    add_text_columns,
    find_words,
    hash_spans,
    mix,
    slices,
    texts_of,
    window_hashes,
)

SHINGLE = 3


def _hashed_words(texts: Texts) -> tuple[Words, np.ndarray]:
    lowered = texts.lowered()
    words = find_words(lowered, ALPHANUMERIC)
    return words, hash_spans(lowered.data, words.starts, words.ends)


def _shingles(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word the hash of the shingle from it on (0 at the end of a text), and its own hash."""
    whole = window_hashes(hashes, SHINGLE)
    return np.where(words.left_in_text() >= SHINGLE, whole, np.uint64(0)), mix(hashes)


@dataclass
class ItemWindows:
    """The windows of some items, with all their shingles.

    ``words[w, k]`` is the hash of word k of window w, 0 after its ``length``;
    ``shingles[w, k]`` the hash of its shingle at word k, 0 where there is none. Windows
    shorter than a shingle count single words as shingles.
    """

    words: np.ndarray
    length: np.ndarray
    shingles: np.ndarray
    item: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, items: pa.Table, length: int) -> ItemWindows:
        words, hashes = _hashed_words(texts_of(items.column("text")))
        left, total = words.left_in_text(), np.repeat(words.counts, words.counts)
        start = np.flatnonzero((left >= length) | (left == total))
        size = np.minimum(left[start], length)[:, None]
        step = np.arange(length)
        at = np.minimum(start[:, None] + step, max(len(hashes) - 1, 0))
        three, one = _shingles(words, hashes)
        shingles = np.where(size >= SHINGLE, np.where(step <= size - SHINGLE, three[at], 0), np.where(step < size, one[at], 0))
        kept = np.where(step < size, hashes[at], 0)
        return cls(kept, size[:, 0], shingles, words.text_of()[start], items.column("item").to_pylist())

    def prefixes(self, counts: dict[int, int]) -> np.ndarray:
        """The place of every window's rarest shingle."""
        known = np.array(sorted(counts), np.uint64)
        often = np.array([counts[int(h)] for h in known] + [0])
        at = np.searchsorted(known, self.shingles)
        at[np.append(known, np.uint64(0))[at] != self.shingles] = len(known)
        return np.argmin(np.where(self.shingles == 0, np.iinfo(np.int64).max, often[at]), axis=1)


def _shingle_counts(docs: DataFrame, text_col: str, wanted: np.ndarray) -> dict[int, int]:
    """How often each wanted shingle occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashSet(wanted)
        total = np.zeros(len(known.hashes), np.int64)
        for batch in batches:
            for _, _, part in slices(texts_of(batch.column(0))):
                for hashes in _shingles(*_hashed_words(part)):
                    total += np.bincount(known.find(hashes)[1], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known.hashes[found].view(np.int64)), pa.array(total[found])], ["hash", "n"])

    counted = docs.select(text_col).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n"))
    return {h % (1 << 64): n for h, n in counted.collect()}


def _matcher(windows: ItemWindows, prefix: np.ndarray) -> Callable[[Texts], list]:
    """A function that gives the word count, the hit words and the found items of each text."""
    keys = windows.shingles[np.arange(len(prefix)), prefix]
    order = np.argsort(keys, kind="stable")
    known = HashSet(keys)
    bounds = np.append(np.searchsorted(keys[order], known.hashes), len(keys))
    steps = np.arange(windows.words.shape[1])

    def match(part: Texts) -> list:
        words, hashes = _hashed_words(part)
        text_of = words.text_of()
        found = [known.find(h) for h in _shingles(words, hashes)]
        at, place = (np.concatenate(x) for x in zip(*found, strict=True))
        times = bounds[place + 1] - bounds[place]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        window = order[np.repeat(bounds[place], times) + nth]
        at = np.repeat(at, times)
        text, start = text_of[at], at - prefix[window]
        inside = (start >= words.first[text]) & (start + windows.length[window] <= words.first[text + 1])
        window, text, start = window[inside], text[inside], start[inside]
        padded = np.append(hashes, np.zeros(len(steps), np.uint64))
        used = steps < windows.length[window][:, None]
        same = ((padded[start[:, None] + steps] == windows.words[window]) | ~used).all(axis=1)
        window, text, start = window[same], text[same], start[same]

        hit = np.unique((start[:, None] + steps)[used[same]])
        pairs = np.unique(np.column_stack([text, windows.item[window]]), axis=0)
        hits = np.split(hit - words.first[text_of[hit]], np.searchsorted(hit, words.first[1:-1]))
        items = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(part))))
        return [words.counts, hits, [[windows.names[i] for i in x] for x in items]]

    return match


def mark_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    keep: list[str] | None = None,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Mark the words of each document that repeat ``window`` words of a benchmark item.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z lowered.
    Adds ``n_words``, ``hits`` (the places of the words inside any window that occurs, from 0)
    and ``items`` (ids, as strings, of the items with a window that occurs, sorted). An item
    with fewer words is one window; one without words never occurs; one without an id marks
    words but is not listed. A null text has no words. ``keep`` names the columns of ``docs``
    that stay, all by default; a new column replaces one of the same name.

    The benchmark is broadcast in blocks of about ``block_bytes``; each block is one more pass
    in the same stage over the documents.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "hits", "items")]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    whole = text_col if text_col in kept else "__whole"
    marked = docs.select(*kept) if whole in kept else docs.select(*kept, docs[text_col].alias(whole))
    for b in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toArrow()
        windows = ItemWindows.of(block, window)
        wanted = np.unique(windows.shingles[windows.shingles != 0])
        prefix = windows.prefixes(_shingle_counts(docs, text_col, wanted))
        new = f"n_words long, __hits{b} array<int>, __items{b} array<string>"
        marked = add_text_columns(
            marked, lambda w=windows, p=prefix: _matcher(w, p), new, whole, keep=None if b + 1 < blocks else [c for c in marked.columns if c != "__whole"]
        )

    def union(name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.array(*[f"__{name}{b}" for b in range(blocks)]))))

    found = F.filter(union("items"), lambda name: name.isNotNull())
    return marked.select(*kept, "n_words", union("hits").alias("hits"), found.alias("items"))
