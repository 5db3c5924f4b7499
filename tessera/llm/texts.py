"""Vectorised work on the UTF-8 bytes of many texts at once.

Arrow already stores a column of texts as one byte buffer with offsets. The helpers here
find and hash the words of a whole slice of documents with a few numpy passes over that
buffer, so an operator costs nanoseconds per byte instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once; whole documents only, so a longer one forms its own slice.
SLICE_BYTES = 1 << 20

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes within the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that are separated by blanks: everything but space and \t \n \v \f \r.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of letters and digits: ASCII ones and all of any non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every 64-bit value over all 64 bits; a bijection."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * GOLDEN)


BYTE_VALUES = random_words(256, 1)


@dataclass
class Texts:
    """Some documents' texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of text i."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets)

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """The words of some texts: byte spans, and ``first[i]:first[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def left_in_text(self) -> np.ndarray:
        """For every word, the number of words from it to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def text_of(self) -> np.ndarray:
        """For every word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut ``texts`` into runs of whole texts of at most ``limit`` bytes, or of one longer text."""
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(texts.offsets, texts.offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), len(texts))
        bounds = texts.offsets[low : high + 1]
        yield low, high, Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0])
        low = high


def runs(flags: np.ndarray, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of flagged bytes that stays within one text."""
    before, after = np.zeros(len(flags), bool), np.zeros(len(flags), bool)
    before[1:], after[:-1] = flags[:-1], flags[1:]
    inner = texts.offsets[texts.offsets < len(flags)]
    before[inner] = False
    after[inner[inner > 0] - 1] = False
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_BLANK) -> Words:
    starts, ends = runs(word_bytes[texts.data], texts)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each (ordered, disjoint, not empty) byte span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = BYTE_VALUES[data[inside + np.repeat(starts, lengths)]]
    values *= random_words(int(lengths.max()), 2)[inside]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of the ``length`` words from each word on; the last few are shorter.

    The polynomial of a window is evaluated for all windows side by side, which gives the
    same values as rolling it along the text.
    """
    padded = np.concatenate([hashes, np.zeros(length - 1, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(length):
        total *= GOLDEN
        total += padded[k : k + len(hashes)]
    return mix(total)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags for ``n`` positions, true within any of the spans, which may overlap."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def join_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    starts, ends = words.starts[kept], words.ends[kept] + 1
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)
    data = np.append(texts.data, np.uint8(0x20))[at]
    data[first + lengths - 1] = 0x20
    per_text = np.bincount(words.text_of()[kept], lengths, len(texts)).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    last = bounds[1:][per_text > 0] - 1
    offsets = np.concatenate([[0], np.cumsum(np.maximum(per_text - 1, 0))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(np.delete(data, last)))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each text's part ``first[i]:first[i + 1]``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def add_text_columns(
    docs: DataFrame,
    make: Callable[[], Callable[..., list]],
    columns: str,
    text_col: str = "text",
    keep: list[str] | None = None,
    also: list[str] | None = None,
) -> DataFrame:
    """Add ``columns`` (a DDL list) computed from the whole texts, slice by slice.

    ``make`` runs once per task and returns the function that maps a slice of texts to one
    array or list per new column. ``keep`` names the columns of ``docs`` that stay, all by
    default; a new column replaces one of the same name. The columns named in ``also`` are
    passed on to the function as Arrow arrays, after the texts.
    """
    also = also or []
    added = StructType.fromDDL(columns)
    clash = {name.lower() for name in added.names}
    kept = [name for name in (docs.columns if keep is None else keep) if name.lower() not in clash]
    schema = StructType([docs.schema[name] for name in kept] + added.fields)
    passed = [docs[name].alias(f"__also{i}") for i, name in enumerate(also)]
    # A text that stays is handed over once: a second copy would double the memory of every batch.
    text_at = kept.index(text_col) if text_col in kept else len(kept)
    texts = [] if text_col in kept else [docs[text_col].alias("__text")]
    read = docs.select(*[docs[name] for name in kept], *texts, *passed)
    others = len(kept) + len(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [field.type for field in to_arrow_schema(added)]
        work = make()
        for batch in batches:
            for low, high, part in slices(texts_of(batch.column(text_at))):
                old = [column.slice(low, high - low) for column in batch.columns]
                new = zip(work(part, *old[others:]), types, strict=True)
                made = [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in new]
                old = old[: len(kept)]
                yield pa.RecordBatch.from_arrays(old + made, names=schema.names)

    return read.mapInArrow(run, schema)


class HashSet:
    """A fixed set of 64-bit hashes that whole arrays are looked up in."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = max(16, int(len(self.hashes)).bit_length() + 4)
        self.mask = np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.hashes & self.mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold a member, and the members' places in ``hashes``."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.seen[values & self.mask])
        place = np.minimum(np.searchsorted(self.hashes, values[at]), len(self.hashes) - 1)
        same = self.hashes[place] == values[at]
        return at[same], place[same]
