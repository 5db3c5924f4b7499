"""Removing every byte string that occurs twice, decided by suffix arrays of candidate passages.

Sorting all suffixes of a corpus is out of reach for one task, and almost none of them repeat.
So passages that can hold a repeat are singled out first. Every ``length``-byte window has a
least gram (by hash) of GRAM bytes; equal windows have equal least grams at the same place.
Neighbouring windows whose least gram is the same bytes of the text form a run. A run whose gram
occurs in no other run holds no repeat, and one whose whole text occurs again is a repeat
throughout. What is left are runs that share the gram but not the text: where copies begin, end
or differ.

The texts of those runs meet by gram. Each is cut to the part that it shares with others around
the gram, equal parts are taken once, and a suffix array over the rest shows exactly which
windows occur twice.

A common phrase can be the gram of any number of different runs, more than one task can hold.
Such runs are cut into blocks of neighbouring windows, which meet by all the bytes that the
windows of a block have in common. Blocks that are still too many are cut into single windows,
which are equal or not. So no suffix array covers more than MOST_TEXTS passages.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import broadcast_if_small, stored
from tessera.llm.suffix_grouping import suffix_array
from tessera.llm.texts import BYTE_VALUES, GOLDEN, Texts, add_text_columns, covered, mix, runs, slices, sum_by_text, texts_of

GRAM = 32
SLICE = 1 << 19
#: Different passages around the same bytes that one suffix array may cover.
MOST_TEXTS = 256
#: Stands for the bytes that all passages of a group share; UTF-8 has no such byte.
CORE = b"\xff"
#: Inverse of GOLDEN modulo 2^64.
INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
SPANS = "id long, low int, high int"
#: ``sides`` is the text from ``low`` to ``high`` with CORE, at ``at``, for the bytes that the group ``gram`` shares.
PASSAGES = "gram long, at int, sides binary, " + SPANS


def _powers(base: np.uint64, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


class SpanHasher:
    """Hashes of any byte spans of one array, from its prefix sums."""

    def __init__(self, data: np.ndarray):
        self.back = _powers(INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(GOLDEN, len(data)), out=self.sums[1:])

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix((self.sums[high] - self.sums[low]) * self.back[low] + (high - low).astype(np.uint64))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    step, least = 1, values
    while 2 * step <= width:
        least = np.minimum(least[: len(least) - step], least[step:])
        step *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - step : width - step + n])


def window_runs(part: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Least gram, hash of the text, first byte and end of every run of windows."""
    n, width = len(part.data), length - GRAM + 1
    if n < length:
        return *[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 2
    hasher = SpanHasher(part.data)
    grams = hasher(np.arange(n - GRAM + 1), np.arange(GRAM, n + 1))
    least = _sliding_least(grams, width)
    ends = np.repeat(part.offsets[1:], np.diff(part.offsets))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= ends)
    left = grams[start[:-1]] == least[start[:-1]]  # the next window begins behind this one's least gram
    new = np.append(True, left | (least[start[1:]] != least[start[:-1]]) | (np.diff(start) > 1)) if len(start) else np.zeros(0, bool)
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] if len(start) else first
    return least[first], hasher(first, last + length), first, last + length


def _find_runs(texts: DataFrame, length: int) -> DataFrame:
    """All runs of (id, text), once per slice. The bytes of their copies within a slice come without a gram."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, high, part in slices(texts_of(batch.column(1)), SLICE):
                gram, whole, first, last = window_runs(part, length)
                _, open_, times = np.unique(mix(gram) + whole, return_index=True, return_counts=True)
                again = np.ones(len(gram), bool)
                again[open_] = False
                settled = runs(covered(len(part.data), first[again], last[again]), part)
                first, last = (np.concatenate(pair) for pair in zip((first[open_], last[open_]), settled, strict=True))
                text = np.searchsorted(part.offsets, first, "right") - 1
                begin, none = part.offsets[text], len(settled[0])
                hashes = [pa.concat_arrays([pa.array(x[open_].view(np.int64)), pa.nulls(none, pa.int64())]) for x in (gram, whole)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "gram": hashes[0],
                        "whole": hashes[1],
                        "times": pa.array(np.append(times, np.ones(none, np.int64)), pa.int32()),
                        "id": pa.array(ids[low:high][text], pa.int64()),
                        "low": pa.array(first - begin, pa.int32()),
                        "high": pa.array(last - begin, pa.int32()),
                    }
                )

    return texts.mapInArrow(find, "gram long, whole long, times int, " + SPANS)


def _count_texts(found: DataFrame, whole: str, times: str) -> DataFrame:
    """Add the ``copies`` of each text, its number ``nth`` among them and the different ``texts`` of its gram.

    Rows that are alone with their gram are left out.
    """
    counted = found.selectExpr("*", f"row_number() over (partition by gram, {whole} order by id, low) as nth")
    counted = counted.selectExpr("*", f"sum({times}) over (partition by gram, {whole}) as copies")
    return counted.selectExpr("*", "sum(int(nth = 1)) over (partition by gram) as texts").filter("copies > 1 or texts > 1")


def _shared_parts(passages: list[bytes], at: list[int]) -> list[tuple[int, int]]:
    """The part of each passage around its place ``at`` that some other passage shares on each side.

    A repeated window that holds the place lies within.
    """
    shared = []
    for sides in ([p[:i][::-1] for p, i in zip(passages, at, strict=True)], [p[i:] for p, i in zip(passages, at, strict=True)]):
        order = sorted(range(len(sides)), key=sides.__getitem__)
        reach = [0] * len(sides)
        for a, b in zip(order[:-1], order[1:], strict=True):
            common = len(os.path.commonprefix([sides[a], sides[b]]))
            reach[a], reach[b] = max(reach[a], common), max(reach[b], common)
        shared.append(reach)
    return [(i - left, i + right) for i, left, right in zip(at, *shared, strict=True)]


def repeated_starts(passages: list[bytes], length: int) -> list[list[int]]:
    """Per passage, where windows of ``length`` bytes begin that occur twice in all of them."""
    symbols: list[int] = []
    owner: list[tuple[int, int]] = []
    for i, passage in enumerate(passages):
        symbols.extend(byte + len(passages) for byte in passage)
        symbols.append(len(passages) - 1 - i)
        owner.extend((i, at) for at in range(len(passage) + 1))
    found: list[set[int]] = [set() for _ in passages]
    before, last = b"", (0, 0)
    for suffix in suffix_array(symbols):
        i, at = owner[suffix]
        window = passages[i][at : at + length]
        if len(window) < length:
            continue
        if window == before:
            found[i].add(at)
            found[last[0]].add(last[1])
        before, last = window, (i, at)
    return [sorted(starts) for starts in found]


def _compare_group(rows: list[dict], length: int) -> Iterator[tuple[int, int, int]]:
    """Spans of repeats in the passages of one gram."""
    passages = [row["sides"] for row in rows]
    hidden = rows[0]["high"] - rows[0]["low"] - len(passages[0])
    parts = defaultdict(list)
    for row, (low, high) in zip(rows, _shared_parts(passages, [row["at"] for row in rows]), strict=True):
        if high - low >= length - hidden:
            parts[row["sides"][low:high]].append((row["id"], row["low"] + low))
    alone = list(parts)
    starts = repeated_starts(alone, length - hidden) if len(alone) > 1 else [[] for _ in alone]
    for part, own in zip(alone, starts, strict=True):
        for doc, begin in parts[part]:
            if len(parts[part]) > 1:
                yield doc, begin, begin + len(part) + hidden
            else:
                for at in own:
                    yield doc, begin + at, begin + at + length


def _least_gram(passage: np.ndarray) -> tuple[int, int]:
    """The least gram of a run's text, and where it first occurs."""
    n = len(passage)
    grams = SpanHasher(passage)(np.arange(n - GRAM + 1), np.arange(GRAM, n + 1))
    at = int(np.argmin(grams))
    return int(grams[at].view(np.int64)), at


def _merged(spans: Iterator[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sorted spans with overlapping and touching ones of one document joined."""
    merged: list[list[int]] = []
    for doc, low, high in sorted(spans):
        if merged and merged[-1][0] == doc and low <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], high)
        else:
            merged.append([doc, low, high])
    return [tuple(span) for span in merged]


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [column.split() for column in columns.split(", ")]
    values = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_pydict({name: pa.array(x, kinds[kind]) for (name, kind), x in zip(fields, values, strict=True)})


def _cut_passages(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The texts of the ``wanted`` runs (low, high, texts of the gram) of each id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(*(batch.column(c) for c in ("id", "text", "wanted")), strict=True):
                data, rows = np.frombuffer(text.as_buffer(), np.uint8), []
                for low, high, others in own.values.to_numpy().reshape(-1, 3).tolist():
                    if high > len(data):  # a run of another text with this id
                        continue
                    gram, at = _least_gram(data[low:high])
                    if low + at + length >= high and at <= length - GRAM:
                        sides = data[low : low + at].tobytes() + CORE + data[low + at + GRAM : high].tobytes()
                        rows.append((gram, at, sides, doc.as_py(), low, high, others))
                yield _batch(rows, PASSAGES + ", texts int")

    return texts.join(broadcast_if_small(wanted), "id").select("id", "text", "wanted").mapInArrow(cut, PASSAGES + ", texts int")


def window_blocks(row: dict, length: int, size: int) -> Iterator[tuple]:
    """Cut a passage into blocks of ``size`` neighbouring windows; the bytes that all of them hold are the new gram.

    Blocks are counted from the old gram on, so equal windows are in equal blocks. The last two may overlap.
    """
    at, sides, low = row["at"], row["sides"], row["low"]
    width = length - (row["high"] - low - len(sides))
    for end in range(size, width + size, size):
        most = min(end, width) - 1  # bytes that a window of the block has before the old gram
        least = most - size + 1
        fewest, longest = max(least, at + width - len(sides)), min(most, at)
        if fewest <= longest:
            begin, stop = at - least, at - most + width
            gram = blake2b(row["gram"].to_bytes(8, "big", signed=True) + sides[begin:stop], digest_size=8).digest()
            around = sides[at - longest : begin] + CORE + sides[stop : at - fewest + width]
            first = low + at - longest
            yield int.from_bytes(gram, "big", signed=True), longest - least, around, row["id"], first, first + length + longest - fewest


def _cut_blocks(length: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                rows = batch.slice(start, 1_000).to_pylist()
                yield _batch([block for row in rows for block in window_blocks(row, length, size)], PASSAGES)

    return cut


def find_passages(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of (id, text) that are known to repeat, and passages that suffix arrays have to compare by ``gram``."""
    found = stored(_find_runs(texts, length), "passage-runs")
    counted = _count_texts(found.filter("gram is not null").repartition("gram"), "whole", "times")
    counted = stored(counted, "passage-candidates")
    settled = found.filter("gram is null").select("id", "low", "high")
    settled = settled.union(counted.filter("copies > 1").select("id", "low", "high"))

    wanted = counted.filter("texts > 1 and nth = 1").withColumn("texts", F.expr(f"int(least(texts, {MOST_TEXTS + 1}))"))
    wanted = wanted.groupBy("id").agg(F.flatten(F.collect_list(F.array("low", "high", "texts"))).alias("wanted"))
    passages = stored(_cut_passages(texts, stored(wanted, "passage-wanted"), length), "passages")
    columns = [c for c in passages.columns if c != "texts"]
    few = passages.filter(f"texts <= {MOST_TEXTS}").select(columns)
    for size in (isqrt(length - GRAM + 1), 1):
        many = passages.filter(f"texts > {MOST_TEXTS}").select(columns)
        if many.isEmpty():
            break
        blocks = _count_texts(many.mapInArrow(_cut_blocks(length, size), PASSAGES), "sides", "1")
        blocks = stored(blocks, "passage-blocks")
        settled = settled.union(blocks.filter("copies > 1").select("id", "low", "high"))
        passages = blocks.filter("texts > 1 and nth = 1")
        few = few.union(passages.filter(f"texts <= {MOST_TEXTS}").select(columns))
    return settled, few


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(id, low, high): byte spans of (id, text) that windows occurring twice cover; may overlap."""
    settled, passages = find_passages(texts, length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple[int, int, int]] = []
        rows = (row for batch in batches for start in range(0, len(batch), 1_000) for row in batch.slice(start, 1_000).to_pylist())
        for _, group in groupby(rows, lambda row: row["gram"]):
            spans.extend(_compare_group(list(group), length))
            if len(spans) > 100_000:
                yield _batch(_merged(spans), SPANS)
                spans = []
        yield _batch(_merged(spans), SPANS)

    parts = passages.count() // 5_000 + 1
    return settled.union(passages.repartition(parts, "gram").sortWithinPartitions("gram").mapInArrow(compare, SPANS))


def drop_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    text_col: str = "text",
    id_col: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Drop every byte inside a ``length``-byte string that also begins anywhere else.

    Texts are taken as UTF-8 bytes, and no string reaches across two documents. Strings are
    judged on the input: all copies go, the first included, and copies within one document
    count. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of removed bytes) and
    ``kept`` (the remaining bytes, which can begin or end inside a character). Null and empty
    texts lose nothing, nor do rows without an id. Ids should be unique; rows that share one
    share their removals. ``keep`` names the columns that stay, all by default; a new column
    replaces one of the same name.
    """
    kept = docs.columns if keep is None else keep
    texts = docs.filter(docs[id_col].isNotNull()).select(docs[id_col].cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = repeated_spans(texts, length).groupBy(F.col("id").alias("__id"))
    spans = spans.agg(F.flatten(F.collect_list(F.array("low", "high"))).alias("__spans"))
    joined = docs.select(*dict.fromkeys([*kept, text_col, id_col])).join(spans, F.col(id_col).cast("long") == F.col("__id"), "left")

    def drop(part: Texts, lists: pa.ListArray) -> list:
        lists = lists.fill_null([]) if lists.null_count else lists
        bounds = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        text = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()) // 2)
        bounds = np.minimum(bounds + part.offsets[text][:, None], part.offsets[text + 1][:, None])
        gone = covered(len(part.data), bounds[:, 0], bounds[:, 1])
        removed = sum_by_text(gone, part.offsets)
        first, _ = runs(gone, part)
        spans = np.bincount(np.searchsorted(part.offsets, first, "right") - 1, minlength=len(part))
        left = np.concatenate([[0], np.cumsum(np.diff(part.offsets) - removed)]).astype(np.int32)
        bytes_left = pa.py_buffer(part.data[~gone])
        return [np.diff(part.offsets), removed, spans, pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(left), bytes_left])]

    new = "n_bytes long, n_removed long, n_spans long, kept binary"
    return add_text_columns(joined, lambda: drop, new, text_col, keep=list(kept), also=["__spans"])
