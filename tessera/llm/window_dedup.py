"""Removing passages that an earlier document already has, by hashed word windows.

Every run of ``window`` words gets a Rabin-Karp hash. Spark deals the hashes out by range, so
all places of a window meet in one task, which finds the least document id that has it; the
window is a repeat in every other document. Overlapping repeats merge into maximal removals.

A task first settles what its own block of documents shows: a window that a smaller id of the
same block has is a repeat whatever the rest of the corpus holds. Only the least id of each
window in a block goes on to the exchange, so a passage that a third of all documents share
costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.texts import (
    Texts,
    covered,
    find_words,
    hash_spans,
    join_words,
    slices,
    sum_by_text,
    texts_of,
    window_hashes,
)

#: Bytes of text whose windows are settled together, and that fill one part of the exchange.
BLOCK_BYTES = 4 << 20
PART_BYTES = 16 << 20
#: Ids are dealt into shares by their remainder modulo this prime, in SQL and in numpy alike.
SHARE_PRIME = 1_000_003
#: Stands for a missing id, which no place refers to.
NO_ID = -(1 << 63)
PLACES = "part int, docs binary, counts binary, starts binary"


def _pack(hashes: np.ndarray) -> bytes:
    """The low seven bytes of each hash; the top byte is implied by the part, or nearly so."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 7, 8), np.uint8)
    wide[:, :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
    return wide.view("<u8")[:, 0]


def _pack_places(part: np.ndarray, doc: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, list]]:
    """One row of PLACES per part, and which entries it holds; a run of one document is stored once."""
    order = np.argsort(part, kind="stable")
    bounds = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(part))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        own = order[low:high]
        new = np.flatnonzero(np.append(True, doc[own][1:] != doc[own][:-1]))
        counts = np.diff(np.append(new, len(own))).astype(np.uint32)
        places = start[own].astype(np.uint32 if start[own].max() > 0xFFFF else np.uint16)
        yield own, [int(part[own[0]]), doc[own][new].tobytes(), counts.tobytes(), places.tobytes()]


def _unpack_places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every entry, row after row."""
    docs, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in table.select(["docs", "counts", "starts"]).to_pylist():
        counts = np.frombuffer(row["counts"], np.uint32)
        wide = len(row["starts"]) == 4 * int(counts.sum())
        docs.append(np.repeat(np.frombuffer(row["docs"], np.int64), counts))
        starts.append(np.frombuffer(row["starts"], np.uint32 if wide else np.uint16).astype(np.int64))
    return np.concatenate(docs), np.concatenate(starts)


def _least_per_value(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every position, the least of ``ids`` at the positions with the same value."""
    if not len(values):
        return ids
    order = np.argsort(values)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    least = np.empty(len(values), ids.dtype)
    least[order] = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return least


def _block_entries(block: Texts, ids: np.ndarray, window: int, bits: int) -> Iterator[list]:
    """The windows of one block by hash range; rows without hashes hold known repeats."""
    words = find_words(block)
    at = np.flatnonzero(words.left_in_text() >= window)
    hashes = window_hashes(hash_spans(block.data, words.starts, words.ends), window)[at]
    text = words.text_of()[at]
    doc, start = ids[text], at - words.first[text]
    known = _least_per_value(hashes, doc) < doc
    part = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    for settled in (False, True):
        chosen = np.flatnonzero(known == settled)
        for own, row in _pack_places(part[chosen], doc[chosen], start[chosen]):
            yield [*row, b"" if settled else _pack(hashes[chosen[own]])]


def _table(rows: Iterable[list], names: list[str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [pa.int32()] + [pa.binary()] * (len(names) - 1)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def repeated_windows(texts: DataFrame, window: int, bits: int, shares: int) -> DataFrame:
    """Where windows of ``texts`` (id, text) begin that a smaller id also has.

    Rows of PLACES, whose part is now the document's share of ``shares`` (see ``_share``).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high, block in slices(texts_of(batch.column(1)), BLOCK_BYTES):
                rows = _block_entries(block, ids[low:high], window, bits)
                yield from _table(rows, [*names, "hashes"]).to_batches()

    def compare(table: pa.Table) -> pa.Table:
        doc, start = _unpack_places(table)
        hashes = [_unpack(packed) for packed in table.column("hashes").to_pylist()]
        entries = [np.frombuffer(counts, np.uint32).sum() for counts in table.column("counts").to_pylist()]
        open_ = np.repeat([len(h) > 0 for h in hashes], entries)
        repeated = ~open_
        repeated[open_] = _least_per_value(np.concatenate(hashes), doc[open_]) < doc[open_]
        doc, start = doc[repeated], start[repeated]
        return _table((row for _, row in _pack_places(doc % SHARE_PRIME % shares, doc, start)), names)

    names = ["part", "docs", "counts", "starts"]
    return texts.mapInArrow(find, PLACES + ", hashes binary").groupBy("part").applyInArrow(compare, PLACES)


def drop_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    text_col: str = "text",
    id_col: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Drop every word inside a run of ``window`` words that a document with a smaller id has.

    Words are separated by blanks and compared unchanged. Adds ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by single blanks. All runs are judged on the
    input, so a chain of copies keeps only its first. Repeats within one document stay. Texts
    that are null or shorter than a window lose nothing, nor do rows without an id. Rows that
    share an id are taken as copies of one document and share their removals. ``keep`` names
    the columns that stay, all by default; a new column replaces one of the same name.

    Windows are compared by 64-bit hashes (60 to 63 bits in corpora below 4 GB).
    """
    added = StructType.fromDDL("n_words long, n_removed long, kept_text string")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added.names]
    row_id = docs[id_col].cast("long").alias("id")
    texts = docs.filter(docs[id_col].isNotNull()).select(row_id, docs[text_col].alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (total // PART_BYTES).bit_length()
    shares = total // PART_BYTES + 1
    places = repeated_windows(texts, window, bits, shares)

    def drop(left: pa.Table, right: pa.Table) -> pa.Table:
        doc, start = _unpack_places(right)
        order = np.argsort(doc, kind="stable")
        doc, start = doc[order], start[order]
        texts, ids = texts_of(left.column("__text")), left.column("__id").to_numpy()
        made = []
        for low, high, part in slices(texts):
            words = find_words(part)
            own = ids[low:high]
            first, last = np.searchsorted(doc, own, "left"), np.searchsorted(doc, own, "right")
            text = np.repeat(np.arange(len(part)), last - first)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            begins = start[first[text] + nth] + words.first[text]
            begins = begins[begins + window <= words.first[text + 1]]
            gone = covered(len(words.starts), begins, begins + window)
            removed = sum_by_text(gone, words.first)
            made.append([pa.array(words.counts), pa.array(removed), join_words(part, words, np.flatnonzero(~gone))])
        new = [pa.chunked_array(parts) for parts in zip(*made, strict=True)]
        return pa.table([*[left.column(c) for c in kept], *new], names=[*kept, *added.names])

    share = F.pmod(F.pmod(F.coalesce(row_id, F.xxhash64(docs[text_col])), F.lit(SHARE_PRIME)), F.lit(shares)).cast("int")
    left = docs.select(*kept, docs[text_col].alias("__text"), F.coalesce(row_id, F.lit(NO_ID)).alias("__id"), share.alias("__part"))
    schema = StructType([docs.schema[c] for c in kept] + added.fields)
    return left.groupBy("__part").cogroup(places.groupBy("part")).applyInArrow(drop, schema)
