"""Words of whole text columns at once, found and hashed on their UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm.wordhash import LOWER_ASCII, word_hashes


class Words(NamedTuple):
    """Byte offsets of each word in ``data`` and the row it belongs to, in text order."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends)


def byte_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind a text column and the offsets of its rows; a null text has no bytes."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8), offsets


def parts(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``size`` bytes of text; a longer text comes alone.

    Hashing the words of a part takes some 40 times its size in memory.
    """
    offsets = byte_offsets(batch.column(column))[1]
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def column_words(column: pa.Array, separators: np.ndarray) -> Words:
    """Maximal runs of bytes outside ``separators`` within each text, ASCII capitals lower-cased."""
    data, offsets = byte_offsets(column)
    data, offsets = LOWER_ASCII[data[offsets[0]:offsets[-1]]], offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(offsets, starts, side="right") - 1)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def counted(rows: np.ndarray, terms: np.ndarray, n_rows: int, n_terms: int) -> tuple[pa.Array, pa.Array]:
    """Distinct terms of each row and how often each occurs, as two list columns."""
    pairs, counts = np.unique(rows * np.int64(max(n_terms, 1)) + terms, return_counts=True)
    owner, term = np.divmod(pairs, max(n_terms, 1))
    offsets = pa.array(np.searchsorted(owner, np.arange(n_rows + 1)), pa.int32())
    return (pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())))


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)
