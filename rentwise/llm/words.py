"""Words and word n-grams of Arrow text batches as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return, unless other separators are given. Equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
#: For ``split_texts``: ASCII punctuation separates words too.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(code).isalnum() for code in range(128)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_STEPS = mix(np.arange(1001, 1033, dtype=np.uint64)) | np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        _powers = tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, b, np.uint64)))) for b in (_BASE, _BASE_INVERSE))
    return _powers


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, *, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are ascending and do not overlap."""
    table, out, first = _LOWER if lower else _EXACT, np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        power, inverse = _powers_to(int(ends[last - 1] - low) + 1)
        part = table[raw[low:ends[last - 1]]]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * power[:len(part)])))
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = last
    return out


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in smaller batches of at most ``limit`` text bytes, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def with_text_column(df: DataFrame, field: T.StructField, compute: Callable[[list[str | None]], list], column: str = "text") -> DataFrame:
    """``df`` with a column that ``compute`` makes of the texts, in place of one of that name; a task holds one block of texts at a time."""
    kept = [f for f in df.schema if f.name != field.name]

    def computed(batches):
        for block in text_blocks(batches, column):
            made = pa.array(compute(block.column(column).to_pylist()), to_arrow_type(field.dataType))
            yield pa.RecordBatch.from_arrays([*(block.column(f.name) for f in kept), made], [*(f.name for f in kept), field.name])

    return df.mapInArrow(computed, T.StructType([*kept, field])).select([*df.columns] + [field.name] * (field.name not in df.columns))


class Texts(NamedTuple):
    """Bytes of several texts, one after the other, and their words."""

    raw: np.ndarray      # all bytes
    bounds: np.ndarray   # where each text begins, and the end
    starts: np.ndarray   # of words, in bytes
    ends: np.ndarray
    first: np.ndarray    # index of each text's first word, and the number of words

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, *, lower: bool = False) -> np.ndarray:
        return hash_spans(self.raw, self.starts, self.ends, lower=lower)


def split_texts(column: pa.Array, separators: np.ndarray = _WHITE) -> Texts:
    """Find the words of each text, between bytes flagged in ``separators``; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~separators[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Texts(raw, bounds, starts, ends, np.searchsorted(starts, bounds))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each ``n`` consecutive word hashes, whatever text they are in."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out += words[k:len(words) - n + 1 + k] * _STEPS[k]
    return mix(out)


def ngram_texts(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words of the ``n``-grams that lie in one text, and the index of that text."""
    owner = np.repeat(np.arange(len(texts.bounds) - 1), texts.n_words)
    at = np.arange(len(owner))
    inside = at + n <= texts.first[1:][owner]
    return at[inside], owner[inside]
