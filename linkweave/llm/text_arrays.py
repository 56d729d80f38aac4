"""Whole texts as NumPy arrays, for operators that run on Arrow batches.

A batch is cut into parts of bounded size, so a task holds a few megabytes of
working arrays whatever the batch; a text longer than a part forms its own.
Words are runs of bytes other than U+0020 and U+0009..U+000D.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PART_BYTES = 1 << 20
BLOCK = 1 << 19

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: True for bytes that begin a code point.
CODE_POINT_START = (np.arange(256) & 0xC0) != 0x80

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@dataclass
class TextPart:
    """Consecutive rows: ``data`` holds their UTF-8, text i is ``bounds[i]:bounds[i+1]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the bounds of each text's words."""
        return self.runs(WHITE_SPACE)

    def runs(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :attr:`words`, between bytes for which ``separator`` is true."""
        inside = ~separator[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        before[self.bounds[:-1][filled]] = False
        after[self.bounds[1:][filled] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.bounds)

    def texts(self) -> list[bytes]:
        """The UTF-8 of each text."""
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist())]


def text_parts(batch: pa.RecordBatch, column: str) -> Iterator[TextPart]:
    """Cut a batch into parts of about :data:`PART_BYTES`; null texts are empty."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + PART_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextPart(batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                       bounds[first:last + 1] - bounds[first])
        first = last


def with_text_results(docs: DataFrame, text: str, fields: list[T.StructField],
                      compute: Callable[[TextPart], list]) -> DataFrame:
    """Append columns computed from whole texts; columns of the same name are replaced.

    ``compute`` gets a part and returns one array or list per field.
    """
    taken = {f.name.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in taken or c == text]
    if len({text.lower()} & taken):
        raise ValueError(f"the text column {text!r} has the name of a result")
    schema = T.StructType([docs.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        names = kept + [f.name for f in fields]
        for batch in batches:
            for part in text_parts(batch, text):
                results = [r if isinstance(r, pa.Array) else pa.array(r, t)
                           for r, t in zip(compute(part), types)]
                yield pa.RecordBatch.from_arrays(part.rows.columns + results, names)

    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random 64-bit value per byte, and the same with A-Z read as a-z.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each word, from a polynomial over its bytes."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        low, high = starts[i], ends[j - 1]
        powers, inverses = _powers_up_to(max(high - low, BLOCK))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers[:high - low], out=sums[1:])
        at = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[at]) * inverses[at]
        i = j
    return mixed(out)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int,
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, with its first word and text bounds.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    counts = np.diff(bounds)
    at = np.arange(len(words))
    last = np.repeat(bounds[1:], counts)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(size):
        factor = mixed(np.array([k + 1], np.uint64)) | np.uint64(1)
        reach = len(words) - k
        if reach > 0:
            hashes[:reach] += np.where(at[:reach] + k < last[:reach], words[k:] * factor, np.uint64(0))
    first = np.flatnonzero((at + size <= last) | (at == np.repeat(bounds[:-1], counts)))
    return mixed(hashes[first]), first, np.searchsorted(first, bounds)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments of ``values`` along its first axis; empty ones give 0.

    A segment's sum depends on its own values alone, also in its last digits.
    """
    exact = np.int64 if values.dtype.kind in "biu" else np.float64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), exact)
    filled = bounds[:-1] < bounds[1:]
    if filled.any():
        sums[filled] = np.add.reduceat(values[:bounds[-1]], bounds[:-1][filled], axis=0, dtype=exact)
    return sums
