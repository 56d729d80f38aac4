"""License scans: MinHash over overlapping windows, then exact shingle containment.

Words are runs of ASCII letters and digits and of any other characters above
ASCII, in lower case; shingles are five words. For every start in a text and
every power of two up to the longest template, the least value of each of
eight hash functions over that many shingles is its window's signature. A
window that agrees with a template's window in one band (one function each)
brings the template up: at a likeness of 0.8 that happens with a chance of
1 - 0.2**8. The stretch around the hits is then compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkweave.llm import tables
from linkweave.llm.license_texts import TEMPLATES
from linkweave.llm.text_arrays import (CODE_POINT_START, FOLDED_VALUES, TextPart, shingle_hashes, text_parts,
                                       word_hashes)

SHINGLE = 5
BANDS = 8
CONTAINMENT = 0.8
SEPARATOR = np.ones(256, bool)
SEPARATOR[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False
_SEEDS = np.random.default_rng(7).integers(1, 2**32, (BANDS, 2), np.uint32) | np.uint32(1)
_SLOTS = np.uint32((1 << 16) - 1)

SCHEMA = ("{id} {kind}, license string, template int, containment double, "
          "start_char long, end_char long")


def _shingles(part: TextPart) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their first words, text bounds, and the start and end byte of each word."""
    starts, ends, words = part.runs(SEPARATOR)
    hashes, first, bounds = shingle_hashes(word_hashes(part.data, starts, ends, FOLDED_VALUES), words, SHINGLE)
    return hashes, first, bounds, starts, ends


def _signatures(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Window length, band and least hash of the window at each start."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for band, (shift, factor) in enumerate(_SEEDS):
        least = (short ^ shift) * factor
        least ^= least >> np.uint32(16)
        length = 1
        while len(least):
            yield length, band, least
            if length * 2 > longest:
                break
            least = np.minimum(least[:-length], least[length:])
            length *= 2


class Templates:
    """Signatures of all windows of the templates, and their shingles."""

    def __init__(self, texts: Mapping[str, list[str]]):
        self.names = [(name, k) for name, own in texts.items() for k in range(len(own))]
        self.shingles, found = [], {}
        for t, (name, k) in enumerate(self.names):
            data = np.frombuffer(texts[name][k].encode(), np.uint8)
            hashes = _shingles(TextPart(None, data, np.array([0, len(data)])))[0]
            self.shingles.append(np.unique(hashes))
            longest = 1 << max(0, len(hashes).bit_length() - 1)
            for length, band, least in _signatures(hashes, longest):
                if length == longest:
                    for value in np.unique(least):
                        found.setdefault((length, band), {}).setdefault(value, set()).add(t)
        self.longest = max((length for length, _ in found), default=1)
        self.by_value = found
        self.slots = {}
        for key, values in found.items():
            self.slots[key] = np.zeros(int(_SLOTS) + 1, bool)
            self.slots[key][np.array(list(values), np.uint32) & _SLOTS] = True

    def hits(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Templates brought up, each with the shingle at which its window starts."""
        found = set()
        for length, band, least in _signatures(hashes, self.longest):
            if (slots := self.slots.get((length, band))) is not None:
                values = self.by_value[length, band]
                for at in np.flatnonzero(slots[least & _SLOTS]).tolist():
                    found.update((t, at) for t in values.get(least[at], ()))
        return found


def _matches(part: TextPart, templates: Templates, threshold: float) -> list[tuple]:
    """Row, template, containment, and start and end byte of each match.

    The match with the most shingles comes first and takes its stretch; others
    must reach the threshold with what is left.
    """
    hashes, first, bounds, starts, ends = _shingles(part)
    reach: dict[tuple[int, int], list[list[int]]] = {}
    for t, at in sorted(templates.hits(hashes)):
        size = len(templates.shingles[t])
        row = int(np.searchsorted(bounds, at, "right")) - 1
        low, high = max(bounds[row], at - size), min(bounds[row + 1], at + 2 * size)
        own = reach.setdefault((row, t), [])
        if own and low <= own[-1][1]:
            own[-1][1] = max(high, own[-1][1])
        else:
            own.append([low, high])
    free = np.ones(len(hashes), bool)

    def score(t: int, at: np.ndarray) -> tuple[int, float]:
        shared = len(np.unique(hashes[at]))
        return -shared, -shared / len(templates.shingles[t])

    waiting = []
    for (row, t), stretches in reach.items():
        for low, high in stretches:
            at = np.flatnonzero(np.isin(hashes[low:high], templates.shingles[t])) + low
            waiting.append((*score(t, at), t, row, low, at))
    waiting = [x for x in waiting if -x[1] >= threshold]
    heapify(waiting)
    found = []
    while waiting:
        shared, share, t, row, low, at = heappop(waiting)
        left = at[free[at]]
        if len(left) == len(at):
            at = _shortest(hashes, at)
            end = min(first[at[-1]] + SHINGLE, len(ends)) - 1
            found.append((row, t, -share, starts[first[at[0]]], min(ends[end], part.bounds[row + 1])))
            free[at[0]:at[-1] + 1] = False
            left = left[free[left]]
        again = score(t, left)
        if -again[1] >= threshold:
            heappush(waiting, (*again, t, row, low, left))
    return sorted(found, key=lambda m: (m[3], m[4], m[1]))


def _shortest(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Of the shingles ``at``, those of a stretch that has them all and can't lose its first or last."""
    _, last = np.unique(hashes[at][::-1], return_index=True)
    at = at[len(at) - 1 - last.max():]
    return at[:np.unique(hashes[at], return_index=True)[1].max() + 1]


def scan(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, doc_id: str = "doc_id",
         text: str = "text", *, threshold: float = CONTAINMENT) -> DataFrame:
    """One row for each stretch of a text that holds ``threshold`` of a template's shingles.

    Gives the id, ``license``, ``template`` (its place in the license's list),
    ``containment``, and ``start_char``, ``end_char`` in code points. Texts that
    are null, empty or name no license give no row; repeated rows give theirs
    each time. Where templates overlap, the one with the most shingles in the text
    counts. Other columns are not read. The templates are a fixed set that
    is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, text):
                chars = None
                rows = []
                for row, t, containment, low, high in _matches(part, shared.value, threshold):
                    if chars is None:
                        chars = np.concatenate([[0], np.cumsum(CODE_POINT_START[part.data])])
                    base = chars[part.bounds[row]]
                    rows.append((row, *shared.value.names[t], containment, chars[low] - base, chars[high] - base))
                if rows:
                    own, names, places, shares, lows, highs = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.rows.column(0).take(pa.array(own)), pa.array(names), pa.array(places, pa.int32()),
                         pa.array(shares, pa.float64()), pa.array(lows, pa.int64()), pa.array(highs, pa.int64())],
                        [doc_id, "license", "template", "containment", "start_char", "end_char"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, SCHEMA.format(id=f"`{doc_id}`", kind=kind))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements and texts found in all documents."""
    return scan(tables.documents(spark, folder, "doc_id", "text"))
