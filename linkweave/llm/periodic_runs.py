"""Periodic runs in the words of texts, and texts with the repetitions taken out.

A run is a longest stretch of words that repeats with some period. Every run
starts or continues with a Lyndon word, under the order of the words or the
reverse one, that no longer Lyndon word begins at the same place. Both Lyndon
arrays come from the first phase of Baier's suffix sorter: suffixes are grouped
by first word, and from the last group to the first, each group lengthens the
prefixes that end where its suffixes begin. Common extensions to both sides then
turn the Lyndon words into runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkweave.llm.text_arrays import TextPart, mixed, shingle_hashes, with_text_results, word_hashes

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place of ``letters``.

    Groups are ranges of slots, in order. Suffixes with more of a group's
    members directly behind them move to a higher new group, placed right after
    the one they leave. A group is finished once all higher ones are.
    """
    n = len(letters)
    by_letter = np.argsort(letters, kind="stable")
    firsts = np.flatnonzero(np.r_[True, np.diff(letters[by_letter]) != 0]) if n else by_letter
    sizes = np.diff(np.r_[firsts, n])
    of_slot = np.repeat(firsts, sizes)
    group, slot = np.empty(n, np.int64), np.empty(n, np.int64)
    group[by_letter], slot[by_letter] = of_slot, np.arange(n)
    group, slot, slots = group.tolist(), slot.tolist(), by_letter.tolist()
    end = dict(zip(firsts.tolist(), (firsts + sizes).tolist()))
    length, lower = [1] * n, [-1] * n  # lower: the nearest suffix to the left in a lower group
    high = n
    while high:
        low = group[slots[high - 1]]
        members = slots[low:high] if high - low == 1 else sorted(slots[low:high])
        own = length[members[0]]
        behind: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                behind[j] = behind.get(j, 0) + 1
        by_number: dict[int, list[int]] = {}
        for j, number in behind.items():
            by_number.setdefault(number, []).append(j)
        for number in sorted(by_number, reverse=True):
            moved = by_number[number]
            old_ends: dict[int, int] = {}
            for j in moved:
                g = group[j]
                last = end[g] - 1
                old_ends.setdefault(g, last + 1)
                other, at = slots[last], slot[j]
                slots[at], slots[last] = other, j
                slot[other], slot[j] = at, last
                end[g] = last
                length[j] += number * own
            for j in moved:
                group[j] = end[group[j]]
            for g, old_end in old_ends.items():
                end[end[g]] = old_end
        high = low
    return np.array(length, np.int64)


class Extensions:
    """Exact common extensions of two places, from names of all stretches of 1, 2, 4, ... letters."""

    def __init__(self, letters: np.ndarray):
        names = np.unique(letters, return_inverse=True)[1].astype(np.int32)
        self.names = [names]
        while names.size > 1 << (len(self.names) - 1) and len(np.unique(names)) < len(names):
            half = 1 << (len(self.names) - 1)
            pairs = names[:-half].astype(np.int64) * (int(names.max()) + 1) + names[half:]
            names = np.unique(pairs, return_inverse=True)[1].astype(np.int32)
            self.names.append(names)

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that agree from ``a`` and from ``b`` (right of ``a``) on."""
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names = self.names[k]
            fits = np.flatnonzero(b + shared < len(names))
            at = fits[names[(a + shared)[fits]] == names[(b + shared)[fits]]]
            shared[at] += 1 << k
        return shared

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that agree directly before ``a`` and before ``b`` (right of ``a``)."""
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, size = self.names[k], 1 << k
            fits = np.flatnonzero(a - shared >= size)
            at = fits[names[(a - shared)[fits] - size] == names[(b - shared)[fits] - size]]
            shared[at] += size
        return shared


def runs_of(letters: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Start, length and period of all runs, by start and then period.

    Their length is at least ``min_length`` and ``min_repeats`` (2 or more)
    periods. Letters below 0 occur once each and part the others: they stay the
    least when the order of the others is reversed.
    """
    extensions, found = Extensions(letters), []
    for order in (letters, np.where(letters < 0, letters - letters.max(initial=0) - 1, -letters)):
        periods = lyndon_lengths(order)
        roots = np.flatnonzero(np.arange(len(letters)) + periods < len(letters))
        roots = roots[letters[roots] == letters[roots + periods[roots]]]
        periods = periods[roots]
        before = extensions.before(roots, roots + periods)
        length = before + periods + extensions.after(roots, roots + periods)
        found.append(np.column_stack([roots - before, length, periods])[
            length >= np.maximum(min_length, min_repeats * periods)])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _recurring(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a stretch of ``size`` words that occurs twice or more in its text."""
    hashes, first, of_text = shingle_hashes(words, bounds, size)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(of_text))
    keys = mixed(hashes + mixed(text + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = first[order[np.r_[False, same] | np.r_[same, False]]] if len(keys) else first
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, np.minimum(twice + size, len(words)), -1)
    return np.cumsum(change[:-1]) > 0


def part_runs(part: TextPart, min_length: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts of a part by their first word in the part, and the text of each.

    A run of n words with period q has n - q words that recur q words later, so
    every window of the least such number recurs and covers it. Only stretches
    covered so are searched, together; each ends with a letter below all others.
    """
    starts, ends, bounds = part.words
    words = word_hashes(part.data, starts, ends)
    inside = np.flatnonzero(_recurring(words, bounds, min_length - min_length // min_repeats))
    if not len(inside):
        return np.zeros((0, 3), np.int64), inside
    text = np.searchsorted(bounds, inside, "right") - 1
    new_stretch = np.r_[False, (np.diff(inside) != 1) | (np.diff(text) != 0)]
    at = np.arange(len(inside)) + np.cumsum(new_stretch)
    letters = -1 - np.arange(at[-1] + 1)
    letters[at] = np.unique(words[inside], return_inverse=True)[1]
    place = np.zeros(len(letters), np.int64)
    place[at] = inside
    found = runs_of(letters, min_length, min_repeats)
    found[:, 0] = place[found[:, 0]]
    return found, np.searchsorted(bounds, found[:, 0], "right") - 1


def _without_repetitions(part: TextPart, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those behind the first period of a run."""
    starts, ends, bounds = part.words
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = np.searchsorted(bounds, kept, "right") - 1
    follows = np.r_[False, text[1:] == text[:-1]][:len(kept)]
    data, inside = part.data.copy(), np.zeros(len(part.data) + 1, np.int8)
    data[starts[kept[follows]] - 1] = 0x20  # white space stands before a word that isn't the first
    inside[starts[kept] - follows] += 1
    inside[ends[kept]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(inside)])[part.bounds]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[inside])).cast(pa.string())


def find_runs(docs: DataFrame, text: str = "text", *, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Append ``runs`` and ``collapsed`` to ``docs``; columns of these names are replaced.

    Words are parted by ASCII white space and numbered from 0. ``runs`` has the
    start, length and smallest period, in words, of every stretch that repeats
    with that period, that no neighbouring word continues, and that has at least
    ``min_length`` words and ``min_repeats`` (2 or more) periods; by start, then
    period. ``collapsed`` is the text without the words that follow the first
    period of a run, the rest joined by one space. Null and empty texts have no
    runs and collapse to an empty text.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats at least twice")

    def compute(part: TextPart) -> list:
        runs, of_text = part_runs(part, min_length, min_repeats)
        own = runs - np.array([[1, 0, 0]]) * part.words[2][of_text][:, None]
        items = pa.StructArray.from_arrays([pa.array(c) for c in own.T], fields=[
            pa.field(f.name, pa.int64(), nullable=False) for f in RUN.fields])
        bounds = np.searchsorted(of_text, np.arange(len(part.bounds)))
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items), _without_repetitions(part, runs)]

    return with_text_results(docs, text, [T.StructField("runs", T.ArrayType(RUN, False)),
                                          T.StructField("collapsed", T.StringType())], compute)
