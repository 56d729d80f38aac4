"""Passages of test items inside documents, by Wu-Manber search over words.

Every run of some words of an item is a test string. A table tells for each
block of two words how far the search may move on when a window ends in that
block; most windows of a text are never looked at. Where a test string can end,
the hash of its last and first block selects the few strings to compare, and
only those that agree word by word count. The search stands at many places of a
text at once, each place being responsible for a short stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm import tables
from linkweave.llm.expressions import new_name
from linkweave.llm.text_arrays import FOLDED_VALUES, TextPart, mixed, text_parts, with_text_results, word_hashes
from linkweave.plans.common import stored

#: Bytes between words: all ASCII but letters and digits.
SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of item texts that are sent to all tasks at once; larger sets are searched for in turns.
ITEM_BYTES = 1 << 26
#: Window starts that one place of the search goes through.
STRETCH = 256
SHIFT_BITS = 20
PAIRS_AT_ONCE = 1 << 18

SPANS = T.ArrayType(T.StructType([T.StructField(x, T.LongType(), False) for x in ("start", "end")]), False)


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` (1 or 2) words from each place of the last axis on."""
    if size == 1:
        return mixed(words)
    return mixed(words[..., :-1] * np.uint64(0x9E3779B97F4A7C15) + words[..., 1:])


def _expanded(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``starts[i]``, ``starts[i] + 1``, ... (``counts[i]`` of them), and i for each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - (np.cumsum(counts) - counts - starts)[owner], owner


@dataclass
class SearchStrings:
    """Distinct test strings of one length, sorted by ``keys``; string k is in items ``items[bounds[k]:bounds[k+1]]``."""

    strings: np.ndarray
    items: np.ndarray

    def __post_init__(self) -> None:
        self.length = self.strings.shape[1]
        self.block = min(2, self.length)
        blocks = _blocks(self.strings, self.block)
        keys = mixed(blocks[:, -1] + mixed(blocks[:, 0]))
        whole = keys.copy()
        for column in self.strings.T:
            whole = mixed(whole * np.uint64(0x9E3779B97F4A7C15) + column)
        order = np.lexsort((self.items, whole, keys))
        new = np.r_[True, np.diff(whole[order]) != 0]
        first = order[new]
        self.keys, self.strings, self.items = keys[first], self.strings[first], self.items[order]
        self.bounds = np.r_[np.flatnonzero(new), len(order)]
        self.shifts = np.full(1 << SHIFT_BITS, self.length - self.block + 1, np.int64)
        for k in range(blocks.shape[1]):
            np.minimum.at(self.shifts, blocks[:, k] >> np.uint64(64 - SHIFT_BITS), blocks.shape[1] - 1 - k)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of the string, for every occurrence within a text."""
        last_start = len(words) - self.length
        if last_start < 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        blocks = _blocks(words, self.block)
        slots = blocks >> np.uint64(64 - SHIFT_BITS)
        at = np.arange(0, last_start + 1, STRETCH)
        stop = np.minimum(at + STRETCH, last_start + 1)
        behind, found = self.length - self.block, []
        while len(at):
            shift = self.shifts[slots[at + behind]]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.sort(np.concatenate(found))
        at = at[at + self.length <= bounds[np.searchsorted(bounds, at, "right")]]
        keys = mixed(blocks[at + behind] + mixed(blocks[at]))
        low = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - low
        at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
        starts, strings = [at[:0]], [at[:0]]
        cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE), "right")
        for a, b in zip(cuts[:-1], cuts[1:]):
            string, owner = _expanded(low[a:b], counts[a:b])
            start = at[a:b][owner]
            same = np.ones(len(start), bool)
            for k in range(self.length):
                same &= words[start + k] == self.strings[string, k]
            starts.append(start[same])
            strings.append(string[same])
        return np.concatenate(starts), np.concatenate(strings)


def search_strings(items: pa.Table, window: int) -> list[SearchStrings]:
    """Runs of ``window`` words of the ``text`` of each item, or all words of one that has fewer."""
    found: dict[int, list] = {}
    first = 0
    for batch in items.to_batches():
        for part in text_parts(batch, "text"):
            starts, ends, bounds = part.runs(SEPARATOR)
            words, counts = word_hashes(part.data, starts, ends, FOLDED_VALUES), np.diff(bounds)
            for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
                own = np.flatnonzero(np.minimum(counts, window) == length)
                at, owner = _expanded(bounds[own], counts[own] - length + 1)
                strings = np.lib.stride_tricks.sliding_window_view(words, length)[at]
                found.setdefault(length, []).append((strings, first + own[owner]))
            first += len(counts)
    return [SearchStrings(*map(np.concatenate, zip(*own))) for own in found.values()]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", *, window: int = 10) -> DataFrame:
    """Append what each text shares with test items: ``n_words``, ``spans`` and ``items``.

    Words are runs of letters and digits, A-Z read as a-z; all characters beyond
    ASCII belong to words. ``items`` (``item_id``, ``text``) share a text's words
    where ``window`` words in a row agree, or all words of a shorter item.
    ``spans`` are the stretches of words so shared (numbered from 0, end
    exclusive, touching ones joined) and ``items`` the ids as strings, in order.
    Null and empty texts share nothing; an item without an id adds spans only.
    Columns with these names are replaced.

    Item texts are sent to all tasks up to :data:`ITEM_BYTES`. Where there are
    more, the documents are searched for one share of the items after the other.
    """
    names = ("n_words", "spans", "items")
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names or c == text])
    items = items.select(F.col("item_id").cast("string"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + n_bytes // ITEM_BYTES
    spans_before, items_before = (new_name(docs, f"_{x}_before") for x in names[1:])
    for k in range(shares):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(shares)) == k).toArrow()
        if k:
            docs = stored(docs.withColumnsRenamed({"spans": spans_before, "items": items_before}), "passages")
        docs = _search(docs, text, own, window, spans_before if k else None)
        if k:
            docs = docs.withColumn("items", F.concat(items_before, "items")).drop(spans_before, items_before)
    return docs.withColumn("items", F.array_sort(F.array_distinct("items")))


def _search(docs: DataFrame, text: str, items: pa.Table, window: int, before: str | None) -> DataFrame:
    """One search of all texts; the spans in column ``before`` are joined with the new ones."""
    shared = docs.sparkSession.sparkContext.broadcast((search_strings(items, window), items.column("item_id").combine_chunks()))

    def compute(part: TextPart) -> list:
        strings, ids = shared.value
        starts, ends, bounds = part.runs(SEPARATOR)
        words = word_hashes(part.data, starts, ends, FOLDED_VALUES)
        change, met = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        if before:
            spans = part.rows.column(before)
            of_text = np.repeat(bounds[:-1], spans.value_lengths().to_numpy())
            for name, step in (("start", 1), ("end", -1)):
                np.add.at(change, of_text + spans.flatten().field(name).to_numpy(), step)
        for own in strings:
            at, string = own.search(words, bounds)
            np.add.at(change, at, 1)
            np.add.at(change, at + own.length, -1)
            pairs = np.unique(np.column_stack([np.searchsorted(bounds, at, "right") - 1, string]), axis=0)
            place, owner = _expanded(own.bounds[pairs[:, 1]], own.bounds[pairs[:, 1] + 1] - own.bounds[pairs[:, 1]])
            met.append(np.column_stack([pairs[owner, 0], own.items[place]]))
        inside = np.r_[np.cumsum(change[:-1]) > 0, False]
        first_word, last_word = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        first_word[bounds[:-1]] = last_word[bounds[1:] - 1] = True
        begin = np.flatnonzero(inside & (first_word | ~np.r_[False, inside[:-1]]))
        end = np.flatnonzero(inside & (last_word | ~np.r_[inside[1:], False])) + 1
        of_text = np.searchsorted(bounds, begin, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(x - bounds[of_text]) for x in (begin, end)], fields=[
            pa.field(x, pa.int64(), nullable=False) for x in ("start", "end")])
        pairs = np.unique(np.concatenate(met), axis=0)
        pairs = pairs[ids.is_valid().to_numpy(zero_copy_only=False)[pairs[:, 1]]]
        texts = np.arange(len(bounds))
        return [np.diff(bounds),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, texts), pa.int32()), spans),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], texts), pa.int32()), ids.take(pa.array(pairs[:, 1])))]

    return with_text_results(docs, text, [T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
                                          T.StructField("items", T.ArrayType(T.StringType()))], compute)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document, and of how many items, lie in passages of the benchmark."""
    found = find_passages(tables.documents(spark, folder, "doc_id", "text"), tables.benchmark(spark, folder))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
