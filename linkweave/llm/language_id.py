"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case letters with every run of other characters as
one break. N-grams of one to three such characters are hashed into a fixed
number of features. The log-probability matrix (features x languages) is
bounded by the label set and broadcast; each part of a batch is scored by
gathering matrix rows and summing them per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm import tables
from linkweave.llm.text_arrays import (BLOCK, CODE_POINT_START, TextPart, segment_sums, text_parts,
                                       with_text_results)

FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
ORDERS = (1, 2, 3)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``languages`` in code point order; ``weights`` (features x languages) and ``priors`` in nats."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            lower = chr(c).lower()
            table[c] = ord(lower) if len(lower) == 1 else c
    return table


def _characters(part: TextPart) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single breaks of all texts, and the bounds of each text."""
    starts = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(CODE_POINT_START[part.data], out=starts[1:])
    codes = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = _letters()[codes]
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    kept = np.zeros(len(letters) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return letters[keep], kept[starts[part.bounds]]


def _features(letters: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature of each n-gram that lies within a text, with text bounds, in blocks."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    for low in range(0, len(letters), BLOCK):
        high = min(low + BLOCK, len(letters))
        hashes = np.zeros(high - low, np.uint32)
        for n in ORDERS:
            hashes = hashes[:min(high, len(letters) - n + 1) - low]
            hashes = (hashes + letters[low + n - 1:low + n - 1 + len(hashes)]) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            inside = np.arange(low + n, low + n + len(hashes)) <= last[low:low + len(hashes)]
            places = np.zeros(len(inside) + 1, np.int64)
            np.cumsum(inside, out=places[1:])
            yield ((hashes * np.uint32(0x85EBCA6B) >> np.uint32(32 - FEATURE_BITS))[inside],
                   places[np.clip(bounds - low, 0, len(inside))])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", *,
          texts_per_language: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on at most about ``texts_per_language`` distinct texts of each language.

    The sample takes texts by their hash, so it is the same on every run; copies
    of a text count once.
    Rows without text or language are left out; no rows give a model without
    languages. The rates, a row for each language, are broadcast.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    rates = (known.select("lang", F.xxhash64("text").alias("hash")).distinct()
             .groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("rate")))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = (known.join(F.broadcast(rates), "lang").filter(chance < F.col("rate")).select("text", "lang")
              .distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}  # n-gram counts of each language, then its number of texts
        for batch in batches:
            for part in text_parts(batch, "text"):
                langs = np.array(part.rows.column(1).to_pylist(), object)
                for name in set(langs):
                    found.setdefault(name, np.zeros(N_FEATURES + 1, np.int64))[-1] += (langs == name).sum()
                for features, bounds in _features(*_characters(part)):
                    of = np.repeat(langs, np.diff(bounds))
                    for name in set(langs):
                        found[name][:-1] += np.bincount(features[of == name], minlength=N_FEATURES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()),
             pa.array([v.tobytes() for v in found.values()], pa.binary())], ["lang", "counts"])

    counts: dict[str, np.ndarray] = {}
    for row in sample.repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[row.lang] = counts.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    languages = sorted(counts)
    table = np.zeros((N_FEATURES, len(languages)), np.float32)
    for k, name in enumerate(languages):
        smoothed = counts[name][:-1] + smoothing
        table[:, k] = np.log(smoothed / smoothed.sum())
    texts = np.array([counts[x][-1] for x in languages], float)
    return LanguageModel(languages, table, np.log(texts / texts.sum()) if languages else texts)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and its posterior ``score`` to ``docs``.

    A text that is null, empty or without any letter is ``und`` with score 0;
    so is every text when the model knows no language. Ties go to the first
    language in code point order. Input columns with the names of the results
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part: TextPart) -> list:
        model = shared.value
        letters, bounds = _characters(part)
        seen = segment_sums(letters != 0, bounds) > 0
        if not model.languages:
            return [[UNDETERMINED] * len(seen), np.zeros(len(seen))]
        totals = np.tile(model.priors, (len(seen), 1))
        for features, places in _features(letters, bounds):
            totals += segment_sums(model.weights[features], places)
        best = totals.argmax(axis=1)
        chances = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = [model.languages[b] if s else UNDETERMINED for b, s in zip(best, seen)]
        return [names, np.where(seen, np.minimum(chances, 1.0), 0.0)]

    return with_text_results(docs, text, [T.StructField("lang_pred", T.StringType()),
                                          T.StructField("score", T.DoubleType())], compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter of documents no label of which was seen.
    """
    docs = tables.documents(spark, folder, "doc_id", "text", "lang")
    held_out = F.coalesce(tables.id_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
