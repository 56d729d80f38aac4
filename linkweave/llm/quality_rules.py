"""Quality rules: word and line rules, then a hashed n-gram log-likelihood ratio.

Two multinomials over hashed byte n-grams are counted: one over trusted texts,
one over the whole raw corpus. A text's verdict is the mean log-ratio of its
n-grams, so it doesn't depend on length, against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm import tables
from linkweave.llm.text_arrays import (BLOCK, CODE_POINT_START, WHITE_SPACE, TextPart, segment_sums,
                                       shingle_hashes, text_parts, with_text_results, word_hashes)

FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
NGRAM = 3
THRESHOLD = -0.5

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

BASE_FIELDS = [T.StructField(x, T.LongType()) for x in
               ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]


def _features(part: TextPart) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature of each byte n-gram that lies within a text, with text bounds, in blocks."""
    data = part.data.astype(np.uint32)
    last = np.repeat(part.bounds[1:], np.diff(part.bounds))
    for low in range(0, len(data) - NGRAM + 1, BLOCK):
        high = min(low + BLOCK, len(data) - NGRAM + 1)
        grams = data[low:high].copy()
        for k in range(1, NGRAM):
            grams |= data[low + k:high + k] << np.uint32(8 * k)
        inside = np.arange(low + NGRAM, high + NGRAM) <= last[low:high]
        places = np.zeros(len(inside) + 1, np.int64)
        np.cumsum(inside, out=places[1:])
        yield ((grams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS))[inside],
               places[np.clip(part.bounds - low, 0, high - low)])


def train(docs: DataFrame, trusted: DataFrame, text: str = "text", *, smoothing: float = 1.0) -> np.ndarray:
    """Log-ratio of trusted-target to raw-corpus probability of every feature.

    ``docs`` is the raw corpus, all of which is counted; ``trusted`` holds the
    trusted texts. Each task sends one count per feature, summed by Spark.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for part in text_parts(batch, "text"):
                for features, _ in _features(part):
                    counts += np.bincount(features, minlength=N_FEATURES)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])],
                                         ["feature", "n"])

    logs = []
    for texts in (trusted, docs):
        counts = np.full(N_FEATURES, smoothing)
        summed = (texts.select(F.col(text).alias("text")).mapInArrow(count, "feature int, n long")
                  .groupBy("feature").agg(F.sum("n").alias("n")))
        for feature, n in summed.toLocalIterator():
            counts[feature] += n
        logs.append(np.log(counts / counts.sum()))
    return (logs[0] - logs[1]).astype(np.float32)


def base_counts(part: TextPart) -> list[np.ndarray]:
    """The counts of :data:`BASE_FIELDS` for each text of a part."""
    starts, ends, bounds = part.words
    hashes = word_hashes(part.data, starts, ends)
    of = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    windows, first, _ = shingle_hashes(hashes, bounds, 3)
    full = first + 3 <= np.repeat(bounds[1:], np.diff(bounds))[first]
    windows, first = windows[full], first[full]
    _, which, times = np.unique(windows ^ (of[first] * np.uint64(0xD6E8FEB86659FD93)),
                                return_inverse=True, return_counts=True)
    repeated = first[times[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[repeated + k] = True
    word_starts = CODE_POINT_START[part.data] & ~WHITE_SPACE[part.data]
    return [np.diff(bounds), segment_sums(word_starts, part.bounds),
            segment_sums(SYMBOLS[part.data], part.bounds),
            np.array([_duplicate_lines(t) for t in part.texts()], np.int64),
            segment_sums(covered, bounds)]


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def judge(docs: DataFrame, ratios: np.ndarray, text: str = "text", *,
          threshold: float = THRESHOLD) -> DataFrame:
    """Append the base counts, ``base_failed``, ``log_ratio`` and ``kept`` to ``docs``.

    A text fails the base rules with fewer than 50 words, or when more than
    half of them lie in three-word windows that the text repeats; null and
    empty texts therefore fail. Others are kept when the mean log-ratio of
    their n-grams reaches ``threshold``. Input columns with the names of the
    results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def compute(part: TextPart) -> list:
        base = base_counts(part)
        n_words, repeated = base[0], base[4]
        total, grams = np.zeros(len(n_words)), np.zeros(len(n_words))
        for features, places in _features(part):
            total += segment_sums(shared.value[features], places)
            grams += np.diff(places)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        mean = total / np.maximum(grams, 1)
        return [*base, failed, mean, ~failed & (mean >= threshold)]

    return with_text_results(docs, text, [*BASE_FIELDS, T.StructField("base_failed", T.BooleanType()),
                                          T.StructField("log_ratio", T.DoubleType()),
                                          T.StructField("kept", T.BooleanType())], compute)


def document_quality(spark: SparkSession, folder: str, *, trusted_texts: int = 20_000) -> DataFrame:
    """Base counts and verdict of every document.

    Trusted texts are at most ``trusted_texts`` documents labelled as good
    and not toxic; the raw corpus is all documents.
    """
    docs = tables.documents(spark, folder, "doc_id", "text")
    good = tables.labels(spark, folder).filter("quality = 1 and toxic = 0").select("doc_id").distinct()
    chosen = F.broadcast(tables.seeded_sample(good, "doc_id", trusted_texts))
    ratios = train(docs, docs.join(chosen, "doc_id", "left_semi"))
    return judge(docs, ratios).select("doc_id", *[f.name for f in BASE_FIELDS], "base_failed", "kept",
                                      "log_ratio")
