"""Quality classifier: attention-based multiple-instance learning over passages.

A text is cut into passages, each encoded from its hashed byte n-grams. Gated
attention weighs the passages, and the weighted mean of their codes is scored.
Labels belong to whole texts; which passages matter is learned with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm import tables
from linkweave.llm.text_arrays import TextPart, text_parts, with_text_results

PASSAGE_BYTES = 1000
FEATURE_BITS = 10
N_FEATURES = 1 << FEATURE_BITS
PASSAGES_AT_ONCE = 2048
SCALE = 10


@dataclass
class AttentionModel:
    """``encode`` (features + 2 x codes), the two gates (codes x gates), ``attend``, ``score``, ``bias``."""

    encode: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, codes: int, gates: int, seed: int) -> AttentionModel:
        rng = np.random.default_rng(seed)
        near_zero = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls(near_zero(N_FEATURES + 2, codes), near_zero(codes, gates), near_zero(codes, gates),
                   near_zero(gates), np.zeros(codes, np.float32), np.zeros(1, np.float32))


def passage_bounds(part: TextPart) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds of all passages, and the bounds of each text's passages; an empty text has one."""
    lengths = np.diff(part.bounds)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    texts = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(texts[-1]) - np.repeat(texts[:-1], counts)
    starts = np.repeat(part.bounds[:-1], counts) + within * PASSAGE_BYTES
    return np.append(starts, part.bounds[-1]), texts


def passage_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts (up to 255) of the hashed byte trigrams of each passage."""
    codes = data[bounds[0]:bounds[-1]].astype(np.uint32)
    grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    features = (grams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)
    passage = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = passage[:-2] == passage[2:]
    flat = features[inside] + passage[:-2][inside] * N_FEATURES
    counts = np.bincount(flat, minlength=(len(bounds) - 1) * N_FEATURES)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, N_FEATURES)


def _inputs(counts: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts, then how much the passage repeats itself.

    The last two inputs are the share of n-grams seen before in the passage and
    the root of the chance that two n-grams agree, both scaled to weigh as much
    as the vector.
    """
    damped = np.log1p(counts.astype(np.float32))
    total = np.maximum(counts.sum(axis=1, dtype=np.float32), 1)
    repeated = 1 - (counts > 0).sum(axis=1) / total
    agreeing = np.linalg.norm(counts.astype(np.float32), axis=1) / total
    norm = np.maximum(np.linalg.norm(damped, axis=1), 1e-6)
    return np.column_stack([damped / norm[:, None] * SCALE, repeated * SCALE, agreeing * SCALE]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _passages(model: AttentionModel, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Codes, both gates and attention logit of each passage."""
    codes = np.tanh(inputs @ model.encode)
    tanh, sigmoid = np.tanh(codes @ model.tanh_gate), _sigmoid(codes @ model.sigmoid_gate)
    return codes, tanh, sigmoid, (tanh * sigmoid) @ model.attend


def _attention(logits: np.ndarray, firsts: np.ndarray, text: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - np.maximum.reduceat(logits, firsts)[text])
    return weights / np.add.reduceat(weights, firsts)[text]


def fit(bags: list[np.ndarray], labels: np.ndarray, *, codes: int = 16, gates: int = 8, epochs: int = 12,
        rate: float = 0.01, seed: int = 0) -> AttentionModel:
    """Learn from the passage counts of each text and its label, with Adam on batches of 64 texts."""
    model = AttentionModel.untrained(codes, gates, seed)
    names = list(vars(model))
    moments = {n: [np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))] for n in names}
    rng, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for chosen in np.split(order, range(64, len(order), 64)):
            if not len(chosen):
                continue
            step += 1
            sizes = [len(bags[i]) for i in chosen]
            text, firsts = np.repeat(np.arange(len(chosen)), sizes), np.cumsum([0, *sizes[:-1]])
            gradients = _gradients(model, _inputs(np.concatenate([bags[i] for i in chosen])), firsts, text,
                                   labels[chosen])
            for name, gradient in zip(names, gradients):
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value = getattr(model, name)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def _gradients(model: AttentionModel, inputs: np.ndarray, firsts: np.ndarray, text: np.ndarray,
               labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradient of the mean log loss for each field of the model."""
    codes, tanh, sigmoid, logits = _passages(model, inputs)
    weights = _attention(logits, firsts, text)
    pooled = np.add.reduceat(weights[:, None] * codes, firsts)
    error = (_sigmoid(pooled @ model.score + model.bias) - labels) / len(labels)
    to_pooled = (error[:, None] * model.score)[text]
    to_weights = (to_pooled * codes).sum(axis=1)
    to_logits = weights * (to_weights - np.add.reduceat(weights * to_weights, firsts)[text])
    to_gates = to_logits[:, None] * model.attend
    to_tanh, to_sigmoid = to_gates * sigmoid * (1 - tanh**2), to_gates * tanh * sigmoid * (1 - sigmoid)
    to_codes = weights[:, None] * to_pooled + to_tanh @ model.tanh_gate.T + to_sigmoid @ model.sigmoid_gate.T
    return (inputs.T @ (to_codes * (1 - codes**2)), codes.T @ to_tanh, codes.T @ to_sigmoid,
            (tanh * sigmoid).T @ to_logits, pooled.T @ error, error.sum(keepdims=True))


def train(labelled: DataFrame, text: str = "text", label: str = "label", **settings) -> AttentionModel:
    """Fit the model on a bounded set of texts labelled 0 or 1; rows without a label are left out.

    Training sees every passage. What reaches the driver is in proportion to the
    length of the texts, which the caller bounds. Without rows every text scores 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text"):
                bounds, texts = passage_bounds(part)
                bags = [passage_counts(part.data, bounds[first:last + 1]).tobytes() for first, last in zip(texts[:-1], texts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.rows.column(1), pa.array(bags, pa.binary())], ["label", "counts"])

    rows = (labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
            .filter("label IS NOT NULL").mapInArrow(run, "label double, counts binary").collect())
    rows.sort(key=lambda r: (r.label, r.counts))
    return fit([np.frombuffer(r.counts, np.uint8).reshape(-1, N_FEATURES) for r in rows],
               np.array([r.label for r in rows], np.float32), **settings)


def score(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """Append ``score``, the chance of label 1, computed from every passage of each text.

    Null and empty texts count as one passage without n-grams. An input column
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part: TextPart) -> list:
        model = shared.value
        bounds, texts = passage_bounds(part)
        codes, logits = [], []
        for low in range(0, len(bounds) - 1, PASSAGES_AT_ONCE):
            own = bounds[low:low + PASSAGES_AT_ONCE + 1]
            code, _, _, logit = _passages(model, _inputs(passage_counts(part.data, own)))
            codes.append(code)
            logits.append(logit)
        text_of = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
        weights = _attention(np.concatenate(logits), texts[:-1], text_of)
        pooled = np.add.reduceat(weights[:, None] * np.concatenate(codes), texts[:-1])
        return [_sigmoid(pooled @ model.score + model.bias).astype(float)]

    return with_text_results(docs, text, [T.StructField("score", T.DoubleType())], compute)


def document_scores(spark: SparkSession, folder: str, *, training_texts: int = 4000, training_bytes: int = 1 << 26,
                    threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from a sample of labelled ones.

    The sample has at most ``training_texts`` texts of ``training_bytes`` together.
    ``held_out`` marks the fifth of documents whose labels are never used.
    """
    docs = tables.documents(spark, folder, "doc_id", "text")
    held_out = F.coalesce(tables.id_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    known = (tables.labels(spark, folder).filter(~held_out & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    chosen = F.broadcast(tables.seeded_sample(known, "doc_id", training_texts))
    sizes = docs.join(chosen, "doc_id").select("doc_id", "quality", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    within = sizes.withColumn("total", F.sum("size").over(W.orderBy(F.xxhash64("doc_id"), "doc_id"))).filter(F.col("total") <= training_bytes)
    model = train(docs.join(F.broadcast(within.drop("size", "total")), "doc_id"), label="quality")
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= threshold).cast("int").alias("predicted"))
