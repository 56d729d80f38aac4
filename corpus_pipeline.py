"""Prepare a corpus for training: from raw documents to varied token sequences.

Each stage takes what the one before it kept. Its result is written to shared
storage and read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm import jaccard_join, language_id, secret_scan, sentence_pieces, source_mix, tables
from linkweave.plans.common import stored

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """Run ``work`` with further columns under names that none of its own can have.

    Of the columns that it makes, those ``added`` stay and replace any of the same name.
    """
    docs = docs.drop(*added)
    names = {c: f"_further_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT}
    found = work(docs.withColumnsRenamed(names))
    return found.withColumnsRenamed({v: k for k, v in names.items()}).select(*[f"`{c}`" for c in docs.columns], *added)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or of no clear language; a missing ``lang`` is filled in.

    Where no document has a ``lang`` to learn from, all texts with letters stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _apart(docs, lambda d: language_id.identify(d, model)
                  .filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5))
                  .withColumn("lang", F.coalesce("lang", "lang_pred")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _apart(docs, jaccard_join.one_of_each_group)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    return _apart(docs, lambda d: secret_scan.find(d, ratios)
                  .withColumn("text", secret_scan.redacted(F.col("text"), F.col("secret_spans")))
                  .withColumn("n_chars", F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources meet their weights; a repeated one has a row each time, told apart by ``copy``."""
    return _apart(docs, lambda d: source_mix.mix(d, copy="copy"), "copy")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, with merges left out at random by seed, anew in each copy."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode(docs, sentence_pieces.read_vocabulary(model_file), row_key=("doc_id", "copy"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("token pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
