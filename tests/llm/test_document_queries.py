"""Queries over whole document tables against plain versions. All texts and sources are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from linkweave.llm import jaccard_join, language_id, passage_attention, quality_rules, secret_scan, source_mix, token_counts

SOURCES = ["a", "b\x0b", 'c"', "c\x1f", None, "é", "a\\", "\n"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(9)
    rows = []
    for i in range(160):
        lang = ("en", "de")[i % 2]
        own = {"en": "the of and river stone bright walking".split(), "de": "der die und über größe straße".split()}[lang]
        rows.append((i, " ".join(rng.choice(own) for _ in range(rng.randrange(60, 90))), lang, SOURCES[i % 8], 1))
    rows += [(200 + i, *rows[i % 5][1:3], "a", 1) for i in range(40)] + [(300, None, None, None, None), (301, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(7).write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(r[0], int(r[2] == "en"), 0) for r in rows if r[2]], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


def test_mix_keeps_every_document(spark, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = source_mix.document_mix(spark, folder).collect()
    sizes, taken, targets = {}, {}, {}
    for r in got:
        source = docs[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or "")) and 0 <= r.taken <= 2 * r.size
        sizes[source], taken[source] = sizes.get(source, 0) + r.size, taken.get(source, 0) + r.taken
        targets.setdefault(source, set()).add((r.source_size, r.target))
    assert sorted(r.doc_id for r in got) == sorted(docs)
    assert targets == {s: {(sizes[s], t)} for s, t in source_mix.cyclic_targets(sizes).items()}
    assert all(abs(taken[s] - source_mix.cyclic_targets(sizes)[s]) <= 100 for s in sizes)


def test_columns_named_like_working_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit("own") for c in ("_SIZE", "_draw", "_copies", "_set", "_id", "_place")})
    for rows in (source_mix.mix(docs), jaccard_join.one_of_each_group(docs)):
        assert rows.columns == docs.columns
        assert rows.filter("_SIZE <> 'own' OR _draw <> 'own' OR _copies <> 'own' OR _set <> 'own' OR _id <> 'own' OR _place <> 'own'").isEmpty()
        assert not rows.isEmpty()


def test_equal_texts_are_judged_equally(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for query in (quality_rules.document_quality, language_id.document_languages, passage_attention.document_scores):
        found: dict = {}
        for r in query(spark, folder).collect():
            own = {k: v for k, v in r.asDict().items() if k not in ("doc_id", "held_out")}
            if query is passage_attention.document_scores:  # matrix products may differ in their last digits
                own["score"] = round(own["score"], 4)
            found.setdefault(texts[r.doc_id], set()).add(tuple(own.items()))
        assert all(len(x) == 1 for x in found.values()), query


def test_held_out_documents_are_predicted(spark, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = [r for r in language_id.document_languages(spark, folder).collect() if r.held_out]
    assert len(held_out) > 20 and all(r.lang_pred == docs[r.doc_id].lang for r in held_out if docs[r.doc_id].text)
    scored = [r for r in passage_attention.document_scores(spark, folder).collect() if r.held_out and docs[r.doc_id].text]
    assert len(scored) > 20 and all((r.score > 0.5) == (docs[r.doc_id].lang == "en") for r in scored)


def test_queries_on_empty_tables(spark, empty):
    for query in (source_mix.document_mix, quality_rules.document_quality, language_id.document_languages, jaccard_join.document_groups,
                  passage_attention.document_scores, secret_scan.document_secrets, token_counts.document_token_counts):
        assert query(spark, empty).count() == 0, query


def test_many_alike_texts_that_are_not_linked(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    common = " ".join(f"shared{i}" for i in range(24))
    rows = [(i, f"{common} own{i}a own{i}b own{i}c own{i}d") for i in range(80)] + [(100 + i, f"{common} own{i}a own{i}b own{i}c own{i}d end") for i in range(20)]
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85).collect()}
    assert got == {i: i % 100 for i, _ in rows}
