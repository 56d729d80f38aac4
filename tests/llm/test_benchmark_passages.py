"""Passages of test items in documents, against a comparison of all windows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from linkweave.llm import benchmark_passages


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def shared(text: str | None, items: list[tuple], window: int) -> tuple[int, set[int], list[str]]:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        tested = words(item)
        n = min(window, len(tested))
        windows = {tuple(tested[i:i + n]) for i in range(len(tested) - n + 1)} if n else set()
        at = [i for i in range(len(own) - n + 1) if tuple(own[i:i + n]) in windows] if n else []
        hit |= {i + k for i in at for k in range(n)}
        if at and item_id is not None:
            found.add(str(item_id))
    return len(own), hit, sorted(found)


def made_up() -> tuple[list, list]:
    rng = random.Random(7)
    text = lambda n, k: " ".join(f"w{rng.randrange(k)}" for _ in range(n))
    items = [(i, text(rng.randrange(1, 30), 300)) for i in range(60)]
    items += [(70, None), (71, ""), (72, items[0][1]), (73, "Short: ITEM"), (74, "é"), (None, items[1][1]), (75, "same same " * 8)]
    docs = [(None, None), (1, ""), (2, " -- "), (3, "a short item, É é"), (3, "a short item, É é"), (4, "same " * 40),
            (5, " ".join(f"w{i}" for i in range(60_000)))]
    for i in range(80):
        parts = [text(rng.randrange(40), 300)]
        for _ in range(rng.randrange(4)):
            own = words(rng.choice(items)[1])
            a = rng.randrange(len(own) + 1)
            parts += [" ".join(own[a:a + rng.randrange(14)]).upper(), text(rng.randrange(5), 4)]
        docs.append((100 + i, rng.choice([" ", ", ", "\n"]).join(parts)))
    return docs, items


@pytest.mark.parametrize("item_bytes", [1 << 26, 1000])
def test_passages_match_all_windows(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(benchmark_passages, "ITEM_BYTES", item_bytes)
    docs, items = made_up()
    rows = spark.createDataFrame([(*r, 1, "own") for r in docs], "doc_id long, text string, ITEMS int, extra string")
    tested = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages.find_passages(rows, tested, window=5)
    assert found.columns == ["doc_id", "text", "extra", "n_words", "spans", "items"]
    for r in found.collect():
        n, hit, ids = shared(r.text, items, 5)
        assert (r.n_words, {i for a, b in r.spans for i in range(a, b)}, r["items"]) == (n, hit, ids)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    assert benchmark_passages.find_passages(rows.limit(0), tested).count() == 0
    assert benchmark_passages.find_passages(rows, tested.limit(0)).filter("size(spans) > 0 OR size(items) > 0").count() == 0


def test_contamination_of_documents(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        windows: dict = {}
        for item_id, item in items:
            own = words(item)
            for i in range(max(1, len(own) - 9) if own else 0):
                windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item_id))
        assert min(map(len, windows)) == 10
        got = {r.doc_id: tuple(r)[1:] for r in benchmark_passages.document_contamination(spark, folder).collect()}
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        assert len(got) == len(docs)
        for doc_id, text in docs:
            own = words(text)
            at = [i for i in range(len(own) - 9) if tuple(own[i:i + 10]) in windows]
            ids = sorted({x for i in at for x in windows[tuple(own[i:i + 10])]})
            hit = len({i + k for i in at for k in range(10)})
            digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
            assert got[doc_id] == (len(own), hit, len(ids), digest, hit > 0)
