"""Periodic runs against comparisons of all places and periods. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from linkweave.llm import periodic_runs


def plain_runs(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Stretches in which words ``period`` apart agree, less those that a shorter period explains."""
    found: list = []
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= 2 * period and not any(a <= i and a + n >= i + length and period % p == 0 for a, n, p in found):
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(x for x in found if x[1] >= max(min_length, min_repeats * x[2]))


def test_lyndon_words_and_runs_match_all_comparisons():
    rng = random.Random(1)
    for _ in range(600):
        letters = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(1, 40))]
        longest = [next((j for j in range(i + 1, len(letters)) if letters[i:] >= letters[j:]), len(letters)) - i
                   for i in range(len(letters))]
        assert periodic_runs.lyndon_lengths(np.array(letters)).tolist() == longest
        for least in ((2, 2), (6, 3)):
            assert list(map(tuple, periodic_runs.runs_of(np.array(letters), *least).tolist())) == plain_runs(letters, *least)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    rows = [(None, None), (1, ""), (2, " \n\t "), (3, "one two"), (3, "one two"), (4, "é x " * 50), (5, " a b\nc\t" * 9 + "a b"),
            (6, "x " * 23), (7, "x " * 24), (8, " ".join(f"w{i}" for i in range(60_000)))]
    for i in range(60):
        period = [f"w{rng.randrange(4)}" for _ in range(rng.randrange(1, 12))]
        words = [f"v{rng.randrange(3)}" for _ in range(20)] + period * rng.randrange(2, 8) + [f"v{rng.randrange(3)}" for _ in range(40)]
        rows.append((100 + i, rng.choice([" ", "\n", "  \t"]).join(words * rng.choice([1, 1, 3]))))
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, RUNS string, extra int")
    found = periodic_runs.find_runs(docs)
    assert found.columns == ["doc_id", "text", "extra", "runs", "collapsed"]
    for r in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        want = plain_runs(words, 24, 3) if len(words) < 1000 else []
        assert [tuple(x) for x in r.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(docs, min_repeats=1)
