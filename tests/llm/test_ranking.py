"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import ranking
from meterflow.llm.ranking import Grid, rank_documents


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, queries, k=20):
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    out = []
    for q, text, *_ in queries:
        scores = []
        for i, c, n in counts:
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(q, r + 1, i, -s) for r, (s, _, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def ranked(spark, docs, queries, k=20, parts=3):
    d = spark.createDataFrame(docs, "doc_id long, text string, item_id string, score int").repartition(parts)
    q = spark.createDataFrame(queries, "item_id string, text string, doc_id int")
    return sorted([tuple(r) for r in rank_documents(d, q, k).collect()], key=str)


@pytest.mark.parametrize("seed", range(4))
def test_equals_scoring_all(spark, seed, monkeypatch):
    monkeypatch.setattr(ranking, "TOGETHER", 3)
    random = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "É", "x1"]
    chance = 1 / np.arange(1, 65)

    def draw(n: int) -> str:
        return random.choice(["/", " ", "-"]).join(random.choice(words, n, p=chance / chance.sum()))

    docs = [(i, draw(int(random.integers(0, 80))), "x", 1) for i in range(400)]
    docs += [(1000 + i, docs[7][1], None, 1) for i in range(60)] + [(None, "w1 w2", None, 1), (2000, None, None, 1), (2001, "", None, 1)]
    queries = [(f"q{i}", draw(int(random.integers(1, 30))), 1) for i in range(12)]
    queries += [("copy", docs[7][1], 1), ("none", None, 1), ("odd", "!?", 1), ("new", "unheard of", 1), (None, "w3 w3 w3", 1)]
    assert ranked(spark, docs, queries) == plain_ranking(docs, queries)


def test_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_BYTES", 20)
    docs = [(i, f"a{i % 7} b{i % 5} c", "x", 1) for i in range(50)]
    queries = [(f"q{i}", f"a{i} b{i} c", 1) for i in range(9)]
    assert ranked(spark, docs, queries, 5) == plain_ranking(docs, queries, 5)


def test_grid_keeps_ties():
    grid = Grid(np.array([0, 0, 1, 1, 2]), np.array([3, 9, 3, 4, 9]), np.array([5, 5, 2, 7, 2]))
    column, score = grid.best(np.array([0, 1, 2]), np.array([1, 1, 1]), 1, 1)
    assert sorted(zip(column.tolist(), score.tolist(), strict=True)) == [(3, 7), (4, 7), (9, 7)]


def test_no_rows(spark):
    assert ranked(spark, [], [("q", "a b", 1)]) == []
    assert ranked(spark, [(1, "a b", "x", 1)], []) == []
