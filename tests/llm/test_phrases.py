"""Phrases against plain counting of every word sequence."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterflow.llm.phrases import find_phrases

SCHEMA = "text string, lang string, a string, n int"


def plain_phrases(rows, least: int, longest: int = 5, percent: int = 100) -> set:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        for p, a in found.items():
            inside = (q for q in found if len(q) > len(p) and 100 * found[q] >= percent * a)
            if any(q[i : i + len(p)] == p for q in inside for i in range(len(q) - len(p) + 1)):
                continue
            cuts = [(1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.add((lang, " ".join(p), a, count[p[:k]], count[p[k:]], totals[lang], score))
    return out


@pytest.mark.parametrize("seed,percent", [(1, 100), (2, 100), (3, 80)])
def test_phrases_equal_plain_counting(spark, seed, percent):
    random = np.random.default_rng(seed)
    words = ["the", "The", "of", "é", "straße", "a", "x-1", "\x00b", "to"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!"]
    fixed = "in the long run"
    rows = []
    for _ in range(300):
        n = int(random.integers(0, 40))
        parts = [str(random.choice(words)) + str(random.choice(marks)) for _ in range(n)]
        parts.insert(int(random.integers(0, n + 1)), fixed + str(random.choice(marks)))
        rows.append(("".join(parts), [None, "und", "en", "fr"][int(random.integers(0, 4))], "a", 1))
    rows += [(None, "en", "a", 1), ("", None, "a", 1), (" . ", "xx", None, None), ("same words here " * 50, "en", "a", 1)]
    got = find_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), least=12, percent=percent).collect()
    assert len(got) > 50
    assert {tuple(r) for r in got} == plain_phrases(rows, 12, percent=percent)
    assert len(got) == len({tuple(r) for r in got})


def test_no_rows(spark):
    assert find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [(r["text"], r["lang"]) for r in docs.select("text", "lang").collect()]
    assert {tuple(r) for r in find_phrases(docs, least=20).collect()} == plain_phrases(rows, 20)
