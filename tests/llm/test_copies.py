"""Exact and near copies against brute force, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import types as T

from meterflow.llm.exact_copies import RadixTree, drop_copies, find_copies
from meterflow.llm.near_copies import drop_near_copies, find_near_copies

SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("row", T.StringType()), T.StructField("digest", T.StringType())]
)


def frame(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "d") for i, t in texts], SCHEMA).repartition(3)


def test_tree_keeps_each_string_once():
    tree, seen = RadixTree(), {}
    random.seed(1)
    for _ in range(3000):
        key = bytes(random.choices(b"ab", k=random.randrange(12)))
        value = tree.insert(key)
        value.setdefault("key", key)
        assert value["key"] == key
        assert seen.setdefault(key, value) is value


def test_exact_copies_match_grouping_by_text(spark):
    texts = [
        (i, ["Same text", "same TEXT", "É b", "é b", None, "", "x" * 5000][i % 7]) for i in range(60)
    ]
    texts += [(None, "same text"), (None, "only nulls"), (61, "twice"), (61, "twice")]
    found = find_copies(frame(spark, texts), keep="largest").collect()
    assert len(found) == len(texts)
    groups = {}
    for i, t in texts:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    for r in found:
        key = (r["row"]["text"] or "").encode().lower()
        own = groups[key]
        assert r["group_size"] == len(own)
        assert r["keep_id"] == max((i for i in own if i is not None), default=None)
        assert bytes(r["digest"]) == hashlib.sha256(key).digest()
    kept = drop_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "row", "digest"]
    assert sorted((r.text or "").encode().lower() for r in kept.collect()) == sorted(groups)


def test_null_and_empty_texts_of_different_tasks_are_one_group(spark):
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "61"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        texts = [(i, None if i < 4 else "", "r", "d") for i in range(8)]
        parts = spark.sparkContext.parallelize(texts, len(texts))  # each row in a task of its own
        found = find_copies(spark.createDataFrame(parts, SCHEMA)).collect()
        assert [r["row"]["doc_id"] for r in found if r["kept"]] == [0]
        assert {(r["keep_id"], r["group_size"]) for r in found} == {(0, 8)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def components(texts, width, percent):
    sets = {i: shingle_set(t, width) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}, {i: len(s) for i, s in sets.items()}


def test_near_copies_match_all_pairs(spark):
    random.seed(3)
    texts = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One two"), (905, "one two three")]
    for base in range(12):
        words = [f"w{random.randrange(400)}" for _ in range(random.choice([12, 60, 200]))]
        for copy in range(random.choice([1, 3, 20])):
            changed = [w if random.random() > 0.01 * copy else f"c{random.randrange(999)}" for w in words]
            texts.append((base * 50 + copy, " ".join(changed)))
    want, sizes = components(texts, 4, 80)
    found = find_near_copies(frame(spark, texts), width=4).collect()
    assert {r["row"]["doc_id"]: r["component_id"] for r in found} == want
    assert {r["row"]["doc_id"]: r["n_shingles"] for r in found} == sizes
    assert all(r["kept"] == (r["row"]["doc_id"] == r["component_id"]) for r in found)


def test_repeated_and_null_ids(spark):
    texts = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    found = find_near_copies(frame(spark, texts))
    assert found.where("kept").count() == 2
    assert {r.component_id for r in found.collect()} == {1, None}


def test_no_rows(spark):
    empty = frame(spark, [])
    assert drop_copies(empty).count() == 0
    assert drop_near_copies(empty).count() == 0
