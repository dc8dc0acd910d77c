"""Languages, the language model, nearest vectors and page texts on rows made up for the test."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm.language_model import log_gamma, score_texts
from meterflow.llm.languages import SWITCH, familiar_words, known_language, label_words, learn, predict
from meterflow.llm.neighbours import nearest
from meterflow.llm.pages import blocks, extract, own_text, shared_lines

ENGLISH = "the house is on the hill and the water runs down to the sea with all the stones of winter".split()
GERMAN = "das haus steht auf dem berg und das wasser fließt mit allen steinen des winters zum meer hinab".split()
RUSSIAN = "дом стоит на горе и вода течет вниз к морю со всеми камнями зимы".split()


def sample(words, seed, n=30):
    return " ".join(random.Random(seed).choices(words, k=n))


def labelled(spark):
    rows = [(i, sample(w, i), lang, "x") for lang, w in (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_and_their_passages(spark):
    languages = learn(labelled(spark))
    mixed = sample(ENGLISH, 1) + " " + sample(RUSSIAN, 2, 50)
    texts = [sample(ENGLISH, 99), sample(GERMAN, 98), mixed, None, "", "12 !", sample(RUSSIAN, 97)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r["row"]["doc_id"]: r for r in predict(docs, languages).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["en", "de", "ru", "und", "und", "und", "ru"]
    assert [(s.lang, s.words) for s in found[2].spans] == [("en", 30), ("ru", 50)]
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = known_language(docs, languages)
    assert kept.columns == docs.columns and kept.count() == 4
    nothing = learn(labelled(spark).limit(0))
    assert {r.lang_pred for r in predict(docs, nothing).collect()} == {"und"}


def test_texts_in_other_languages_go(spark):
    docs = labelled(spark).withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 30))  # a few words don't tell what is usual
    three = " ".join(sample(w, 5) for w in (ENGLISH, GERMAN, RUSSIAN))
    polish = "wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw"
    texts = [sample(ENGLISH, 99), sample(RUSSIAN, 98), polish, three, f"{sample(ENGLISH, 97)} {sample(RUSSIAN, 96, 90)}", "12 !", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def kept(languages):
        return sorted(r.doc_id for r in known_language(rows, languages).collect())

    assert kept(learn(docs)) == [0, 1, 3, 4]
    assert kept(learn(docs.where("lang != 'ru'"))) == [0, 3]
    assert kept(learn(docs.withColumn("lang", F.lit(None).cast("string")))) == [0, 1, 2, 3, 4]


def test_path_is_the_best_of_all_paths():
    random_scores = np.random.default_rng(1).normal(size=(13, 3)) * 3
    counts = np.array([5, 0, 1, 7])
    labels = label_words(random_scores, counts, switch=2.0)
    at = 0
    for n in counts:
        own = random_scores[at : at + n]

        def value(path, own=own):
            return sum(own[i, x] for i, x in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))

        if n:
            assert math.isclose(value(labels[at : at + n]), max(map(value, itertools.product(range(3), repeat=int(n)))))
        at += n


def test_familiar_words_are_the_best_path_of_two_states():
    gains = np.random.default_rng(2).normal(size=3000) * 9
    counts = np.array([0, 1, 999, 0, 2000])
    both = np.stack([gains, np.zeros(3000)], axis=1)
    both[[0, 1, 1000], 1] -= SWITCH
    assert (familiar_words(gains, np.zeros(3000), counts) == (label_words(both, counts) == 0)).all()


def test_model_is_a_distribution_and_learns(spark):
    x = np.array([0.5, 1.0, 7.25, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x])
    # Every continuation of one text by one byte, and its end: their chances after the text add up to one.
    texts = [(i, sample(ENGLISH, i)) for i in range(50)] + [(100, None), (101, sample(RUSSIAN, 1)), (102, "the hous"), (103, "")]
    texts += [(200 + b, "the hous" + chr(b)) for b in range(128)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.id: r for r in score_texts(docs, F.col("doc_id") < 50).collect()}
    assert len(found) == len(texts) and all(r.score < 0 for r in found.values())
    per_byte = {i: -r.score / (r.n_bytes + 1) for i, r in found.items()}
    assert per_byte[1] < 0.5 * per_byte[101]
    assert found[200 + ord("e")].score > found[200 + ord("q")].score
    words = [w for i in range(50) for w in [*texts[i][1].split(), None]]
    for i in (3, 100, 101):
        own = [*(dict(texts)[i] or "").split(), None]
        base = sum(math.log10((words.count(w) + 1) / (len(words) + len(set(words)) + 1)) for w in own)
        assert math.isclose(found[i].base_score, base) and found[i].n_tokens == len(own)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_are_right(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 8))
    vectors[50:150] = vectors[50]  # many copies
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1.0), (1001, [0.0] * 8, 1.0), (1002, [float("nan")] * 8, 1.0), (1003, [1.0], 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found: dict[int, list] = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0, share=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 400, 50))
    for q, got in found.items():
        close = np.round(unit @ unit[q], 12)
        close[q] = -2
        want = np.lexsort((np.arange(400), -close))[:5]
        assert [v for v, _ in got] == want.tolist()
        assert np.allclose([s for _, s in got], close[want])
    assert nearest(table.where("vec_id >= 1000 and vec_id < 1003"), F.lit(True)).count() == 0


def test_vectors_of_each_length_have_their_neighbours(spark):
    chance = np.random.default_rng(4)
    rows = [(i, chance.normal(size=8 if i < 30 else 5).tolist()) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id").isin(0, 35), k=3, share=1.0).collect()
    assert sorted((r.query_id, r.rank) for r in found) == [(q, n) for q in (0, 35) for n in (1, 2, 3)]
    assert all((r.query_id < 30) == (r.vec_id < 30) for r in found)


def test_shared_lines_are_a_longest_common_subsequence():
    chance = random.Random(6)
    for _ in range(200):
        a, b = ([chance.choice("abcd") for _ in range(chance.randrange(9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == table[-1][-1] and all(x in rest for x in shared)


PAGE = """<html><head><title>T</title></head><body><nav>Menu</nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>One <b>bo</b>ld<br>line<script>var x="</p>";</script><p>Two</article><footer>&copy; us"""


def test_page_texts(spark):
    assert blocks(PAGE)[0] == ["A & B", "One bold", "line", "Two"]
    plain = "<body><div>Site name</div><div>{}</div><div>All rights</div>"
    rows = [(1, "http://a.b/x", PAGE), (2, "http://h.c/1", plain.format("first")), (3, "http://h.c/2", plain.format("second"))]
    rows += [(4, None, None), (5, "http://lone.c/1", plain.format("third")), (6, "u", ""), (7, "u", "a < b")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract(pages).collect()}
    assert found[1] == "A & B One bold line Two"
    assert (found[4], found[5], found[6], found[7]) == ("", "Site name third All rights", "", "a < b")


def test_wrappers_named_like_furniture_keep_the_text():
    text = "The river rose over the old bridge and the town was cut off."
    body = f"<nav>Menu</nav><p>{text}</p><div class=sidebar>Side</div>"
    for page in (
        f"<body><form id=f>{body}</form>",
        f'<div>Site name</div><div class="layout has-sidebar">{body}</div>',
        f'<html class="cookie-consent"><body>{body}',
        f"<head><title>T</title><meta charset=utf-8><body>{body}",
        f"<head><title>T</title>{body}",
    ):
        article, other = blocks(page)
        assert not article and other[-1] == text and "Menu" not in other and "Side" not in other
    teaser = "<aside><article>Read on</article></aside>"
    for page in (f"<form><main>{text}</main>{teaser}</form>", f"<div>Skip</div><div class=banner-page><article>{text}</article>{teaser}</div>"):
        assert blocks(page)[0] == [text]
    assert blocks(f"<div>{text}</div>{teaser}") == ([], [text])
    comments = "<article>I saw it too.</article>" * 50
    assert blocks(f"<div>{text}</div><div id=comments>{comments}</div>") == ([], [text])


def test_lines_of_the_nearest_page_go():
    def page(path, *lines, host="h"):
        return {"host": host, "path": path, "article": None, "lines": list(lines)}

    first, second = page("/a/1", "Site", "one", "All rights"), page("/a/2", "Site", "two", "All rights")
    far = page("/b", "Site", "two")
    assert own_text(second, first, far) == "two"
    assert own_text(second, None, page("/a/2", *second["lines"])) == "Site two All rights"
    assert own_text(second, page("/a/1", "Site", host="g"), None) == "Site two All rights"
