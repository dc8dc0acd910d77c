"""Names the language of texts, and of the passages within texts of several languages.

The scripts of a word's letters leave some languages as candidates. Each gets a score for the word
from the letter sequences that it shares with that language, and a Viterbi path through the text,
on which a change of language has its price, labels the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.text import WHITE, flat, mix, runs, words
from meterflow.sources.tables import read_table

UNKNOWN = "und"
#: Letter sequences of one to four bytes are counted in so many slots for each language.
SLOTS = 1 << 16
#: Documents of each language to learn from, about, drawn evenly from all of them.
LEARN_FROM = 3000
#: What a change of language costs, in natural logarithms of probability.
SWITCH = 12.0
#: Words whose logarithm a byte is so far below what is usual in their language are in another one. Texts in
#: the learned languages stay within 0.5 of it, most in others are 1.3 to 5 below.
STRANGE = 1.0

#: First code points of Unicode's ranges, with the script that begins there.
SCRIPT_STARTS = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0780, "other"),
    (0x0900, "devanagari"),
    (0x0980, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
)
SCRIPTS = sorted({s for _, s in SCRIPT_STARTS})
_STARTS = np.array([s for s, _ in SCRIPT_STARTS])
_SCRIPT = np.array([SCRIPTS.index(s) for _, s in SCRIPT_STARTS])


def script_bits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word a bit for each script of its characters beyond ASCII; 0 for plain ASCII."""
    bits = np.zeros(len(data), dtype=np.int64)
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return np.zeros(len(starts), dtype=np.int64)
    after = np.minimum(lead[:, None] + np.array([1, 2]), len(data) - 1)
    one, two = (data[after] & 0x3F).astype(np.int64).T
    first = data[lead].astype(np.int64)
    point = np.where(first < 0xE0, (first & 0x1F) << 6 | one, (first & 0x0F) << 12 | one << 6 | two)
    point[first >= 0xF0] = 0x20000  # beyond the basic plane: rare characters of no one script
    script = _SCRIPT[np.searchsorted(_STARTS, point, side="right") - 1]
    bits[lead] = np.where(point >= 0x20000, 0, 1 << script)
    return np.bitwise_or.reduceat(bits, starts) if len(starts) else np.zeros(0, dtype=np.int64)


def slots(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the slots of the sequences of 1 to 4 bytes that end there.

    A sequence lies within a word but may begin with the white space before it, which marks the
    word's beginning. Slot 0 stands for no sequence."""
    n = len(data)
    out = np.zeros((4, n), dtype=np.int64)
    gram = np.zeros(n, dtype=np.uint64)
    within = ~WHITE[data]
    for size in range(1, 5):
        back = np.full(n, 10, dtype=np.uint8)  # before a text there is white space
        back[size - 1 :] = data[: max(n - size + 1, 0)]
        if size > 1:
            first = (offsets[:-1, None] + np.arange(size - 1)).ravel()
            back[first[first < n]] = 10
        gram |= back.astype(np.uint64) << np.uint64(8 * (size - 1))
        slot = mix(gram + np.uint64(size << 40)) % np.uint64(SLOTS - 1) + np.uint64(1)
        out[size - 1] = np.where(within, slot, np.uint64(0))
        if size > 1:
            within &= ~WHITE[back]
    return out


@dataclass
class Languages:
    """Learned languages: their names, a score for each slot, and the scripts that each is written in."""

    names: list[str]
    scores: np.ndarray  # slots x languages
    scripts: np.ndarray  # a bit for each script
    usual: np.ndarray  # the mean score of a byte

    def word_scores(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        per_byte = np.zeros((len(data) + 1, len(self.names)))
        for row in slots(data, offsets):
            per_byte[1:] += self.scores[row]
        np.cumsum(per_byte, axis=0, out=per_byte)
        found = (per_byte[ends] - per_byte[starts]) / 4  # each byte counts in sequences of four sizes
        bits = script_bits(data, starts, ends)[:, None]
        # A language that doesn't write these letters is no candidate, unless no language does.
        fits = (bits & self.scripts) == bits
        return np.where(fits | ~fits.any(axis=1, keepdims=True), found, found - 50.0)


def label_words(scores: np.ndarray, counts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best path of languages through each text's words.

    ``scores`` has the words of all texts in turn, ``counts`` how many each text has. All texts are
    stepped through side by side, the longest first, so each step is one array operation."""
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    length = counts[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), side="left")  # texts that reach the step
    came = np.zeros(scores.shape, dtype=np.int8 if scores.shape[1] < 128 else np.int16)
    best = np.zeros((len(counts), scores.shape[1]))
    own = np.arange(scores.shape[1])
    for t in range(longest):
        n = active[t]
        now = best[:n]
        if t:
            top = now.argmax(axis=1)
            high = now[np.arange(n), top] - switch
            stay = now >= high[:, None]
            came[begin[:n] + t] = np.where(stay, own, top[:, None])
            now = np.where(stay, now, high[:, None])
        best[:n] = now + scores[begin[:n] + t]
    labels = np.zeros(len(scores), dtype=np.int64)
    state = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = state[:n]
        if t:
            state[:n] = came[at, state[:n]]
    return labels


def learn(
    docs: DataFrame, per_language: int = LEARN_FROM, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> Languages:
    """Count the letter sequences of about ``per_language`` documents of each language.

    Rows without text or language are left out. What reaches the driver is a row for each language
    and slot at most."""
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(F.col(lang_column).alias("lang")).count().collect()}
    names = sorted(sizes)
    if not names:
        return Languages([], np.zeros((SLOTS, 0)), np.zeros(0, dtype=np.int64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, per_language / sizes[n]))])
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("learn")), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(draw < share[F.col(lang_column)]).select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {n: (np.zeros(SLOTS, dtype=np.int64), np.zeros(len(SCRIPTS), dtype=np.int64)) for n in names}
        for whole in batches:
            for batch in runs(whole):
                langs = batch.column(0).to_pylist()
                for name in set(langs):
                    data, offsets = flat(batch.filter(pa.array([x == name for x in langs])).column(1))
                    grams, scripts = found[name]
                    for row in slots(data, offsets):
                        grams += np.bincount(row, minlength=SLOTS)
                    starts, ends, _ = words(data, offsets)
                    bits = script_bits(data, starts, ends)
                    scripts += [(bits >> k & 1).sum() for k in range(len(SCRIPTS))]
        for name, (grams, scripts) in found.items():
            at = np.flatnonzero(grams[1:]) + 1
            kinds = np.flatnonzero(scripts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * (len(at) + len(kinds)), pa.string()),
                    pa.array(np.concatenate([at, -1 - kinds]), pa.int64()),
                    pa.array(np.concatenate([grams[at], scripts[kinds]]), pa.int64()),
                ],
                ["lang", "slot", "n"],
            )

    rows = chosen.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    grams, scripts = np.zeros((SLOTS, len(names))), np.zeros((len(SCRIPTS), len(names)))
    column = rows["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(dtype=np.int64)
    slot, n = rows["slot"].to_numpy(), rows["n"].to_numpy()
    grams[slot[slot > 0], column[slot > 0]] = n[slot > 0]
    scripts[-1 - slot[slot < 0], column[slot < 0]] = n[slot < 0]
    scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * SLOTS))
    scores[0] = 0
    usual = (np.exp(scores) * scores).sum(axis=0)
    # A script counts as a language's own from one in a hundred of its words beyond ASCII.
    own = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    return Languages(names, scores.astype(np.float32), (own * (1 << np.arange(len(SCRIPTS)))[:, None]).sum(axis=0), usual)


def familiar_words(scores: np.ndarray, usual: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each word lies in a passage that is in its language, not in one that was never learned.

    ``scores`` has each word's score in its language, ``usual`` what is usual there for its length, less
    what it may fall short. A text, and each passage, counts as familiar until its words speak against it."""
    # The best path of two states, by how far the one is ahead of the other after each word. A lead over
    # the price of a change settles the words back to the lead before it; so does the end of a text.
    leads: list[float] = []
    gains, at = (scores - usual).tolist(), 0
    for n in counts.tolist():
        lead = SWITCH
        for gain in gains[at : at + n]:
            lead = (SWITCH if lead > SWITCH else -SWITCH if lead < -SWITCH else lead) + gain
            leads.append(lead)
        at += n
    ahead = np.array(leads)
    settled = np.abs(ahead) > SWITCH
    settled[np.cumsum(counts)[counts > 0] - 1] = True
    places = np.where(settled, np.arange(len(ahead)), len(ahead))
    return ahead[np.minimum.accumulate(places[::-1])[::-1]] >= 0


def predict(
    docs: DataFrame, languages: Languages, id_column: str = "doc_id", text_column: str = "text", familiar: bool = False
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists the passages in order, each with its language and number of words. ``lang_pred``
    is the language with the most letters and ``score`` its share of them, from 0 to 1. Text that is
    null or has no letter, and any text when no language was learned, is ``und`` with score 0 and no
    spans. Columns of any name are carried in ``row``.

    The language is the likeliest of those learned, also for text in none of them. With ``familiar``
    there is a column of that name, the share of letters in passages that are in a learned language.
    When none was learned, nothing tells passages apart, and it is 1 for any text with a letter.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    span = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.LongType())]))
    schema = T.StructType(
        [rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("spans", span)]
    )
    if familiar:
        schema.add("familiar", T.DoubleType())
    names = np.array([*languages.names, UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in runs(whole):
                texts, n = batch.column(1), len(batch)
                best, score = np.full(n, len(languages.names)), np.zeros(n)
                spans = pa.array([[]] * n, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))
                letters = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], dtype=bool)
                share = letters.astype(float)
                data, offsets = flat(texts)
                starts, ends, owner = words(data, offsets)
                wanted = letters[owner]
                starts, ends, owner = starts[wanted], ends[wanted], owner[wanted]
                if len(starts) and languages.names:
                    counts = np.bincount(owner, minlength=n)
                    scores = languages.word_scores(data, offsets, starts, ends)
                    labels = label_words(scores, counts)
                    alpha = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122) | (data >= 0xC0))])
                    weight = np.zeros((n, len(languages.names)))
                    size = alpha[ends] - alpha[starts] + 1e-9
                    np.add.at(weight, (owner, labels), size)
                    found = counts > 0
                    if familiar:
                        own = scores[np.arange(len(labels)), labels]
                        known = familiar_words(own, (languages.usual[labels] - STRANGE) * (ends - starts), counts)
                        share[found] = np.bincount(owner, size * known, n)[found] / np.bincount(owner, size, n)[found]
                    best[found] = weight[found].argmax(axis=1)
                    score[found] = weight[found].max(axis=1) / weight[found].sum(axis=1)
                    change = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | np.diff(labels, prepend=-1).astype(bool))
                    kinds = pa.array(names[labels[change]], pa.string())
                    sizes = pa.array(np.diff(np.append(change, len(owner))), pa.int64())
                    ends_at = np.searchsorted(owner[change], np.arange(n + 1))
                    spans = pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), pa.StructArray.from_arrays([kinds, sizes], ["lang", "words"]))
                columns = [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), spans]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(share)] if familiar else columns, schema.names)

    return rows.mapInArrow(label, schema)


def remainder(column: Column, n: int) -> Column:
    """CRC-32 of a value written as text, modulo ``n``: a fixed split of the rows into parts."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % n


def known_language(docs: DataFrame, languages: Languages, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is mostly in the languages, one or several, columns as they were.

    When no language was learned, all rows with a letter stay."""
    return predict(docs, languages, familiar=True).where((F.col("familiar") > 0) & (F.col("familiar") >= least)).select("row.*")


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    found = predict(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select(F.col("row.doc_id").alias("doc_id"), (remainder(F.col("row.doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
