"""Finds the word sequences of each language that occur together more often than their parts suggest.

Every phrase has a stripe: a counter of the words that follow it. Tasks count the stripes of their texts,
and equal elements are added up over all tasks. An element's key is the longer phrase that it makes, so the
same rows answer all questions: an element is an extension of its prefix, its count is the total of its own
stripe, and the largest element before or after a phrase tells whether a longer one stands for it.

Stripes travel in parts, so that of a very common word is spread over all tasks. A phrase can only be
frequent if the phrases that it begins and ends with are, so each length counts only what the one before
left over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.text import RUN_BYTES, flat, mix, runs, spans, word_hashes
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

#: Bytes that end a piece of text; no phrase goes across them.
BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
OUTSIDE = BREAK.copy()
OUTSIDE[[9, 32]] = True

#: Elements that a task adds up before it sends them on.
BUFFER = 2_000_000
#: Words of the corpus for each part of the stripes; a part has at most as many elements.
PART_WORDS = 2_500_000
#: The filter of frequent phrases has two to this power of bits, 16 MB, whatever the corpus holds. Phrases
#: that it lets through by chance are counted in vain, and dropped for their count.
FILTER_BITS = 27


def _words(column: pa.Array, language: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes, where each word starts and ends, its row, a number of its piece, and its key, which differs by language."""
    data, offsets = flat(column)
    starts, ends, rows = spans(data, offsets, OUTSIDE)
    piece = np.cumsum(BREAK[data])[starts] + rows if len(starts) else starts
    return data, starts, ends, rows, piece, mix(word_hashes(data, starts, ends) + language[rows])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word of each language occurs, added up over many texts at a time."""
    held: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        rows = pa.concat_tables(held)
        held.clear()
        names, first, place = np.unique(rows["key"].to_numpy(), return_index=True, return_inverse=True)
        total = np.bincount(place, rows["n"].to_numpy(), len(names)).astype(np.int64)
        rows = rows.combine_chunks().take(pa.array(first))
        return rows.set_column(rows.schema.get_field_index("n"), "n", pa.array(total)).combine_chunks().to_batches(max_chunksize=100_000)

    waiting = 0
    for whole in batches:
        for batch in runs(whole):
            data, starts, ends, rows, _, keys = _words(batch.column(1), batch.column(2).to_numpy().view(np.uint64))
            names, first, count = np.unique(keys, return_index=True, return_counts=True)
            text = data.tobytes()
            words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            lang, word = batch.column(0).take(pa.array(rows[first])), pa.array(words, pa.binary()).cast(pa.string())
            held.append(pa.table({"lang": lang, "key": names.view(np.int64), "word": word, "n": count}))
            waiting += len(names)
            if waiting > BUFFER // 2:
                yield from flush()
                waiting = 0
    if waiting:
        yield from flush()


def _passed(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of the phrase that begins with one phrase and ends with another, all words but one in common."""
    return mix(prefix * np.uint64(3) + suffix)


def _count_phrases(length: int, frequent, parts: int):
    """Stripes of phrases of so many words, for those that begin and end with a frequent phrase.

    A row holds one part of many stripes, as arrays in order of the prefix. The key of the whole phrase names
    the part, so a long stripe is spread over all of them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent.value, np.uint8)
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            prefix, suffix = np.concatenate(held, axis=1)
            held.clear()
            names, first, count = np.unique(_joined(prefix, suffix), return_index=True, return_counts=True)
            part = (names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            bounds = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
            rows = []
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                own = prefix[first[start:stop]]
                order = np.argsort(own)
                columns = own[order], suffix[first[start:stop][order]], count[start:stop][order].astype(np.uint32)
                rows.append((int(part[start]), *(c.tobytes() for c in columns)))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["part", "prefix", "suffix", "n"])

        waiting = 0
        for whole in batches:
            for batch in runs(whole):
                *_, piece, shorter = _words(batch.column(1), batch.column(2).to_numpy().view(np.uint64))
                if len(shorter) < length:
                    continue
                for _ in range(2, length):
                    shorter = _joined(shorter[:-1], shorter[1:])
                known = _passed(shorter, bits)
                at = np.flatnonzero(known[:-1] & known[1:] & (piece[: len(piece) - length + 1] == piece[length - 1 :]))
                held.append(np.stack([shorter[at], shorter[at + 1]]))
                waiting += len(at)
                if waiting > BUFFER:
                    yield flush()
                    waiting = 0
        if waiting:
            yield flush()

    return work


def _merge(least: int):
    """Add up equal elements of one part of all stripes, and keep the frequent ones."""

    def work(rows: pa.Table) -> pa.Table:
        prefix, suffix = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint64) for c in ("prefix", "suffix"))
        count = np.frombuffer(b"".join(rows["n"].to_pylist()), np.uint32)
        keys = _joined(prefix, suffix)
        order = np.argsort(keys)
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        total = np.add.reduceat(count[order].astype(np.int64), first)
        kept = total >= least
        own = order[first[kept]]
        return pa.table({"key": keys[own].view(np.int64), "prefix": prefix[own].view(np.int64), "suffix": suffix[own].view(np.int64), "a": total[kept]})

    return work


def _filter(phrases: DataFrame) -> bytes:
    """One bit for the hash of each phrase, in a field of fixed size."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    found = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    field = np.zeros(1 << FILTER_BITS - 6, dtype="<i8")
    field[found["at"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return field.tobytes()


#: The weakest cut of a phrase: its score, how many words come before it, and how often both parts occur.
#: Products of three counts pass 64 bits, so they are decimals of 38 digits.
_CUT = """array_min(transform(heads, (l, i) -> struct(
    (cast(1000 as decimal(4,0)) * cast(a as decimal(19,0)) * cast(n as decimal(15,0)))
        div (cast(l as decimal(19,0)) * cast(element_at(tails, size(tails) - i) as decimal(19,0))) as score,
    i as place, l, element_at(tails, size(tails) - i) as r)))"""


def find_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, percent: int = 100, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in their language.

    Returns ``lang``, ``phrase``, ``a`` (how often it occurs), ``l`` and ``r`` (how often its two parts do, at
    the cut with the lowest score), ``n`` (all words of the language) and ``score``: a thousand times the
    factor by which the phrase is more frequent than its parts would meet by chance. A phrase inside a
    longer frequent one that occurs at least ``percent`` percent as often is left out.

    A to Z count as a to z. Null is the language ``und``. Null and empty texts have no words; repeated rows
    count each time; other columns don't matter; no rows give no rows. Words and phrases are told apart by
    hashes of 64 bits.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "phrases")
    lang = F.coalesce(F.col(lang_column), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col(text_column).alias("text"), F.xxhash64(lang).alias("code"))
    found = texts.mapInArrow(_count_words, "lang string, key long, word string, n long")
    common = F.col("a") >= least
    words = (
        found.groupBy("key", "lang", "word").agg(F.sum("n").alias("a"))
        # Rare words matter for the total of their language alone, so they become one row there.
        .groupBy(F.when(common, F.col("key")).alias("key"), "lang", F.when(common, F.col("word")).alias("word"))
        .agg(F.sum("a").alias("a"))
    )
    words = space.save(words, "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    parts = 1 + (words.agg(F.sum("a")).first()[0] or 0) // PART_WORDS
    none = F.array().cast("array<long>")
    level = words.where("key is not null").select("key", "lang", F.array("word").alias("words"), "a", none.alias("heads"), none.alias("tails"))
    kept = []
    for length in range(2, longest + 1):
        frequent = spark.sparkContext.broadcast(_filter(level))
        counted = texts.mapInArrow(_count_phrases(length, frequent, parts), "part long, prefix binary, suffix binary, n binary")
        stripes = counted.groupBy("part").applyInArrow(_merge(least), "key long, prefix long, suffix long, a long")
        before = level.select(F.col("key").alias("prefix"), "lang", "words", F.col("a").alias("l"), "heads")
        after = level.select(F.col("key").alias("suffix"), F.element_at("words", -1).alias("word"), F.col("a").alias("r"), "tails")
        longer = stripes.join(before, "prefix").join(after, "suffix").select(
            "key", "prefix", "suffix", "lang", F.array_append("words", F.col("word")).alias("words"), "a",
            F.array_append("heads", F.col("l")).alias("heads"), F.array_append("tails", F.col("r")).alias("tails"),
        )
        longer = space.save(longer, f"phrases-{length}")
        frequent.unpersist()
        if length > 2:
            around = longer.select(F.explode(F.array("prefix", "suffix")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("most"))
            stands = F.coalesce(100 * F.col("most") >= percent * F.col("a"), F.lit(False))
            kept.append(level.join(around, "key", "left").where(~stands))
        level = longer
    kept.append(level)
    columns = ["lang", "words", "a", "heads", "tails"]
    phrases = kept[0].select(columns)
    for more in kept[1:]:
        phrases = phrases.unionByName(more.select(columns))
    return phrases.join(totals, "lang").withColumn("cut", F.expr(_CUT)).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = find_phrases(read_table(spark, root, "documents")).withColumn("rank", F.row_number().over(order))
    return found.where("rank <= 2000").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
