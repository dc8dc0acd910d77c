"""The probability of texts under a model of bytes, by context-tree weighting.

A byte is eight binary decisions. Each decision has a tree of contexts, the bytes before, one more at
each depth, and each context a Krichevsky-Trofimov estimate from its counts of zeros and ones. The
model mixes the estimates of all depths, each weighted by how well it explains what was learned.

What the model knows of a byte depends on the bytes before it up to the greatest depth, so one table
holds a log-probability for each such byte sequence. Texts are dealt into blocks of bounded size; a
block names the sequences and words that it needs, and gets their values by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.languages import remainder
from meterflow.llm.text import RUN_BYTES, flat, runs, word_hashes, words
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

DEPTH = 5
#: Text in a block, in bytes, about.
BLOCK_BYTES = 16 << 20
#: Stands before and after each text; no byte of UTF-8 has this value.
EDGE = 0xFF
#: The end of a text among the words.
END_WORD = 0
SEQUENCE, WORD = 0, 1
#: Byte sequences that a task scores at once.
CHUNK = 400_000


def sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of each text, and the edge after it, the byte with the DEPTH bytes before it.

    The byte itself is lowest, the one just before it highest, so sequences in order have contexts
    in order."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    framed = np.full(len(data) + n * (DEPTH + 1), EDGE, dtype=np.int64)
    row = np.repeat(np.arange(n), sizes)
    framed[np.arange(len(data)) + DEPTH + row * (DEPTH + 1)] = data
    out = framed.copy()
    for back in range(1, DEPTH + 1):
        out[back:] |= framed[:-back] << 8 * (DEPTH + 1 - back)
    wanted = np.ones(len(framed), dtype=bool)
    starts = offsets[:-1] + np.arange(n) * (DEPTH + 1)
    wanted[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return out[wanted]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by eight."""
    product = np.ones_like(x)
    for k in range(8):
        product = product * (x + k)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


def _mixed(estimate: np.ndarray, children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of a context's data, half from its own estimate and half from the contexts
    below it, and the weight that its own estimate has after the data."""
    total = np.logaddexp(estimate, children) - math.log(2)
    return total, np.exp(estimate - math.log(2) - total)


def _tree(keys: np.ndarray, counts: np.ndarray, bit: int, top: int) -> list[dict[str, np.ndarray]]:
    """The contexts of one of a byte's eight decisions, from depth DEPTH up to depth ``top``.

    Each level has the counts, the log-probability, the own weight, and ``up``: for each context of the
    level below (for each sequence at first) its place in this level."""
    byte = keys & 0xFF
    node = 1 << bit | byte >> 8 - bit  # the bits of this byte so far, after a one
    one = (byte >> 7 - bit & 1).astype(np.float64)
    context = keys >> 8
    below, levels = context << 8 | node, []
    zeros, ones = counts * (1 - one), counts * one
    children = None
    for depth in range(DEPTH, top - 1, -1):
        own = (below >> 8 >> 8 * (depth < DEPTH)) << 8 | below & 0xFF
        names, up = np.unique(own, return_inverse=True)
        zeros, ones = np.bincount(up, zeros, len(names)), np.bincount(up, ones, len(names))
        total, weight = block_probability(zeros, ones), np.ones(len(names))
        if children is not None:
            total, weight = _mixed(total, np.bincount(up, children, len(names)))
        levels.append({"names": names, "up": up, "zeros": zeros, "ones": ones, "total": total, "weight": weight})
        below, children = names, total
    return levels


#: Contexts of this depth and deeper are complete within a part of the table; those above are few
#: enough for one small array.
SPLIT = 2


def top_levels(keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """What a part of the table adds to the contexts of one byte: zeros, ones and the log-probability."""
    out = []
    for bit in range(8):
        level = _tree(keys, counts, bit, SPLIT)[-1]
        name = (level["names"] >> 16) << 8 | level["names"] & 0xFF
        out.append(pd.DataFrame({"name": name, "zeros": level["zeros"], "ones": level["ones"], "below": level["total"]}))
    return pd.concat(out).groupby("name", as_index=False).sum()


def shallow(top: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For depths 0 and 1 the own weight and the probability of a one, by context byte and node."""
    zeros, ones, below = np.zeros((3, 1 << 16))
    name = top["name"].to_numpy(dtype=np.int64)
    zeros[name], ones[name], below[name] = top["zeros"], top["ones"], top["below"]
    weights, chances = np.zeros((2, 1 << 16)), np.zeros((2, 1 << 16))
    total, weights[1] = _mixed(block_probability(zeros, ones), below)
    total[zeros + ones == 0] = 0
    chances[1] = (ones + 0.5) / (zeros + ones + 1)
    zeros, ones, total = (x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, total))
    weights[0] = np.tile(_mixed(block_probability(zeros, ones), total)[1], 256)
    chances[0] = np.tile((ones + 0.5) / (zeros + ones + 1), 256)
    return weights, chances


def sequence_scores(keys: np.ndarray, counts: np.ndarray, weights: np.ndarray, chances: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Log10 probability of each sequence's last byte after the bytes before it.

    From the root down each context takes its weight of what the ones above left over. Where a context
    was never met, the last one that was takes the rest."""
    result = np.zeros(len(keys))
    for bit in range(8):
        levels = _tree(keys, counts, bit, SPLIT)
        byte = keys & 0xFF
        name = (keys >> 8 * DEPTH) << 8 | 1 << bit | byte >> 8 - bit
        left = 1 - weights[0][name]
        chance = weights[0][name] * chances[0][name]
        last = chances[0][name]
        met = seen[name]
        chance += np.where(met, left * weights[1][name] * chances[1][name], 0)
        last = np.where(met, chances[1][name], last)
        left = np.where(met, left * (1 - weights[1][name]), left)
        places = [levels[0]["up"]]
        for level in levels[1:]:
            places.append(level["up"][places[-1]])
        for level, at in zip(levels[::-1], places[::-1], strict=True):
            zeros, ones, weight = level["zeros"][at], level["ones"][at], level["weight"][at]
            met = zeros + ones > 0
            own = (ones + 0.5) / (zeros + ones + 1)
            chance += np.where(met, left * weight * own, 0)
            last = np.where(met, own, last)
            left = np.where(met, left * (1 - weight), left)
        chance += left * last
        result += np.log10(np.where(byte >> 7 - bit & 1, chance, 1 - chance))
    return result


def _by_prefix(work):
    """Call ``work(keys, counts)`` on parts of a table in order, each with whole two-byte contexts."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            counts = np.concatenate([counts, batch.column(1).to_numpy()])
            if len(keys) > CHUNK:
                prefix = keys >> 8 * (DEPTH - 1)
                cut = int(np.searchsorted(prefix, prefix[-1]))
                if cut:
                    yield pa.RecordBatch.from_pandas(work(keys[:cut], counts[:cut]), preserve_index=False)
                    keys, counts = keys[cut:], counts[cut:]
        if len(keys):
            yield pa.RecordBatch.from_pandas(work(keys, counts), preserve_index=False)

    return over


def _texts(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in table.select(["id", "learn", "text"]).combine_chunks().to_batches():
        for part in runs(batch, limit=RUN_BYTES // 2):
            yield part, *flat(part.column("text"))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of an end for each text, and the text of each."""
    starts, ends, row = words(data, offsets)
    n = len(offsets) - 1
    hashed = word_hashes(data, starts, ends).view(np.int64)
    return np.concatenate([hashed, np.full(n, END_WORD)]), np.concatenate([row, np.arange(n)])


def _needs(table: pa.Table) -> pa.Table:
    """The distinct sequences and words of a block, with their counts in the texts to learn from."""
    found: dict[int, list[pd.DataFrame]] = {SEQUENCE: [], WORD: []}
    for part, data, offsets in _texts(table):
        learn = part.column("learn").to_numpy(zero_copy_only=False).astype(np.float64)
        keys, row = _words(data, offsets)
        for kind, own, weight in (
            (SEQUENCE, sequences(data, offsets), np.repeat(learn, np.diff(offsets) + 1)),
            (WORD, keys, learn[row]),
        ):
            place, names = pd.factorize(own)
            found[kind].append(pd.DataFrame({"key": names, "n": np.bincount(place, weight, len(names))}))
            if len(found[kind]) > 4:
                found[kind] = [pd.concat(found[kind]).groupby("key", as_index=False, sort=False).sum()]
    block = table["block"][0].as_py()
    # In order of the key, so that files and shuffles of them are small.
    parts = [pd.concat(x).groupby("key", as_index=False).sum().assign(kind=kind, block=block) for kind, x in found.items()]
    whole = pd.concat(parts).astype({"n": "int64", "kind": "int32", "block": "int32"})
    return pa.Table.from_pandas(whole[["block", "kind", "key", "n"]], preserve_index=False)


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with what the rows marked by ``learn`` teach.

    Returns ``id``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (those that were learned),
    ``train_tokens``, ``base_score`` (log10 probability of the words by their counts, each count plus
    one), ``score`` (log10 probability of the text's bytes and its end under the model) and ``n_bytes``,
    so that the code length per byte is ``-score / log10(2) / (n_bytes + 1)``.

    A to Z count as a to z. A null or empty text is its end alone. Without any row to learn from all
    bytes are equally likely. Repeated rows and null ids are scored like others; other columns don't
    matter; no rows give no rows.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "language-model")
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_blocks = max(spark.sparkContext.defaultParallelism, -(-size // BLOCK_BYTES))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)).cast("int"))
    needs = space.save(texts.groupBy("block").applyInArrow(_needs, "block int, kind int, key long, n long"), "needs")
    sums = needs.groupBy("kind", "key").agg(F.sum("n").alias("n"))
    learned = space.save(sums.sortWithinPartitions("kind", "key"), "learned")
    known = learned.where((F.col("kind") == WORD) & (F.col("n") > 0)).agg(F.sum("n").alias("all"), F.count("*").alias("distinct")).first()
    n_all, n_distinct = known["all"] or 0, known["distinct"]

    table = learned.where(F.col("kind") == SEQUENCE).select("key", "n")
    prefix = F.shiftright("key", 8 * (DEPTH - 1))
    ordered = table.repartition(prefix).sortWithinPartitions("key")
    # A row for each byte and bit prefix, 65,536 at most.
    top = (
        ordered.mapInArrow(_by_prefix(top_levels), "name long, zeros double, ones double, below double")
        .groupBy("name")
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below"))
        .toPandas()
    )
    space.free_shuffles()
    seen = np.zeros(1 << 16, dtype=bool)
    seen[top["name"].to_numpy(dtype=np.int64)] = (top["zeros"] + top["ones"]).to_numpy() > 0
    weights, chances = shallow(top)

    def valued(keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        scores = sequence_scores(keys, counts, weights, chances, seen)
        # Seven digits are enough for one byte, and take half the room in the shuffle to the blocks.
        return pd.DataFrame({"key": keys, "value": scores.astype(np.float32).astype(np.float64)})

    values = (
        ordered.mapInArrow(_by_prefix(valued), "key long, value double")
        .withColumn("kind", F.lit(SEQUENCE))
        .unionByName(learned.where(F.col("kind") == WORD).select("kind", "key", F.col("n").cast("double").alias("value")))
    )
    given = needs.select("block", "kind", "key").join(values, ["kind", "key"]).select("block", "kind", "key", "value")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        kind, key, value = (right[c].to_numpy() for c in ("kind", "key", "value"))
        lookup = {}
        for k in (SEQUENCE, WORD):
            own = np.flatnonzero(kind == k)
            own = own[np.argsort(key[own])]
            lookup[k] = key[own], value[own]

        def values_of(k: int, keys: np.ndarray) -> np.ndarray:
            place, names = pd.factorize(keys)
            return lookup[k][1][np.searchsorted(lookup[k][0], names)][place]

        out = []
        for part, data, offsets in _texts(left) if len(left) else ():
            n, sizes = len(part), np.diff(offsets)
            keys, row = _words(data, offsets)
            counts = values_of(WORD, keys)
            tokens = np.bincount(row, minlength=n)
            base = np.bincount(row, np.log10(counts + 1), n) - tokens * math.log10(n_all + n_distinct + 1)
            total = np.bincount(np.repeat(np.arange(n), sizes + 1), values_of(SEQUENCE, sequences(data, offsets)), n)
            out.append(
                pa.table(
                    {
                        "id": part.column("id"),
                        "learn": part.column("learn"),
                        "n_tokens": tokens,
                        "n_known": np.bincount(row, counts > 0, n).astype(np.int64),
                        "train_tokens": np.full(n, n_all),
                        "base_score": base,
                        "score": total,
                        "n_bytes": sizes,
                    }
                )
            )
        return pa.concat_tables(out)

    id_type = texts.schema["id"].dataType.simpleString()
    columns = "learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long"
    return texts.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(score, f"id {id_type}, {columns}")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = score_texts(docs, remainder(F.col("doc_id"), 7) != 2)
    return found.select(
        F.col("id").alias("doc_id"),
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
    )
