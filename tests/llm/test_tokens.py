"""Token ids, packing, token files, piece counts and pieces against the tokenizers' own libraries."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm.packing import Packer, pack_texts, word_vocabulary
from meterflow.llm.pieces import DoubleArray, decode_pieces, encode_pieces, pieces
from meterflow.llm.token_counts import PieceCounter, count_tokens, piece_vocabulary
from meterflow.llm.token_file import decode_ranks, encode_ranks, read_token_files, write_token_files

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

# Made up for the test: odd characters, marks, white space of several kinds, markers of special tokens.
TEXTS = [None, "", "  ", "The cat, the CAT.", "a\x1cb c\x85d\xa0e", "İstanbul ΣΑΣ Σ", "don't I'LL", "<|endoftext|> x", "é a ́b 日本 𝔘", "x" * 9000, "word " * 5000]


def rows(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(2)


def expected():
    library = Tokenizer.from_file(word_vocabulary())
    return {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(TEXTS)}


def test_packed_pieces_make_up_the_documents(spark):
    want, docs, sequences = expected(), {}, {}
    for r in pack_texts(rows(spark), word_vocabulary(), capacity=256).collect():
        docs.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.doc_tokens == len(want[r.doc_id]) and len(r.ids) == 4 * r.length
    assert {i: b"".join(p for _, p in sorted(x)) for i, x in docs.items()} == {i: x.tobytes() for i, x in want.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0


def test_packer_keeps_most_documents_whole():
    for n in (10000, 40000):
        random.seed(2)
        packer = Packer(1024)
        for i in range(n):
            packer.add(i, bytes(4 * random.randrange(1, 1024)))
        packer.close()
        cuts = sum(len(w) for w in packer.take()) - n
        assert cuts < 16 * math.sqrt(n)  # only sequences still open at the end need cuts; they grow with the root of n


def test_token_files_round_trip(spark, tmp_path):
    files = write_token_files(rows(spark), word_vocabulary(), folder=str(tmp_path / "files"))
    at = 0
    found = {r.doc_id: r for r in read_token_files(files).collect()}
    for i, ids in sorted(expected().items()):
        assert found[i].start == at
        assert zlib.crc32(bytes(found[i].ids)) == zlib.crc32(ids.tobytes())
        at += len(ids)
    assert write_token_files(rows(spark).limit(0), word_vocabulary()).count() == 0


def test_rank_bytes_round_trip():
    for n in (0, 1, 4, 5, 1000):
        ranks = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32) >> np.arange(n, dtype=np.uint32) % 32
        assert (decode_ranks(*encode_ranks(ranks), n) == ranks).all()


def test_piece_counts_match_greedy_splitting():
    random.seed(4)
    for _ in range(200):
        vocabulary = {"".join(random.choices("abc", k=random.randrange(1, 5))) for _ in range(8)}
        counter = PieceCounter(vocabulary)
        for _ in range(30):
            word = rest = "".join(random.choices("abcd" if random.random() < 0.1 else "abc", k=random.randrange(1, 12)))
            n = 0
            while rest:
                size = next((k for k in range(len(rest), 0, -1) if rest[:k] in vocabulary), 0)
                if not size:
                    n = 0
                    break
                rest, n = rest[size:], n + 1
            assert counter.count(word) == n


def test_double_array_finds_all_prefixes():
    random.seed(5)
    entries = {bytes(random.choices(b"abz\xff\x01", k=random.randrange(1, 6))): i for i in range(300)}
    tree = DoubleArray(entries.items())
    for _ in range(300):
        text = bytes(random.choices(b"abz\xff\x01", k=8))
        assert list(tree.prefixes(text, 0)) == [(k, entries[text[:k]]) for k in range(1, 9) if text[:k] in entries]


def test_pieces_have_the_best_score_and_decode(spark):
    model = piece_vocabulary()
    found = decode_pieces(encode_pieces(rows(spark), model), model).collect()
    assert {r.id: r.text for r in found} == {i: t or "" for i, t in enumerate(TEXTS)}
    own = pieces(model)
    word = "▁unbelievable"
    best = [0.0] + [-math.inf] * len(word)
    scores = {own.text[i].decode(): own.score[i] for i in range(len(own.text)) if i not in own.byte_of}
    for end in range(1, len(word) + 1):
        best[end] = max((best[s] + scores[word[s:end]] for s in range(end) if word[s:end] in scores), default=-math.inf)
    assert math.isclose(sum(own.score[i] for i in own.best(word)), best[-1])


def test_token_counts_of_odd_rows(spark):
    found = {r.id: r for r in count_tokens(rows(spark), piece_vocabulary()).collect()}
    assert (found[0].n_words, found[0].n_tokens) == (0, 0)
    assert found[10].n_tokens == 5000 and found[8].n_unknown >= 1
