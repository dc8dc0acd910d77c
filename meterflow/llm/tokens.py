"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

The vocabulary's own steps (white space, case, splitting) never join characters across white
space, so a text's ids are those of its white-space-separated chunks in turn. Many texts are worked
on at once: each distinct chunk, told by its 64-bit hash, is looked up among those that the worker has
met, and the library encodes the new ones.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterflow.llm.text import flat, word_hashes, words

#: Texts are encoded in runs of about so many bytes.
RUN_BYTES = 2 << 20
#: Chunks that a worker remembers; beyond it, it starts afresh.
MEMORY_CHUNKS = 600_000
#: Longer chunks are encoded each time, so that the memory's size has a bound.
LONGEST_REMEMBERED = 64

# Runs of letters, which the vocabulary doesn't split.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# Chunks of plain characters without an apostrophe, which it splits into letters, single digits and
# runs of other characters.
_PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+").fullmatch
_PARTS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^A-Za-zÀ-ÖØ-öø-ÿ0-9]+").findall
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[[ord(","), ord(".")]] = True


class ChunkIds(dict):
    """From a chunk's bytes to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's other tasks have the other cores
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.letters: dict[int, str] = {}
        for c in map(chr, range(0xC0, 0x100)):
            self.letters[ord(c)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if chunk.isalpha():  # letters of ASCII only
            found = [t.id for t in self.model.tokenize(text.lower())]
        elif _LETTERS(text):
            found = [t.id for t in self.model.tokenize(text.lower().translate(self.letters))]
        elif _PLAIN(text) and "<|" not in text and len(parts := _PARTS(text)) > 1:
            found = None
        else:
            found = self.library.encode(text, add_special_tokens=False).ids
        ids = b"".join([self[p.encode()] for p in parts]) if found is None else array("I", found).tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= MEMORY_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty."""
        data, offsets = flat(texts, lower=False)
        starts, ends, row = words(data, offsets)
        if not len(starts):
            return [b""] * len(texts)
        # The vocabulary splits a comma or full stop off the letter before it: fewer distinct chunks.
        marked = (ends - starts > 1) & _IS_MARK[data[ends - 1]] & _IS_LETTER[data[ends - 2]]
        second = np.flatnonzero(marked) + np.arange(1, marked.sum() + 1)
        starts, ends, row = (np.repeat(x, 1 + marked) for x in (starts, ends, row))
        starts[second] = ends[second] - 1
        ends[second - 1] -= 1
        place, names = pd.factorize(word_hashes(data, starts, ends))
        first = np.empty(len(names), dtype=np.int64)
        first[place[::-1]] = np.arange(len(place))[::-1]
        raw = data.tobytes()
        found = [self[raw[a:b]] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        counts = sizes[place]
        to = np.concatenate([[0], np.cumsum(counts)])
        # Each occurrence takes its chunk's run of ids from the distinct chunks' ids.
        source = np.repeat((np.cumsum(sizes) - sizes)[place] - to[:-1], counts) + np.arange(to[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[source].tobytes()
        bounds = (4 * to[np.searchsorted(row, np.arange(len(texts) + 1))]).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


_encoders: dict[str, ChunkIds] = {}


def encoder(path: str) -> ChunkIds:
    """The worker's encoder for a vocabulary file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = ChunkIds(path)
    return _encoders[path]
