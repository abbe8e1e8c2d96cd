"""Byte-level BPE: exact encoding in linear time, and decoding.

The vocabulary is a file of token bytes and ranks. Its tokens, with bytes mapped to
Latin-1 characters, go into the trie of an Aho-Corasick automaton, which tells how long a
token at a place can be. A sequence of tokens is what merging by rank produces if and only if
each two neighbours are, so encoding walks forward with the longest token at each place
that may follow the one before, and backtracks to shorter ones where no token fits.
Whether two tokens may be neighbours is settled once by merging their bytes, and
remembered. A place from which the rest can't be encoded is never tried twice, which keeps
the walk linear.

Defined results: a null or empty text has no tokens and decodes to no bytes. Repeated rows
get equal results. An empty table gives an empty result. Other columns are kept; a column
with the name of a result is replaced.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.common import texts_of

# The runs of text that are encoded apart, as the vocabulary file's documentation states them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUNS = regex.compile(PATTERN)
# White space before which a text can't simply be cut at every blank: the runs there depend on what follows.
UNEVEN_BLANKS = regex.compile(r"\s (?:\s|\Z)")
# Words whose tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.longest = max(map(len, ranks))
        self.token_bytes = pa.array(self.tokens, pa.binary())
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a few bytes by the definition: join the two neighbours of lowest rank until none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank, never = self.ranks.get, len(self.tokens)
        joined = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while joined and (best := min(joined)) < never:
            at = joined.index(best)
            parts[at : at + 2] = [self.tokens[best]]
            del joined[at]
            if at < len(joined):
                joined[at] = rank(parts[at] + parts[at + 1], never)
            if at:
                joined[at - 1] = rank(parts[at - 1] + parts[at], never)
        return [self.ranks[p] for p in parts]

    def _learn_neighbours(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two again."""
        if len(self.neighbours) > 2_000_000:
            self.neighbours.clear()
        fits = self.neighbours[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return fits

    def encode_run(self, data: bytes) -> list[int]:
        """Tokens of one run of text."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        rank, neighbours, reach = self.ranks.get, self.neighbours, self.longest
        text, longest_prefix = data.decode("latin-1"), self.automaton.longest_prefix
        out: list[int] = []
        dead = set()
        at, last = 0, -1
        size = longest_prefix(text[:reach])
        while at < len(data):
            while size:
                token = rank(data[at : at + size])
                if token is not None:
                    fits = last < 0 or neighbours.get((last, token))
                    if fits is None:
                        fits = self._learn_neighbours(last, token)
                    if fits and not (dead and (at + size, token) in dead):
                        break
                size -= 1
            if size:
                out.append(token)
                at, last = at + size, token
                size = longest_prefix(text[at : at + reach])
            else:
                # Nothing fits here: try a shorter token than the one that led to this place.
                dead.add((at, last))
                size = len(self.tokens[out.pop()])
                at, last = at - size, out[-1] if out else -1
                size -= 1
        return out

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for run in RUNS.findall(word):
            own = self.runs.get(run)
            if own is None:
                tokens = self.encode_run(run.encode("utf-8", "surrogatepass"))
                own = self.runs[run] = struct.pack(f"<{len(tokens)}i", *tokens)
            ids.append(own)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if UNEVEN_BLANKS.search(text):
            return self._encode_word(text)
        first, *others = text.split(" ")
        known = self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if len(self.runs) > REMEMBERED_WORDS:
            self.runs.clear()
        ids = [self._encode_word(first)]
        for word in others:
            own = known.get(word)
            if own is None:
                own = known[word] = self._encode_word(" " + word)
            ids.append(own)
        return b"".join(ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids. Those of all tokens lie in a row already, so only the ends of lists are looked up."""
        data = self.token_bytes.take(ids.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        token_ends = np.frombuffer(data.buffers()[1], dtype="<i4", count=len(data) + 1) if len(data) else np.zeros(1, "<i4")
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(token_ends[ends]), data.buffers()[2]])


@lru_cache(maxsize=1)
def _codec(path: str) -> ByteBpe:
    """One codec for each worker process, with what it remembers."""
    return ByteBpe.from_file(path)


def _lists(parts: list[bytes]) -> pa.Array:
    """Packed 32-bit integers as a list array."""
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``ids ARRAY<INT>``, the tokens of the whole ``text``."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary_path)
        return _lists([codec.encode(t) if t else b"" for t in texts_of(texts)])

    return docs.withColumn("ids", ids("text"))


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with ``decoded BINARY``, the bytes that ``ids`` stand for; null ids decode to no bytes."""

    @F.arrow_udf("binary")
    def data(ids: pa.Array) -> pa.Array:
        return _codec(vocabulary_path).decode(ids)

    return encoded.withColumn("decoded", data("ids"))
