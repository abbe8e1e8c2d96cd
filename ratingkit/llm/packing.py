"""Packing tokenized documents into training sequences by bulk-synchronous best fit.

:func:`token_pieces` turns texts into pieces of at most ``capacity`` tokens, and
:func:`pack` gives each piece a sequence and an offset in it, without gaps. Packing works
on lengths only and carries every other column along, so the token ids may stay in the
table or be dropped before.

Pieces are dealt into lanes of about ``LANE_ROWS`` rows, which are packed side by side, and
are range-sorted by length in their lane: equal lengths form a run and a piece is known by
its rank in it. Each round of a lane

1. sweeps the runs over the gaps, sorted by size, to find each run's successor: the
   smallest gap that is large enough;
2. settles conflicts by rank: of the runs that want the same gap, longer pieces go first;
3. updates the gaps that took pieces and sorts them anew.

Pieces that fill a sequence by themselves need no search and are not moved. Pieces too long
for every gap make the lane open as many sequences as their tokens fill.
Rounds go on until all pieces have a place. The runs of a lane are at most ``capacity``
rows, however many pieces there are, and a length that a third of all rows share is spread
over all lanes. A lane wastes about one sequence, of tens of thousands.

Defined results: a null text counts as empty, and an empty text is one piece of the closing
token. Repeated rows are packed once each. An empty table gives an empty result. Columns
named ``sequence_id`` or ``offset`` are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingkit.llm.common import steps, stored, texts_of

CAPACITY = 2048
LANE_ROWS = 100_000
# Words and word parts whose tokens a worker remembers before it starts afresh. Parts cost
# more to learn, words only to look up their parts again.
REMEMBERED_WORDS = 400_000
REMEMBERED_PARTS = 800_000
# How the tokenizer divides lower-cased text; white space separates and is dropped.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Trailing marks of a word form one part.
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
# Words of these characters are lower-cased here as the tokenizer does; it gets all others whole.
PLAIN_WORD = re.compile(r"[\x00-~\u00c0-\u012f\u0131-\u024f]+\Z")
# Separators to the language, but not to the tokenizer.
ODD_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordTokenizer:
    """Token ids of many texts, from a BPE tokenizer file that lower-cases and marks word ends.

    No token spans white space, so a text's ids are those of its words in a row. Each
    distinct word part is given to the tokenizer once, many of them joined in one call, and
    the tokens that end a word tell the parts apart again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        known = self.parts
        plain = [w for w in words if w.isascii() or PLAIN_WORD.match(w)]
        stems = [w.rstrip(MARKS) for w in plain]
        simple = [stem.isalpha() for stem in stems]
        new = {stem.lower() for stem in compress(stems, simple)}
        new.update(w[len(stem) :] for w, stem in compress(zip(plain, stems), simple))
        for word in compress(plain, map(not_, simple)):
            new.update(WORD_PARTS.findall(word.lower()))
        new = [p for p in new if p and p not in known]
        for start in range(0, len(new), 256):
            some = new[start : start + 256]
            ids = self._ids(" ".join(some))
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(some):
                raw = ids.tobytes()
                known.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends))))
            else:
                known.update((p, self._ids(p).tobytes()) for p in some)
        known[""] = b""
        for word, stem, one in zip(plain, stems, simple):
            if one:
                self.words[word] = known[stem.lower()] + known[word[len(stem) :]]
            else:
                self.words[word] = b"".join([known[p] for p in WORD_PARTS.findall(word.lower())])
        for word in words.difference(plain):
            self.words[word] = self._ids(word).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.split() for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts = {}
        missing = set().union(*split) - self.words.keys()
        if missing:
            self._learn(missing)
        look = self.words.__getitem__
        ids = [b"".join(map(look, words)) for words in split]
        for i, text in enumerate(texts):
            if any(c in text for c in ODD_SEPARATORS):
                ids[i] = self._ids(text).tobytes()
        return ids


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, with what it remembers."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, closing_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, tokens``: each text's ids and ``closing_id``, cut only if longer than ``capacity``.

    ``tokens`` holds little-endian unsigned 32-bit ids; ``start`` counts the ids before the piece.
    """
    closing = np.array([closing_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            done = 0
            for step in steps(texts_of(batch.column(1))):
                tokens, owners, pieces = [], [], []
                for i, ids in enumerate(tokenizer.encode(step)):
                    ids += closing
                    cuts = range(0, len(ids), 4 * capacity)
                    tokens += [ids[c : c + 4 * capacity] for c in cuts]
                    owners += [done + i] * len(cuts)
                    pieces += range(len(cuts))
                done += len(step)
                piece = np.array(pieces, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owners, pa.int64())),
                        pa.array(piece),
                        pa.array(piece.astype(np.int64) * capacity),
                        pa.array([len(t) // 4 for t in tokens], pa.int64()),
                        pa.array(tokens, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start bigint, length bigint, tokens binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def place_runs(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple]:
    """Best-fit rounds over runs of equal lengths, given from longest to shortest.

    Returns placements ``(length, first rank, pieces, pieces per sequence, first sequence, offset)``.
    """
    left, placed = counts.copy(), np.zeros_like(counts)
    gap, first, free = (np.empty(0, np.int64) for _ in range(3))
    opened, out = 0, []
    while left.any():
        runs = np.flatnonzero(left)
        wanted = np.searchsorted(gap, lengths[runs])
        lost = wanted == len(gap)
        if lost.any():
            new = int(-(-(lengths[runs] * left[runs])[lost].sum() // capacity))
            gap, first, free = np.append(gap, capacity), np.append(first, opened), np.append(free, new)
            opened += new
        # Stable, so that among equals the longer pieces stay first.
        order = np.argsort(wanted, kind="stable")
        runs, wanted = runs[order], wanted[order]
        per = gap[wanted] // lengths[runs]
        need = -(-left[runs] // per)
        before = np.cumsum(need) - need
        before -= before[np.searchsorted(wanted, wanted)]
        granted = np.clip(free[wanted] - before, 0, need)
        won = granted > 0
        runs, wanted, per, before, granted = (x[won] for x in (runs, wanted, per, before, granted))
        n = np.minimum(left[runs], granted * per)
        start, size, length = first[wanted] + before, gap[wanted], lengths[runs]
        out += zip(length, placed[runs], n, per, start, capacity - size)
        left[runs] -= n
        placed[runs] += n
        full, rest = n // per, n % per
        taken = np.bincount(wanted, weights=granted, minlength=len(gap)).astype(np.int64)
        gap = np.concatenate((gap, size - per * length, size - rest * length))
        first = np.concatenate((first + taken, start, start + full))
        free = np.concatenate((free - taken, full, (rest > 0).astype(np.int64)))
        open_ = (free > 0) & (gap > 0)
        gap, first, free = gap[open_], first[open_], free[open_]
        by_size = np.lexsort((first, gap))
        gap, first, free = gap[by_size], first[by_size], free[by_size]
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id BIGINT`` and ``offset BIGINT``; ``length`` runs from 1 to ``capacity``."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = stored(
        pieces.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("id")), "packing"
    )
    length = F.col("row.length")
    full = numbered.where(length == capacity).select(
        "row.*", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    short = numbered.where(length < capacity)
    lanes = max(1, round(short.count() / LANE_ROWS))
    runs = short.select("id", F.pmod(F.xxhash64("id"), F.lit(lanes)).alias("lane"), length.alias("length"), "row")

    def place(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending")])
        found = place_runs(group["length"].to_numpy(), group["n"].to_numpy(), capacity)
        names = ["length", "first_rank", "n", "per", "first_sequence", "offset"]
        arrays = [pa.array(np.array(c, dtype=np.int64)) for c in zip(*found)]
        return pa.table([pa.array([key[0].as_py()] * len(found), pa.int64()), *arrays], ["lane", *names])

    schema = "lane bigint, length bigint, first_rank bigint, n bigint, per bigint, first_sequence bigint, offset bigint"
    places = runs.groupBy("lane", "length").agg(F.count(F.lit(1)).alias("n")).groupBy("lane").applyInArrow(place, schema)
    rank = F.row_number().over(Window.partitionBy("lane", "length").orderBy("id")) - 1
    ranked = runs.withColumn("rank", rank)
    r, p = ranked.alias("r"), places.alias("p")
    at = F.col("r.rank") - F.col("p.first_rank")
    joined = r.join(p, (F.col("r.lane") == F.col("p.lane")) & (F.col("r.length") == F.col("p.length")) & at.between(F.lit(0), F.col("p.n") - 1))
    sequence = F.col("p.first_sequence") + F.floor(at / F.col("p.per"))
    placed = joined.select(
        "r.row.*",
        (F.shiftleft(F.col("p.lane"), 40) + sequence).alias("sequence_id"),
        (F.col("p.offset") + at % F.col("p.per") * F.col("p.length")).alias("offset"),
    )
    return full.unionByName(placed)
