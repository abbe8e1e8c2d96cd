"""Removing word passages that an earlier document has too.

A window is ``width`` words in a row. Every window of every document gets two Rabin-Karp
hashes: one of 64 bits that stands for it, and a short one that picks the bucket in which
it is compared, so windows are told apart by both. Spark brings equal windows together and
ranks their documents by ``doc_id``; all but the first lose the window. Windows that a
document loses merge into maximal intervals, which are cut out of its text.

There are about as many windows as words, so they travel packed: a task sorts the windows
of a few thousand documents into buckets and sends one row of arrays per bucket. Where
several of these documents share a window, only the first takes part in the comparison and
the others have lost it already. So a passage of a third of all documents makes few
rows in its bucket.

Defined results: windows are judged on the input, not on what is left of it. Texts shorter
than a window stay whole. Documents with the same ``doc_id`` don't take words from each
other, and one without ``doc_id`` neither loses nor takes any. Null text counts as empty. An
empty table gives an empty result. Other columns are kept; those with the name of a result
are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.common import STEP_CHARS, raw_texts, stored

WIDTH = 13
BUCKETS = 1 << 13
# Bytes of text whose windows are packed together.
PACKED_BYTES = 1 << 23

# Odd bases of the hashes: of the bytes of a word, and of the words of a window.
BYTE_BASE, WINDOW_BASE, BUCKET_BASE = 0x9E3779B97F4A7C13, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
SPACES = [9, 10, 11, 12, 13, 32]
IS_SPACE = np.isin(np.arange(256), SPACES)
# A random number for each byte; white space adds nothing.
BYTE_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64) * ~IS_SPACE


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, in 64 bits."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


POWERS = [_powers(base, 2 * STEP_CHARS) for base in (BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64))]


class Words:
    """The words of some texts in a row: where they begin and end, how many each text has, and their hashes."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"\n".join([*texts, b""])
        raw = np.frombuffer(self.joined, dtype=np.uint8)
        turns = np.flatnonzero(np.diff(IS_SPACE[raw], prepend=True))
        self.begins, self.ends = turns[::2], turns[1::2]
        bounds = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        self.counts = np.diff(np.searchsorted(self.begins, bounds), prepend=0)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken over at most about ``STEP_CHARS`` bytes at a time."""
        raw = np.frombuffer(self.joined, dtype=np.uint8)
        out = np.empty(len(self.begins), dtype=np.uint64)
        cuts = np.unique(np.searchsorted(self.begins, np.arange(0, len(raw) + STEP_CHARS, STEP_CHARS)))
        for a, b in zip(cuts, cuts[1:]):
            first, last = self.begins[a], self.ends[b - 1]
            n = last - first
            up, down = POWERS if n <= len(POWERS[0]) else [_powers(int(p[1]), n) for p in POWERS]
            at = self.begins[a:b] - first
            out[a:b] = np.add.reduceat(BYTE_VALUES[raw[first:last]] * up[:n], at) * down[at]
        out ^= out >> np.uint64(32)
        out *= SPREAD
        return out ^ (out >> np.uint64(29))


def windows(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """The Rabin-Karp hash of each ``width`` words in a row."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(base)
        out += words[k : k + n]
    return out


def _packed(ids: np.ndarray, texts: list[bytes], width: int) -> Iterator[pa.RecordBatch]:
    """Rows ``bucket, lost, high, windows, docs`` for the windows of some documents.

    ``docs`` holds the lower 31 bits of each window's ``doc_id`` and ``high`` the others.
    """
    order = np.argsort(ids, kind="stable")
    words = Words([texts[i] for i in order])
    hashes = words.hashes()
    ends = np.repeat(np.cumsum(words.counts), words.counts)
    inside = np.flatnonzero(np.arange(len(hashes)) + width <= ends)
    window = windows(hashes, width, WINDOW_BASE)[inside]
    bucket = (windows(hashes, width, BUCKET_BASE)[inside] >> np.uint64(40)).astype(np.int64) % BUCKETS
    doc = np.repeat(ids[order], words.counts)[inside]

    # Documents ascend, so the first of equal windows has the smallest.
    by_window = np.argsort(window, kind="stable")
    window, bucket, doc = window[by_window], bucket[by_window], doc[by_window]
    new = np.concatenate(([True], (window[1:] != window[:-1]) | (bucket[1:] != bucket[:-1])))[: len(window)]
    lost = doc != doc[new][np.cumsum(new) - 1]
    again = ~new & ~lost
    # What is lost needs no comparison, and goes where the document's own number sends it.
    bucket = np.where(lost, doc % BUCKETS, bucket)
    row = ((doc >> 31) * 2 + lost) * BUCKETS + bucket
    kept = np.flatnonzero(~again)
    kept = kept[np.argsort(row[kept], kind="stable")]
    row, window, doc = row[kept], window[kept], doc[kept]
    begins = np.flatnonzero(np.diff(row, prepend=-1 if not len(row) else row[0] - 1))
    offsets = pa.array(np.append(begins, len(row)), pa.int32())
    key = row[begins]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(key % BUCKETS, pa.int32()),
            pa.array(key // BUCKETS % 2 == 1),
            pa.array(key // BUCKETS // 2),
            pa.ListArray.from_arrays(offsets, pa.array(window.view(np.int64))),
            pa.ListArray.from_arrays(offsets, pa.array((doc & 0x7FFFFFFF).astype(np.int32))),
        ],
        ["bucket", "lost", "high", "windows", "docs"],
    )


def lost_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, window``: the hash of each window of a document that one with a smaller ``doc_id`` has too."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held, size = batch.column(0).to_numpy(), [], 0
            for i, text in enumerate(raw_texts(batch.column(1)), 1):
                held.append(text)
                size += len(text)
                if size >= PACKED_BYTES or i == len(ids):
                    yield from _packed(ids[i - len(held) : i], held, width)
                    held, size = [], 0

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    packed = rows.mapInArrow(pack, "bucket int, lost boolean, high bigint, windows array<bigint>, docs array<int>")
    single = packed.repartition("bucket").select("bucket", "lost", "high", "docs", F.posexplode("windows").alias("i", "window"))
    single = single.select("bucket", "lost", "window", (F.shiftleft("high", 31) + F.col("docs")[F.col("i")]).alias("doc_id"))
    # The hash comes first, because it sorts fastest.
    place = F.rank().over(Window.partitionBy("window", "bucket").orderBy("doc_id"))
    return single.withColumn("place", place).where(F.col("lost") | (F.col("place") > 1)).select("doc_id", "window")


def _cut(texts: list[bytes], lost: list[np.ndarray | None], width: int) -> Iterator[tuple]:
    """``n_words, removed, text`` for each text and the windows that it loses."""
    words = Words(texts)
    hashes = words.hashes() if any(x is not None for x in lost) else None
    stop = 0
    for count, own in zip(words.counts.tolist(), lost):
        start, stop = stop, stop + count
        begins, ends = words.begins[start:stop], words.ends[start:stop]
        spans = np.empty((0, 2), dtype=np.int64)
        if own is not None:
            hit = np.flatnonzero(np.isin(windows(hashes[start:stop], width, WINDOW_BASE), own))
            apart = np.diff(hit) > width
            spans = np.stack((hit[np.append(True, apart)], hit[np.append(apart, True)] + width), axis=1) if len(hit) else spans
            kept = np.ones(count, dtype=bool)
            for a, b in spans:
                kept[a:b] = False
            begins, ends = begins[kept], ends[kept]
        joined = words.joined
        text = b" ".join([joined[a:b] for a, b in zip(begins.tolist(), ends.tolist())])
        yield count, [{"start": a, "stop": b} for a, b in spans.tolist()], text


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with the remaining words of each text, joined by blanks, as ``text``, and what was removed.

    ``n_words`` counts the words of the text before, ``removed`` lists the intervals of words
    cut out, from ``start`` up to but without ``stop``, counted from 0.
    """

    @F.arrow_udf("n_words bigint, removed array<struct<start: bigint, stop: bigint>>, text string")
    def cut(texts: pa.Array, lost: pa.Array) -> pa.Array:
        done, held, size = [], [], 0
        for i, text in enumerate(raw_texts(texts), 1):
            held.append(text)
            size += len(text)
            if size >= STEP_CHARS or i == len(texts):
                own = [x.values.to_numpy().view(np.uint64) if x.is_valid else None for x in lost.slice(i - len(held), len(held))]
                n, removed, left = zip(*_cut(held, own, width))
                spans = pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})))
                columns = [pa.array(n, pa.int64()), spans, pa.array(left, pa.binary()).cast(pa.string())]
                done.append(pa.StructArray.from_arrays(columns, ["n_words", "removed", "text"]))
                held, size = [], 0
        return pa.concat_arrays(done)

    lost = stored(lost_windows(docs, width).groupBy("doc_id").agg(F.collect_set("window").alias("lost")), "lost_windows")
    kept = [c for c in docs.columns if c not in ("n_words", "removed")]
    rows = docs.select(F.struct(*kept).alias("row"))
    joined = rows.join(lost, F.col("row.doc_id").cast("bigint") == lost["doc_id"], "left")
    new = joined.select("row", cut("row.text", "lost").alias("new"))
    columns = [F.col("new.text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in kept]
    return new.select(*columns, "new.n_words", "new.removed")
