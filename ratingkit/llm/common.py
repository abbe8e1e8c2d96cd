"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.plans.workspace import new_run_dir

# Characters of text that one vectorized step works on; longer texts are steps of their own.
STEP_CHARS = 1 << 20
BLANK = re.compile(rb"[\t-\r ]")
# Rows of narrow tables, of tens of bytes each, that may be copied to every executor.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared storage and return a frame reading it.

    Later steps then start from files that every executor can reach, so a lost executor
    costs a re-read and never the work before this point. An empty frame stays empty.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, which should be stored, marked for broadcasting if it has few rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of a column, null as empty, taken out of Arrow a few at a time."""
    for start in range(0, len(column), 256):
        for text in column.slice(start, 256).to_pylist():
            yield text or ""


def steps(texts: Iterable[str]) -> Iterator[list[str]]:
    """Cut a sequence of texts into runs of about ``STEP_CHARS`` characters, keeping order and whole texts."""
    step: list[str] = []
    size = 0
    for text in texts:
        step.append(text)
        size += len(text)
        if size >= STEP_CHARS:
            yield step
            step, size = [], 0
    if step:
        yield step


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column as UTF-8 bytes, null as empty, taken out of Arrow a few at a time."""
    for start in range(0, len(column), 256):
        for raw in column.slice(start, 256).cast(pa.binary()).to_pylist():
            yield raw or b""


def parts(raw: bytes) -> Iterator[bytes]:
    """A text cut at white space into parts of about ``STEP_CHARS`` bytes; most texts are one part."""
    start = 0
    while len(raw) - start > STEP_CHARS and (blank := BLANK.search(raw, start + STEP_CHARS)):
        yield raw[start : blank.start()]
        start = blank.start()
    yield raw[start:]
