"""Quality rules: counts over each whole text, and its divergence from how its language usually looks.

Words are runs of characters other than ASCII white space. The base rules reject texts of
fewer than ``MIN_WORDS`` words and texts in which more than half of the words lie in a
three-word window that occurs at least twice.

A text that passes them is compared with references learned from the whole corpus, one
per language: how its characters fall into classes (lower case, upper case, digits, white
space, punctuation, symbols), and how often the language's commonest short words occur.
Both comparisons are Jensen-Shannon distances (base 2, from 0 to 1). The nearest reference
counts, so a wrong or missing language label does no harm.

Defined results: a null or empty text has no words and is rejected. With no labelled text
there is no reference, and the base rules decide alone. Repeated rows get equal results.
Other columns of the documents are kept; a column with the name of a result is replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.common import steps, texts_of

MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.4
# Size of a language's list of common words, and the most characters such a word has.
COMMON_WORDS = 30
COMMON_WORD_CHARS = 4

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"
LOWER, UPPER, DIGIT, SPACE, POINT, SYMBOL = range(6)
CLASSES = 6


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The class of each code point; letters without case count as lower case."""
    table = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            table[code] = DIGIT
        elif c.isspace():
            table[code] = SPACE
    table[[ord(c) for c in PUNCTUATION]] = POINT
    return table


def class_histograms(texts: list[str]) -> np.ndarray:
    """Characters of each class in each text, one row per text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)) * CLASSES, [len(t) for t in texts])
    return np.bincount(owner + _character_classes()[points], minlength=len(texts) * CLASSES).reshape(-1, CLASSES)


def repeated_window_words(ids: np.ndarray, distinct: int) -> int:
    """Words lying in a three-word window that occurs twice or more; ``ids`` numbers equal words alike."""
    if len(ids) < 4 or distinct == len(ids):
        return 0
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    hit = np.zeros(len(ids), dtype=bool)
    at = np.union1d(order[1:][same], order[:-1][same])
    for shift in range(3):
        hit[at + shift] = True
    return int(hit.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def is_short(word: bytes) -> bool:
    """Whether a word in UTF-8 has at most ``COMMON_WORD_CHARS`` characters, in any script."""
    if len(word) <= COMMON_WORD_CHARS:
        return True
    return len(word) <= 4 * COMMON_WORD_CHARS and not word.isascii() and len(word.decode("utf-8", "surrogatepass")) <= COMMON_WORD_CHARS


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``counts`` to the distribution ``reference``."""
    p = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(reference > 0, reference * np.log2(reference / middle), 0)
    return np.sqrt(np.maximum(terms.sum(axis=-1) / 2, 0))


@dataclass
class Reference:
    """How one language looks: shares of character classes, common words, and their shares (last: all other words)."""

    classes: np.ndarray
    words: list[bytes]
    shares: np.ndarray


def learn_references(docs: DataFrame) -> dict[str, Reference]:
    """A reference for each ``lang``, from the whole texts of all documents that have one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[str, np.ndarray] = {}
        words: dict[str, Counter] = {}
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            done = 0
            for step in steps(texts):
                for lang, text, row in zip(langs[done:], step, class_histograms(step)):
                    if lang not in words:
                        classes[lang], words[lang] = np.zeros(CLASSES + 1, np.int64), Counter()
                    own = text.encode("utf-8", "surrogatepass").split()
                    classes[lang][:-1] += row
                    classes[lang][-1] += len(own)
                    words[lang].update(filter(is_short, own))
                done += len(step)
        for lang, found in words.items():
            # Rows without a word carry the character classes, and last the number of words.
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [lang] * (CLASSES + 1 + len(found)),
                    "class": pa.array([*range(CLASSES + 1), *[-1] * len(found)], pa.int32()),
                    "word": pa.array([*[b""] * (CLASSES + 1), *found], pa.binary()),
                    "n": pa.array([*classes[lang].tolist(), *found.values()], pa.int64()),
                }
            )

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = labelled.mapInArrow(count, "lang string, class int, word binary, n bigint")
    sums = counts.groupBy("lang", "class", "word").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang", F.col("class") < 0).orderBy(F.desc("n"), "word")
    # COMMON_WORDS + CLASSES + 1 rows per language reach the driver.
    rows = sums.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= COMMON_WORDS).collect()
    references = {}
    for lang in sorted({r["lang"] for r in rows}):
        classes = np.zeros(CLASSES + 1)
        for r in rows:
            if r["lang"] == lang and r["class"] >= 0:
                classes[r["class"]] = r["n"]
        common = sorted((bytes(r["word"]), r["n"]) for r in rows if r["lang"] == lang and r["class"] < 0)
        seen = np.array([n for _, n in common] + [classes[-1] - sum(n for _, n in common)], dtype=np.float64)
        references[lang] = Reference(
            classes[:-1] / max(classes[:-1].sum(), 1), [w for w, _ in common], seen / max(seen.sum(), 1)
        )
    return references


def measure(texts: list[str], references: dict[str, Reference]) -> dict[str, list]:
    """The counts, distances and verdict of each text."""
    out: dict[str, list] = {name: [] for name in MEASURES}
    for text, classes in zip(texts, class_histograms(texts)):
        words = text.encode("utf-8", "surrogatepass").split()
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
        repeated = repeated_window_words(ids, len(numbers))
        failed = len(words) < MIN_WORDS or 100 * repeated > 50 * len(words)
        character_distance = min((float(js_distance(classes, r.classes)) for r in references.values()), default=0.0)
        word_distance = None
        if len(words) >= MIN_WORDS and references:
            often = np.bincount(ids)
            word_distance = 1.0
            for r in references.values():
                seen = [often[numbers[w]] if w in numbers else 0 for w in r.words]
                word_distance = min(word_distance, float(js_distance(np.array([*seen, len(words) - sum(seen)]), r.shares)))
        row = (
            len(words),
            len(text) - sum(text.count(c) for c in WHITE_SPACE),
            sum(text.count(c) for c in SYMBOLS),
            repeated_lines(text),
            repeated,
            failed,
            character_distance,
            word_distance,
            not failed and character_distance <= MAX_CHARACTER_DISTANCE and (word_distance or 0) <= MAX_WORD_DISTANCE,
        )
        for name, value in zip(out, row):
            out[name].append(value)
    return out


MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "character_distance": "double",
    "word_distance": "double",
    "kept": "boolean",
}
_ARROW = {"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}


def judge(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``; ``kept`` is the verdict."""
    shared = docs.sparkSession.sparkContext.broadcast(references)

    @F.arrow_udf("struct<" + ",".join(f"{name}:{kind}" for name, kind in MEASURES.items()) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        parts: dict[str, list] = {name: [] for name in MEASURES}
        for step in steps(texts_of(texts)):
            for name, values in measure(step, shared.value).items():
                parts[name] += values
        return pa.StructArray.from_arrays([pa.array(v, _ARROW[MEASURES[k]]) for k, v in parts.items()], list(parts))

    kept = [c for c in docs.columns if c not in MEASURES]
    return docs.select(*kept, measured.asNondeterministic()("text").alias("__measured")).select(*kept, "__measured.*")
