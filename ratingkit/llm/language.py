"""Language identification with multinomial naive Bayes over hashed character trigrams.

A text is lower-cased and every character that is not a letter counts as a blank. Each
letter gives one feature: the trigram around it, hashed to one of ``BUCKETS`` buckets.
Training counts the buckets of each language over all labelled documents; the matrix of
log-probabilities has a fixed number of rows and one column per language, so it is
broadcast, and a batch of texts is scored by gathering the rows of its features and
summing them per text.

The posterior only compares the learned languages with each other, so it is near 1 for texts
of any other language too. Those show in ``letter_score``, the mean log-probability of a
letter: :func:`familiar` tells whether it is as high as labelled texts of the language have it.

Defined results: a text that is null, empty or without letters gets ``und`` and score 0,
as does every text when there was nothing to learn from. Ties go to the language that
comes first in alphabetical order. Repeated rows get equal results. Other columns of the
documents are kept; a column with the name of a result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.common import steps

BUCKETS = 1 << 16
UNDETERMINED = "und"
# Below this posterior probability a document counts as of no certain language.
MIN_SCORE = 0.5
RESULTS = {"lang_pred": "string", "score": "double", "letter_score": "double", "n_letters": "bigint"}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets of all texts in one array, and the offset at which each text begins (and the end)."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    seen = np.where(letter, points, np.uint32(32))
    mixed = seen[:-2] * np.uint32(0x9E3779B1) + seen[1:-1] * np.uint32(0x85EBCA77) + seen[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x27D4EB2F)
    buckets = (mixed >> np.uint32(16))[letter[1:-1]]
    starts = np.zeros(len(lowered) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in lowered], out=starts[1:])
    letters_before = np.concatenate(([0], np.cumsum(letter[1:-1])))
    return buckets, letters_before[np.minimum(starts, len(letters_before) - 1)]


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` and ``prior[language]`` as log-probabilities."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The best language of each text, its posterior probability, the mean log-probability of a letter, and the letters."""
        names, scores, means, letters = [], [], [], []
        for step in steps(t or "" for t in texts):
            buckets, starts = trigram_buckets(step)
            known = np.flatnonzero(np.diff(starts)) if self.languages else np.empty(0, np.int64)
            best, score, mean = np.full(len(step), -1), np.zeros(len(step)), np.zeros(len(step))
            if len(known):
                likelihood = np.add.reduceat(self.weights[buckets], starts[known], axis=0, dtype=np.float64)
                total = likelihood + self.prior
                best[known] = total.argmax(axis=1)
                score[known] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                mean[known] = likelihood[np.arange(len(known)), best[known]] / np.diff(starts)[known]
            names += [self.languages[b] if b >= 0 else UNDETERMINED for b in best]
            scores.append(score)
            means.append(mean)
            letters.append(np.diff(starts))
        if not names:
            return names, np.empty(0), np.empty(0), np.empty(0, np.int64)
        return names, np.concatenate(scores), np.concatenate(means), np.concatenate(letters)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled (lang, text)`` that has both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            done = 0
            for step in steps(texts):
                buckets, starts = trigram_buckets(step)
                for i, lang in enumerate(langs[done : done + len(step)]):
                    if lang not in counts:
                        counts[lang], rows[lang] = np.zeros(BUCKETS, np.int64), 0
                    rows[lang] += 1
                    own = buckets[starts[i] : starts[i + 1]]
                    if len(own) > BUCKETS // 8:
                        counts[lang] += np.bincount(own, minlength=BUCKETS)
                    else:
                        np.add.at(counts[lang], own, 1)
                done += len(step)
        for lang, c in counts.items():
            at = np.flatnonzero(c)
            # Bucket -1 carries the number of documents, for the prior.
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [lang] * (len(at) + 1),
                    "bucket": np.append(at, -1).astype(np.int32),
                    "n": np.append(c[at], rows[lang]),
                }
            )

    source = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counted = source.mapInArrow(count, "lang string, bucket int, n bigint")
    # At most BUCKETS + 1 rows per language reach the driver.
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(sums["lang"].unique())
    column = sums["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    bucket, n = sums["bucket"].to_numpy(), sums["n"].to_numpy(dtype=np.float64)
    table = np.zeros((BUCKETS + 1, max(1, len(languages))))
    table[bucket, column] = n
    features, documents = table[:-1] + 1.0, table[-1] + 1.0
    weights = np.log(features) - np.log(features.sum(axis=0))
    return LanguageModel(languages, weights.astype(np.float32), np.log(documents) - np.log(documents.sum()))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns of ``RESULTS``, read off the whole ``text`` and nothing else."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<" + ",".join(f"{name}:{kind}" for name, kind in RESULTS.items()) + ">")
    def predict(texts: pa.Array) -> pa.Array:
        names, *numbers = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), *map(pa.array, numbers)], list(RESULTS))

    kept = [c for c in docs.columns if c not in RESULTS]
    return docs.select(*kept, predict.asNondeterministic()("text").alias("__found")).select(*kept, "__found.*")


def familiar(found: DataFrame, label: str) -> Column:
    """Whether a text of ``found``, a result of :func:`identify`, looks like labelled texts of its predicted language.

    Its ``letter_score`` must reach the lowest one among the texts that have a ``label``, are of
    the same predicted language and not much shorter; short texts vary more. So no labelled
    text falls below. True if no text is labelled.
    """
    size = F.length(F.bin("n_letters"))
    labelled = found.where(F.col(label).isNotNull() & (F.col("n_letters") > 0))
    # A few dozen rows per language reach the driver.
    lowest = labelled.groupBy("lang_pred", size.alias("size")).agg(F.min("letter_score").alias("least")).collect()
    enough = F.lit(not lowest)
    for lang in sorted({r["lang_pred"] for r in lowest}):
        own = {r["size"]: r["least"] for r in lowest if r["lang_pred"] == lang}
        # Texts down to an eighth of the length count too, so that a size with few texts has no narrow limit.
        limits = [min(x for s, x in own.items() if s >= n - 3) for n in range(1, max(own) + 1)]
        limit = F.element_at(F.array(*map(F.lit, limits)), F.least(size, F.lit(len(limits))))
        enough = enough | ((F.col("lang_pred") == lang) & (F.col("letter_score") >= limit))
    return enough
