"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

The features are words and their first letters, which catch the inflections of a stem. Those
that occur much more often in documents labelled toxic are the telling ones; all others have
no weight, so long clean texts don't add up to a verdict. Labels only say whether a document
is toxic, so its grade, from 1 to ``GRADES``, is how dense the telling words are in it. The
regression has one weight for each feature, shared by all grades, and ordered thresholds:
``P(severity > k) = sigmoid(weights . features - threshold[k])``. The expected severity is the
sum of these probabilities.

The model is fitted on at most about ``MAX_LABELLED`` labelled documents, chosen by a hash of
``doc_id``, of which equal texts count once; every whole text is scored.

Defined results: null and empty texts, and all texts if no toxic document was labelled, have
severity 0 and are not toxic. Repeated rows get equal results. Other columns are kept; a
column with the name of a result is replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.common import stored

MAX_LABELLED = 10_000
# A telling feature occurs in this share of toxic documents at least, and this much more often than in others.
MIN_SHARE = 0.02
MIN_RATIO = 20
STEM_LETTERS = (4, 5)
# Telling words in a hundred from which a toxic document has grade 2, and 3.
DENSITIES = (1.0, 2.0)
GRADES = len(DENSITIES) + 1
MARKS = ".,;:!?'\"()|*#$%&<>-_"


def words_of(text: str) -> list[str]:
    return [w.strip(MARKS) for w in text.lower().split()]


def features_of(word: str) -> list[str]:
    """A word and its stems; stems are marked, so that they differ from short words."""
    return [word, *(word[:n] + "-" for n in STEM_LETTERS if len(word) > n)]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    density_weight: float
    thresholds: np.ndarray

    def severity(self, text: str) -> tuple[float, float]:
        """Expected severity, and the probability of any."""
        if not self.weights or not text:
            return 0.0, 0.0
        present, density = telling(text, self.weights.keys())
        if not present:
            return 0.0, 0.0
        score = sum(self.weights[f] for f in present) + self.density_weight * density
        above = 1 / (1 + np.exp(self.thresholds - score))
        return float(above.sum()), float(above[0])


def telling(text: str, known) -> tuple[list[str], float]:
    """The known features of a text, and how many of a hundred words have one."""
    words = words_of(text)
    distinct = set(words)
    present = distinct & known
    hit = set(present)
    for n in STEM_LETTERS:
        stems = {w[:n] + "-" for w in distinct if len(w) > n} & known
        if stems:
            present |= stems
            hit.update(w for w in distinct if len(w) > n and w[:n] + "-" in stems)
    n_hits = sum(w in hit for w in words) if hit else 0
    return sorted(present), 100 * n_hits / max(1, len(words))


def fit_thresholds(rows: list[tuple[list[int], float, int]], size: int, rounds: int = 400, penalty: float = 1e-3):
    """Weights of ``size`` features and of the density, and ascending thresholds, by gradient steps on the likelihood."""
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    column = np.array([c for r in rows for c in r[0]], dtype=np.int64)
    density = np.log1p([r[1] for r in rows])
    grade = np.array([r[2] for r in rows])
    above = grade[:, None] > np.arange(GRADES)
    # Toxic documents are few; both sides count alike.
    balance = np.where(grade > 0, 0.5 / max(1, (grade > 0).sum()), 0.5 / max(1, (grade == 0).sum()))
    # Parameters: feature weights, density weight, first threshold, logarithms of the steps to the next ones.
    p = np.zeros(size + 1 + GRADES)
    p[size + 1] = 2.0
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, rounds + 1):
        steps = np.exp(p[size + 2 :])
        thresholds = p[size + 1] + np.concatenate(([0], np.cumsum(steps)))
        score = np.bincount(row, weights=p[column], minlength=len(rows)) + p[size] * density
        # Each threshold is a logistic model that shares the weights.
        error = (1 / (1 + np.exp(thresholds - score[:, None])) - above) * balance[:, None]
        by_row = error.sum(axis=1)
        by_threshold = -error.sum(axis=0)
        slope = np.concatenate(
            (
                np.bincount(column, weights=by_row[row], minlength=size),
                [by_row @ density, by_threshold.sum()],
                [by_threshold[k:].sum() * steps[k - 1] for k in range(1, GRADES)],
            )
        )
        slope[: size + 1] += penalty * p[: size + 1] / max(1, size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        p -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return p[:size], float(p[size]), p[size + 1] + np.concatenate(([0], np.cumsum(np.exp(p[size + 2 :]))))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = labels.count()
    part = int(1e6 * min(1.0, MAX_LABELLED / max(1, n)))
    # About MAX_LABELLED small rows, so they can go to where the texts are.
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part))
    labelled = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id")
    # Copies of a text count once, or a text copied often would hide what the others tell.
    sample = stored(labelled.select("text", "toxic").distinct(), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                found[toxic > 0].update({f for w in set(words_of(text)) if w for f in features_of(w)})
        for toxic, counts in enumerate(found):
            yield pa.RecordBatch.from_pydict(
                {"feature": pa.array(counts, pa.string()), "toxic": pa.array([toxic] * len(counts), pa.int32()), "n": pa.array(counts.values(), pa.int64())}
            )

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    counts = sample.mapInArrow(count, "feature string, toxic int, n bigint").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )
    often = F.col("toxic") / max(1, n_toxic)
    rare = (F.col("clean") + 0.5) / max(1, n_clean)
    best = counts.where((F.col("toxic") >= 5) & (often >= MIN_SHARE) & (often >= MIN_RATIO * rare))
    # At most 1 / MIN_SHARE times as many as a toxic document has on average.
    number = {r["feature"]: i for i, r in enumerate(best.select("feature").orderBy("feature").collect())}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = (c.to_pylist() for c in batch.columns)
            found = [telling(t, number.keys()) for t in texts]
            grades = [0 if not y else 1 + sum(d >= limit for limit in DENSITIES) for y, (_, d) in zip(toxic, found)]
            yield pa.RecordBatch.from_pydict(
                {
                    "features": pa.array([[number[f] for f in fs] for fs, _ in found], pa.list_(pa.int32())),
                    "density": pa.array([d for _, d in found], pa.float64()),
                    "grade": pa.array(grades, pa.int32()),
                }
            )

    if not number:
        return ToxicityModel({}, 0.0, np.zeros(GRADES))
    rows = sample.mapInArrow(vectors, "features array<int>, density double, grade int").toArrow()
    weights, density, thresholds = fit_thresholds(list(zip(*(c.to_pylist() for c in rows.columns))), len(number))
    return ToxicityModel({f: float(weights[i]) for f, i in number.items()}, density, thresholds)


def grade(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``severity DOUBLE`` (0 to ``GRADES``), ``toxic_probability DOUBLE`` and ``toxic BOOLEAN``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity:double,toxic_probability:double,toxic:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [shared.value.severity(t or "") for t in texts.to_pylist()]
        severity, probability = ([x[i] for x in found] for i in range(2))
        return pa.StructArray.from_arrays(
            [pa.array(severity, pa.float64()), pa.array(probability, pa.float64()), pa.array([p >= 0.5 for p in probability], pa.bool_())],
            ["severity", "toxic_probability", "toxic"],
        )

    kept = [c for c in docs.columns if c not in ("severity", "toxic_probability", "toxic")]
    return docs.select(*kept, judge.asNondeterministic()("text").alias("__judged")).select(*kept, "__judged.*")
