"""Which words set the sources of a corpus apart, language by language.

Every source of a language, and the language as a whole, gives each common term a smoothed
share of its words, in parts of ``SCALE``. The audit tells how far each two sources of a
language differ over all common terms, and which terms a source uses more than its language
does. All arithmetic is exact.

Terms are counted per task and written with their text. What is shuffled, grouped and
joined from there on is a 64-bit digest of each term. The smallest and the greatest text of
a digest tell whether different terms share it; such a digest is split by text. The other
texts are joined back at the end, just for the terms that are listed.

Defined results: null text, language or source counts as empty. Each row is a document, so
repeated rows count each time. A source without terms still takes part, with the shares that
smoothing gives. Equal values are ordered by text. An empty table gives an empty result.
Further columns of the documents play no part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.common import broadcast_if_small, parts, raw_texts, stored

# A term in fewer documents of its language is left out.
MIN_DOCUMENTS = 30
SCALE = 1_000_000_000
SMOOTHING = 5
LISTED_TERMS = 50
# Distinct terms that a task holds before it writes its counts and starts afresh.
HELD_TERMS = 500_000
# Lower-cases A to Z and makes a blank of every other ASCII character but a to z.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, n_docs``: occurrences and documents of the terms that this task met."""
    held: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def written() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in held.items():
            names = [pa.repeat(pa.scalar(name, pa.string()), len(n)) for name in (lang, source)]
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            counts = [pa.array(list(n.values()), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, terms, *counts], ["lang", "source", "term", "n", "n_docs"])
        held.clear()

    size = 0
    for batch in batches:
        names = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for name, text in zip(names, raw_texts(batch.column(2))):
            n, n_docs = held[name]
            size -= len(n)
            seen: set[bytes] = set()
            for part in parts(text):
                terms = part.translate(LETTERS).split()
                n.update(terms)
                seen.update(terms)
            n_docs.update(seen)
            size += len(n)
            if size > HELD_TERMS:
                yield from written()
                size = 0
    yield from written()


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences among ``n_terms`` terms."""
    return F.expr(f"1 + ({SCALE}BD * ({n} + {SMOOTHING})) div ({total} + {SMOOTHING} * n_terms)")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, a, b, value``: for sources numbered in order, the sums over the terms of this task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column(0).unique():
            rows = batch.column(1).filter(pc.equal(batch.column(0), lang))
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            own = sums.setdefault(lang.as_py(), np.zeros((shares.shape[1],) * 2, dtype=np.int64))
            for a in range(len(own)):
                own[a] += np.abs(shares - shares[:, a : a + 1]).sum(axis=0)
    for lang, own in sums.items():
        a, b = np.indices(own.shape, dtype=np.int32).reshape(2, -1)
        columns = [pa.repeat(pa.scalar(lang, pa.string()), own.size), pa.array(a), pa.array(b), pa.array(own.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def _source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of each source to each other one of its language."""
    by_source = F.array_sort(F.collect_list(F.struct("place", "share")))
    terms = shares.groupBy("lang", "digest", "apart").agg(by_source.alias("s")).select("lang", F.col("s.share").alias("shares"))
    sums = terms.mapInArrow(_distances, "lang string, a int, b int, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one = sources.select("lang", "source", F.col("place").alias("a"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    return pairs.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def _telling_terms(shares: DataFrame, texts: DataFrame, listed: int) -> DataFrame:
    """``lang, source, item, value``: terms that a source uses more than its language, the first ``listed`` and ties."""
    more = shares.where("n > 0 AND share > lang_share").withColumn("value", F.expr("share - lang_share"))
    place = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    first = more.withColumn("r", place).where(F.col("r") <= listed)
    item = F.when(F.col("apart") == "", F.col("term")).otherwise(F.col("apart"))
    return first.join(texts, "digest").select("lang", "source", item.alias("item"), "value")


def audit(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, listed: int = LISTED_TERMS, digest: Column | None = None
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the documents' columns ``text, lang, source``.

    Part ``pair`` ranks all other sources of the language by their distance, part ``term`` the
    ``listed`` most telling terms. ``digest`` is a BIGINT made of a column ``term``; by default its
    64-bit hash.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = rows.mapInArrow(_count, "lang string, source string, term string, n bigint, n_docs bigint")
    counts = stored(counts.withColumn("digest", F.xxhash64("term") if digest is None else digest), "term_counts")

    # Digests that may stand for a common term; a few of them may stand for several terms.
    often = counts.groupBy("lang", "digest").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_documents)
    often = stored(often.select("lang", "digest"), "term_digests")
    found = counts.join(broadcast_if_small(often), ["lang", "digest"])
    texts = stored(found.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term_texts")
    split = stored(texts.where("term <> last").select("digest", F.lit(True).alias("split")), "split_digests")
    # The text where a digest has several, else empty.
    apart = F.when(F.col("split"), F.col("term")).otherwise("")
    found = found.join(broadcast_if_small(split), "digest", "left").withColumn("apart", apart)

    key = ["lang", "digest", "apart"]
    by_source = found.groupBy(*key, "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    by_source = stored(by_source, "term_sums")
    common = by_source.groupBy(*key).agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
    common = stored(common.where(F.col("n_docs") >= min_documents).drop("n_docs"), "common_terms")
    totals = by_source.join(common, key).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    lang_totals = common.groupBy("lang").agg(F.sum("n_lang").alias("lang_total"), F.count(F.lit(1)).alias("n_terms"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = rows.select("lang", "source").distinct().withColumn("place", place)
    sources = sources.join(totals, ["lang", "source"], "left").join(lang_totals, "lang", "left")
    sources = stored(sources.fillna(0, ["total"]), "term_sources")

    # Each common term with each source of its language.
    shares = common.join(broadcast_if_small(sources), "lang").join(by_source.drop("n_docs"), [*key, "source"], "left")
    shares = shares.fillna(0, ["n"]).select(
        *key, "source", "place", "n", _share("n", "total").alias("share"), _share("n_lang", "lang_total").alias("lang_share")
    )
    shares = stored(shares, "term_shares")

    pairs = _source_distances(shares, sources).withColumn("part", F.lit("pair"))
    terms = _telling_terms(shares, texts, listed).withColumn("part", F.lit("term"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= listed)).select(
        "lang", "source", "part", "item", "value", "rank"
    )
