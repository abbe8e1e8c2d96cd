"""The term audit, fill-in-middle and the removal of repeated passages, against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratingkit.llm import common, fill_in_middle, repeats, term_audit

DOCS = "doc_id bigint, text string, lang string, source string"


def words(first, n):
    return " ".join(f"word{first + i}" for i in range(n))


# --- repeated passages -------------------------------------------------------------


def left_by_definition(rows, width):
    """``doc_id, n_words, removed words, text left`` of ``(doc_id, text)`` rows."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), own in zip(rows, texts):
        if doc is not None:
            for i in range(len(own) - width + 1):
                key = tuple(own[i : i + width])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), own in zip(rows, texts):
        lost = set()
        if doc is not None:
            for i in range(len(own) - width + 1):
                if first[tuple(own[i : i + width])] < doc:
                    lost.update(range(i, i + width))
        out.append((doc, len(own), sorted(lost), " ".join(w for i, w in enumerate(own) if i not in lost)))
    return sorted(out, key=str)


def left(docs, width=13):
    rows = repeats.remove_repeats(docs, width).select("doc_id", "n_words", "removed", "text").collect()
    for r in rows:
        assert all(a["stop"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:])), "intervals are maximal"
    return sorted(((r[0], r[1], [i for s in r[2] for i in range(s["start"], s["stop"])], r[3]) for r in rows), key=str)


def test_repeated_passages_equal_brute_force(spark):
    passage = words(0, 20)
    rows = [
        (5, f"{words(100, 9)} {passage} {words(200, 30)}"),
        (9, f"{passage}\n\t{words(300, 3)}  {passage}"),
        (2**40, f"{words(400, 15)} {words(0, 12)}"),
        (-3, f"own {words(2, 13)} own"),
        (7, words(200, 30)), (7, words(200, 30)), (8, words(205, 13)), (8, words(206, 12)),
        (10, f"{words(100, 9)} {passage} {words(200, 30)}"),
        (None, passage), (None, words(700, 30)), (11, words(700, 30)),
        (12, None), (13, ""), (14, " \n "), (15, "é ü " * 20), (16, "é ü " * 14),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    clashing = docs.withColumn("removed", F.lit("replaced")).withColumn("lost", F.lit(1)).withColumn("row", F.lit(2))
    assert left(clashing) == left_by_definition(rows, 13)
    assert left(docs, 3) == left_by_definition(rows, 3)
    assert repeats.remove_repeats(clashing).columns == ["doc_id", "text", "lost", "row", "n_words", "removed"]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_repeated_passages_of_stored_documents(spark, data_dir, tables):
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet")
    assert left(docs) == left_by_definition([tuple(r) for r in docs.select("doc_id", "text").collect()], 13)


def test_very_long_texts_lose_their_repeats(spark):
    long = words(0, 300_000)
    rows = [(1, long), (2, f"new {long} new"), (3, "x" * 3_000_000), (4, words(5_000, 40))]
    found = left(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [(d, n, len(lost)) for d, n, lost, _ in found] == [(1, 300_000, 0), (2, 300_002, 300_000), (3, 1, 0), (4, 40, 40)]


# --- fill in the middle ------------------------------------------------------------


def rearranged_by_definition(doc, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return doc, len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return doc, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def assert_rearranged(docs):
    restored = fill_in_middle.restore(F.col("output"), F.col("form")).alias("restored")
    columns = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    rows = fill_in_middle.transform(docs).select("text", *columns, restored).collect()
    for r in rows:
        assert tuple(r[c] for c in columns) == rearranged_by_definition(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")
    return Counter(r["form"] for r in rows)


def test_middles_equal_the_definition_and_come_back(spark, data_dir):
    texts = [None, "", "a", "<", "<P", "S>", "a <S> b", "<M>", "<<S", "é", "naïve café 東京 \U0001f600!\r\n", "\x00\x7f[`{@", "word " * 50]
    rows = [(i * 100 + k, t) for i, t in enumerate(texts) for k in range(12)] + [(None, "no id here"), (1, "same id"), (1, "same id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("form", F.lit("replaced")).withColumn("new", F.lit(1))
    assert set(assert_rearranged(docs)) == {"plain", "psm", "spm"}
    assert fill_in_middle.transform(docs.limit(0)).count() == 0
    assert_rearranged(spark.read.parquet(f"{data_dir}/odd/documents.parquet"))


def test_middle_of_a_very_long_text(spark):
    assert_rearranged(spark.createDataFrame([(i, "lorem ipsum, é " * 100_000) for i in range(3)], "doc_id bigint, text string"))


# --- telling terms -----------------------------------------------------------------


def audit_by_definition(rows, min_documents, listed=50):
    """All result rows for ``(text, lang, source)`` rows."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n, n_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang or ""].add(source or "")
        n[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    out = []
    for lang, own in sources.items():
        kept = [t for t, docs in n_docs[lang].items() if docs >= min_documents]
        share = lambda count, total: 1 + 1_000_000_000 * (count + 5) // (total + 5 * len(kept))
        total = {s: sum(n[lang, s][t] for t in kept) for s in own}
        p = {s: {t: share(n[lang, s][t], total[s]) for t in kept} for s in own}
        q = {t: share(sum(n[lang, s][t] for s in own), sum(total.values())) for t in kept}
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own - {s})
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if n[lang, s][t] and p[s][t] > q[t])[:listed]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


TEXTS = [
    ("The cat saw the DOG", "en", "a"), ("the dog; the 2 cats", "en", "a"), ("the bird's nest", "en", "b"), (None, "en", "c"),
    ("", "en", None), ("Été ÉTÉ été", "fr", "a"), ("été", "fr", "b"), ("seul", "de", "x"), ("ties all over", None, "a"),
    ("ties all over", None, "a"), ("over all ties", None, "b"),
]


@pytest.mark.parametrize("min_documents", [1, 2, 100])
@pytest.mark.parametrize("digests", [None, 3])
def test_term_audit_equals_brute_force(spark, min_documents, digests):
    docs = spark.createDataFrame([(1, *row) for row in TEXTS], DOCS).withColumn("term", F.lit("own column")).withColumn("n", F.lit(1))
    # With three digests for all terms, most have to be split.
    digest = None if digests is None else F.pmod(F.xxhash64("term"), F.lit(digests))
    found = term_audit.audit(docs, min_documents, digest=digest)
    assert sorted(map(tuple, found.collect())) == audit_by_definition(TEXTS, min_documents)


def test_term_audit_of_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, term_audit.audit(docs).collect())) == audit_by_definition(rows, 30)
    assert term_audit.audit(docs.limit(0)).count() == 0


def test_a_long_text_is_counted_in_parts(spark):
    text = "lorem Ipsum, " * 200_000
    assert b"".join(common.parts(text.encode())) == text.encode() and len(list(common.parts(text.encode()))) > 1
    rows = [(text, "en", "a"), ("lorem", "en", "b")]
    docs = spark.createDataFrame([(1, *row) for row in rows], DOCS)
    assert sorted(map(tuple, term_audit.audit(docs, 1).collect())) == audit_by_definition(rows, 1)
