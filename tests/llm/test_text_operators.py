"""Operators that look at one text at a time, against plain definitions of their results."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingkit.llm import byte_bpe, language, packing, quality, simhash, sketches, toxicity

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b", "a  b", "x \n y", " \n \t x", "it's DON'T we'LL", "é" * 40, "ΑΣ ΣΑΣ", "İstanbul",
    "日本語 テキスト 123", "a\x1cb", "z​w \u0085 q\xa0r", "<|endoftext|> a", "😀👍🏽 ok!!", "a" * 5000, "the the the the the the",
]


def random_texts(n, seed=7):
    pick = random.Random(seed)
    parts = ["a", "b", " ", "  ", "\n", "é", "日", "'s", "the", "ing", "1", "!", "\t", "　", "😀", " \n ", " and", "Zebra"]
    return ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")


def test_byte_bpe_equals_tiktoken_and_decodes(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    texts = ODD_TEXTS + random_texts(400)
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark, texts), path), path).orderBy("doc_id").collect()
    ranks = byte_bpe.ByteBpe.from_file(path).ranks
    reference = tiktoken.Encoding("same", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == reference.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()


def test_byte_bpe_of_odd_tables(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    docs = frame(spark, ["x" * 300_000 + " end", None]).selectExpr("doc_id", "text", "'old' AS ids", "1 AS decoded", "2 AS kept")
    both = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    assert sorted((r["doc_id"], len(r["decoded"]), r["kept"]) for r in both.collect()) == [(0, 300_004, 2), (1, 0, 2)]
    nothing = byte_bpe.decode(docs.selectExpr("doc_id", "CAST(NULL AS array<int>) AS ids"), path)
    assert [bytes(r["decoded"]) for r in nothing.collect()] == [b"", b""]
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), path), path).count() == 0


def test_word_tokenizer_equals_the_library(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    texts = [t or "" for t in ODD_TEXTS] + random_texts(400)
    for text, ids in zip(texts, packing.WordTokenizer(path).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, text


def simhash_by_definition(text, size=4):
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_its_definition():
    texts = [t or "" for t in ODD_TEXTS] + random_texts(200) + ["w%d " % i * 3 for i in range(50)]
    assert simhash.fingerprints(texts).tolist() == [simhash_by_definition(t) for t in texts]


def quality_by_definition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, same = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            same += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, same, len(repeated)


def test_quality_counts_equal_their_definition(spark):
    texts = ODD_TEXTS + random_texts(300) + ["a b c d a b c x a b c\n#x\n#x\n #x\n\n"]
    rows = quality.judge(frame(spark, texts), {}).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        found = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == quality_by_definition(text), text
        assert row["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert row["kept"] == (not row["base_failed"])


def test_distance_is_zero_for_equal_and_one_for_disjoint():
    same = quality.js_distance(np.array([2.0, 2.0, 0.0]), np.array([0.5, 0.5, 0.0]))
    apart = quality.js_distance(np.array([3.0, 0.0]), np.array([0.0, 1.0]))
    assert same == pytest.approx(0) and apart == pytest.approx(1)


def test_quality_rejects_noise_and_keeps_prose(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("n_chars > 1500")
    references = quality.learn_references(docs)
    prose = docs.where("instr(text, '$$$') = 0 AND instr(text, '!!') = 0 AND instr(text, ' | ') = 0").limit(200)
    noisy = prose.withColumn("text", F.regexp_replace("text", " ", "*** "))
    judged = quality.judge(prose, references).where("NOT base_failed")
    assert judged.where("kept").count() >= 0.98 * judged.count() > 0
    assert quality.judge(noisy, references).where("kept").count() == 0


def test_quality_rejects_short_tables_and_no_good_document(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labelled = docs.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    judged = quality.judge(labelled, quality.learn_references(docs)).where("n_words BETWEEN 50 AND 199").cache()
    assert judged.where("quality = 1 AND NOT base_failed AND NOT kept").count() == 0
    tables = judged.where("quality = 0 AND text LIKE '% | % | % | % | %'")
    assert tables.where("word_distance > 0.4 AND NOT kept").count() > 50


def test_a_language_in_another_script_leaves_the_word_check_on(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang", "text")
    # Made up for the test: as in Russian prose, many words are short, but longer than four bytes.
    short, rare = "что как это она они был все еще мне нас".split(), "человек дорога машина который город".split()
    texts = [" ".join(f"{short[(i + k) % 10]} {rare[k % 5]}{k * i % 97}" for k in range(80)) for i in range(200)]
    more = docs.unionByName(spark.createDataFrame([("ru", t) for t in texts], "lang string, text string"), allowMissingColumns=True)
    tables = docs.where("text LIKE '% | % | % | % | %'").cache()
    rejected = [quality.judge(tables, quality.learn_references(d)).where("word_distance > 0.4").count() for d in (docs, more)]
    assert rejected[0] == rejected[1] > 50


def test_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify(docs.where(held_out), language.fit(docs.where(~held_out)))
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    assert found.where("score < 0 OR score > 1").count() == 0


def test_language_of_odd_texts(spark):
    learned = spark.createDataFrame(
        [("en", "the cat and the dog"), ("de", "der Hund und die Katze"), (None, "nothing"), ("fr", None)], "lang string, text string"
    )
    texts = [None, "", "12 34 !!", "the dog", "die Katze und der Hund"]
    docs = frame(spark, texts).withColumn("score", F.lit("replaced"))
    rows = language.identify(docs, language.fit(learned)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "de"]
    assert [r["score"] for r in rows[:3]] == [0, 0, 0]
    nothing = language.identify(docs, language.fit(learned.limit(0))).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}


def likeness_by_definition(a, b):
    a, b = (Counter(sketches.paragraph_digests(t or "").tolist()) for t in (a, b))
    total = a.total() + b.total()
    return 1 - ((a - b).total() + (b - a).total()) / total if total else 1


def test_sketches_recover_every_difference(spark):
    pick = random.Random(3)
    lines = [f"line {i} of the text" for i in range(400)]
    texts = [None, "", "x", "x\nx\nx"] + ["\n".join(pick.choices(lines, k=pick.randint(1, 300))) for _ in range(60)]
    rows = [(i, t, texts[(i + 1) % len(texts)]) for i, t in enumerate(texts)] + [(99, texts[5], texts[5])]
    found = sketches.compare_versions(spark.createDataFrame(rows, "doc_id bigint, text string, other string"), ["other"])
    for row in found.collect():
        assert row["other_likeness"] == pytest.approx(likeness_by_definition(row["text"], row["other"]))
        if row["doc_id"] == 99:
            assert row["fingerprint"] == row["other_fingerprint"] and row["other_likeness"] == 1


def test_versions_stay_alike_after_an_insertion_and_in_short_texts():
    pick = random.Random(5)
    words = [f"word{pick.randrange(5000)}" for _ in range(2000)]
    digests = lambda w: sketches.paragraph_digests(" ".join(w))
    inserted = sketches.likeness([digests(words)], [digests([*words[:3], "new", *words[3:]])])
    assert inserted[0] > 0.95
    short = [words[i : i + 40] for i in range(0, 2000, 40)]
    edited = [[*w[:20], *(f"other{i}" for i in range(20))] for w in short]
    alike = sketches.likeness([digests(w) for w in short], [digests(w) for w in edited])
    assert (alike > 0).mean() > 0.8


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = toxicity.fit(docs, labels.where("doc_id % 2 = 0"))
    assert (np.diff(model.thresholds) > 0).all()
    held_out = docs.join(labels.where("doc_id % 2 = 1").withColumnRenamed("toxic", "label"), "doc_id")
    rows = toxicity.grade(held_out, model).select("label", "toxic", "severity").collect()
    caught = [r["toxic"] for r in rows if r["label"] == 1]
    blamed = [r["toxic"] for r in rows if r["label"] == 0]
    assert sum(caught) >= 0.9 * len(caught) > 0
    assert sum(blamed) <= 0.01 * len(blamed)


def test_toxicity_is_learned_beside_a_text_copied_often(spark):
    # Made up for the test: the words starting with "vile" stand for toxic ones.
    toxic = [f"you are so vile{'abcde'[i % 5]} number {i}" for i in range(40)] + ["copied vilest insult"] * 1000
    docs = frame(spark, toxic + [f"you are so kind number {i}" for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    assert {f"vile{x}" for x in "abcde"} <= model.weights.keys()
    rows = toxicity.grade(docs.where("doc_id < 40"), model).collect()
    assert all(r["toxic"] for r in rows)


def test_toxicity_without_labels_or_text(spark):
    docs = frame(spark, [None, "", "some text"])
    empty = spark.createDataFrame([], "doc_id bigint, toxic int")
    rows = toxicity.grade(docs, toxicity.fit(docs, empty)).collect()
    assert {(r["severity"], r["toxic"]) for r in rows} == {(0.0, False)}
