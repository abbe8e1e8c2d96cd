"""The corpus operators over the tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents``, ``pages`` and
``labels`` as Parquet, works on all rows and whole texts, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import (
    byte_bpe,
    fill_in_middle,
    language,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    surrogates,
    term_audit,
    toxicity,
    warc,
)
from ratingkit.plans.workspace import new_run_dir
from ratingkit.sources.tables import read_table

# Draws the surrogates; a deployment passes its own secret to surrogates.replace_entities.
SURROGATE_KEY = "example key"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def replaced_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, SURROGATE_KEY)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a third of them, by a checksum of the id, is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE of every document and back again, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, vocabulary).drop("text")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes, tokens and rows."""
    placed = sharding.balance(read_table(spark, sf_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written as WARC records, and what reading the archives gives back."""
    folder = new_run_dir(spark, "warc_archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    page = lambda field: F.regexp_extract(F.col("headers")[field], r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    revisit = F.col("headers")["warc-type"] == "revisit"
    stated = F.regexp_extract(F.col("headers")["warc-payload-digest"], "^sha1:(.*)$", 1)
    return records.select(
        page("warc-record-id").alias("page_id"),
        # A revisit leaves the payload out and states its length and digest.
        F.when(revisit, F.col("http_headers")["content-length"].cast("bigint"))
        .otherwise(F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(revisit, stated).otherwise(warc.base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.grade(docs, model).drop("text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    judged = quality.judge(docs, quality.learn_references(docs))
    return judged.select("doc_id", *quality.MEASURES)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words tell each source."""
    return term_audit.audit(read_table(spark, sf_dir, "documents"))


def filled_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training and put back together, as digests."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    moved = fill_in_middle.transform(docs)
    return moved.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document after passages of 13 words or more that an earlier one has too are removed."""
    left = repeats.remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["stop"] - span["start"])
    return left.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
