"""A text corpus made ready for training, in five stages over a table of documents.

Each stage takes what the one before kept. All but the last return documents with the same
columns; the last returns packed pieces of token sequences. :func:`run` writes each stage's
result as Parquet in the shared storage and goes on from there, so a stage that fails can
be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import language, packing, quality, simhash, surrogates
from ratingkit.llm.common import stored
from ratingkit.llm.queries import SURROGATE_KEY, tokenizer_file
from ratingkit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages learned from the labelled ones."""
    found = language.identify(docs.select(F.struct("*").alias("row"), "text"), language.fit(docs))
    certain = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= language.MIN_SCORE)
    return found.where(certain & language.familiar(found, "row.lang")).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge(docs.select(F.struct("*").alias("row"), "text"), quality.learn_references(docs))
    return judged.where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced; ``n_chars`` follows the new text."""
    replaced = surrogates.replace_entities(docs, SURROGATE_KEY)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
