"""The stages of the corpus pipeline on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_shrink_the_corpus(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("kept", F.lit("own column"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        docs = result.cache()
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == before


def test_languages_never_learned_are_left_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    others = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    ]
    added = spark.createDataFrame([(-i, 3 * (t + " ")) for i, t in enumerate(others, 1)], "doc_id bigint, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(added, allowMissingColumns=True), data_dir)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.999 * docs.where(F.col("text").rlike(r"\p{L}")).count()


def test_stages_take_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.count() == 0
