"""Trained operators on held-out rows, empty tables and the whole pipeline."""

import os
from pathlib import Path

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from linework.llm import (
    decontaminate,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    quality_model,
    quality_rules,
    repeats,
    sanitise,
    token_files,
)

DATA = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, DATA).where("held_out").join(docs, "doc_id")
    rows = found.collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None, "en"), (2, "12 !", "en"), (3, "the cat and the dog", "en"), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train_language_network(docs)
    found = language_id.identify_languages(docs, network).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "en", "en"]


def test_texts_in_a_language_without_labels_are_dropped(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet").where("length(text) > 1000")
    labels = spark.read.parquet(f"{DATA}/labels.parquet").where("quality = 1")
    german = F.col("lang") == "de"
    rows = docs.withColumn("lang", F.when(~german, F.col("lang")))
    kept = language_id.in_known_language(rows).select("doc_id")
    foreign, clean = docs.where(german), docs.where(~german).join(labels, "doc_id")
    assert foreign.join(kept, "doc_id").count() < 0.5 * foreign.count()
    assert clean.join(kept, "doc_id").count() >= 0.99 * clean.count()


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{DATA}/labels.parquet")
    rows = (quality_model.document_quality_scores(spark, DATA).where("held_out")
            .join(labels, "doc_id").collect())
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    assert sum(g > b for g in good for b in bad) >= 0.9 * len(good) * len(bad)


OPERATORS = {
    "sanitise": sanitise.private_spans,
    "score": lm_scoring.score_documents,
    "quality": quality_rules.judge_quality,
    "languages": language_id.in_known_language,
    "similar": jaccard_join.similar_documents,
    "repeats": repeats.remove_repeats,
    "tokens": token_files.token_file_digest,
    "mix": mixing.mix_sources,
    "leaks": lambda docs: decontaminate.benchmark_matches(
        docs, docs.selectExpr("doc_id AS item_id", "text")),
    "model": lambda docs: quality_model.score_quality(docs, quality_model.train_quality_model(
        docs, docs.selectExpr("doc_id", "1 AS quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_of_nulls(spark, name):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    assert OPERATORS[name](spark.createDataFrame([], schema)).count() == 0
    nulls = spark.createDataFrame([(None, None, None, None, None)] * 2, schema)
    assert OPERATORS[name](nulls).count() in (0, 2)


def test_pipeline_stages(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet")
    result = corpus_pipeline.run(spark, DATA).cache()
    ids = docs.select("doc_id")
    assert result.select("doc_id").subtract(ids).count() == 0
    assert result.select("doc_id").distinct().count() > 0.7 * docs.count()
    assert result.groupBy("doc_id").count().where("count > 2").count() == 0
    starts = result.orderBy("start").collect()
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(starts, starts[1:]))
