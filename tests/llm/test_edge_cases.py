"""Nulls, empty texts and tables, repeats, and columns whose names clash with the operators' own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hierloom.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    language_id,
    license_scan,
    line_dedup,
    quality_classifier,
    secret_scan,
    simhash_dedup,
    source_mixing,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, size string, quality string"
PROSE = "The river runs past the old mill and down to the sea."


@pytest.fixture(scope="module")
def odd(spark):
    """Rows made up for these tests."""
    texts = [None, "", "   ", PROSE, PROSE, "x", "word " * 30000, "\n\n" + PROSE + "\n" + PROSE, "€   ünï"]
    rows = [(i if i % 4 else None, text, "en" if i % 2 else None, "a" if i % 3 else None, 0, "r", "k", "s", "q") for i, text in enumerate(texts * 2)]
    return spark.createDataFrame(rows, SCHEMA)


OPERATORS = {
    "lines": line_dedup.drop_repeated_lines,
    "simhash": simhash_dedup.drop_near_duplicates,
    "quality": quality_classifier.score_quality,
    "mixing": source_mixing.mix_sources,
    "languages": lambda docs: language_id.predict_languages(docs, language_id.fit_languages(docs)),
    "secrets": lambda docs: secret_scan.find_secrets(docs)[0],
    "licenses": license_scan.find_licenses,
    "leaks": lambda docs: decontamination.drop_contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "pages": lambda docs: html_extraction.extract_main_text(docs.withColumn("html", F.col("text"))),
    "vectors": lambda docs: embedding_dedup.group_near_vectors(
        docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(None).cast("float"), F.lit(1.0)).alias("embedding"), F.lit(1).alias("label"))
    ),
}
KEEPS_ROWS = {"lines", "quality", "mixing", "languages", "secrets", "pages", "vectors"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, name):
    found = OPERATORS[name](odd)
    rows = found.collect()
    assert len(rows) == odd.count() if name in KEEPS_ROWS else len(rows) <= odd.count()
    if name in {"lines", "simhash", "leaks"}:
        assert set(odd.columns) <= set(found.columns) and {row["key"] for row in rows} <= {"k"}
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_one_of_each_group_stays(odd):
    kept = simhash_dedup.drop_near_duplicates(odd)
    groups = simhash_dedup.group_near_duplicates(odd)
    assert kept.count() == groups.select(F.coalesce("component_id", F.lit(-1))).distinct().count()


def test_stages_return_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir).schema.simpleString() == docs.schema.simpleString(), name
    mixed = corpus_pipeline.run(spark, data_dir)
    assert 0 < mixed.count() < docs.count()
