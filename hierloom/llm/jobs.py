"""The corpus operators over the tables of a folder, each with its production settings.

Every function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet`` whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm import (
    decontamination,
    embedding_dedup,
    embedding_whitening,
    html_extraction,
    language_id,
    license_scan,
    line_dedup,
    passage_dedup,
    phrase_mining,
    quality_classifier,
    secret_scan,
    simhash_dedup,
    source_mixing,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    network = language_id.fit_languages(docs.where(~F.col("held_out")))
    return language_id.predict_languages(docs.drop("lang"), network).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines repeat an earlier document's, and the hash of what stays."""
    cleaned = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash_dedup.group_near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each embedding belongs to."""
    return embedding_dedup.group_near_vectors(table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether it is good enough to train on."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_classifier.score_quality(docs).select("doc_id", "quality", "accepted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in every document, as counts and spans."""
    findings, _ = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    return secret_scan.secret_digest(findings)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents are or name."""
    return license_scan.find_licenses(table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return source_mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    white = embedding_whitening.whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("position", "value")
    return white.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("position") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return phrase_mining.collocations(table(spark, data_dir, "documents"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of an earlier document, and the hash of what stays."""
    cleaned = passage_dedup.drop_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
