"""Jobs over a data folder; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.llm import decontaminate, html_text, lines, mixing, outliers, phrases, quality, repeats, secrets, simhash, topk, toxicity, warc


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of known forms, and all spans."""
    return secrets.secret_report(secrets.find_secrets(read(spark, data_dir, "documents")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate class."""
    return simhash.near_duplicate_classes(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether to keep it."""
    return quality.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which of its lines repeat an earlier line of the corpus."""
    return lines.line_report(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that quote a benchmark item, with the item and the words changed."""
    return decontaminate.benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score in each toxicity category."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to indexed web archives and read back."""
    return warc.archive_pages(read(spark, data_dir, "pages"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of an evened-out source mix, in block order."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector."""
    vectors = topk.scaled_vectors(read(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's periodic runs, and its text with only the first round of each."""
    return repeats.collapse_repeats(read(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases of two to four words."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, and whether it passes the fixed limits and resembles its peers."""
    return outliers.apply_quality_rules(read(spark, data_dir, "documents"))
