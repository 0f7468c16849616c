"""From raw documents to a training mix: one stage after the other.

Each stage takes the documents the one before it kept.  Results are written to
the shared folder and read back between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import decontaminate, lines, mixing, quality, simhash
from postlytics.llm.jobs import read
from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs, read(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Also brings ``n_chars`` in line with the shorter texts."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_leaking_documents(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per use of a document in the mix, with its text.

    The columns of the mix replace those of the same name that the documents have.
    """
    mix = mixing.mix_sources(docs).drop("source")
    return docs.drop(*[c for c in mix.columns if c != "doc_id"]).join(mix, "doc_id")


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    folder = new_run_folder(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
