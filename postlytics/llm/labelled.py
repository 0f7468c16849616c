"""Bounded samples of labelled and unlabelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 23


def sample_documents(docs: DataFrame, labels: DataFrame, label_cols: list[str], rows: int, folder: str, extra: int = 0) -> DataFrame:
    """At most ``rows`` labelled and ``extra`` unlabelled documents, written to ``folder``.

    The choice is by a hash of the id, the same at every run.  Documents with
    a null in a label column count as unlabelled; repeated ids are taken once.
    Columns: those of ``docs``, the labels, and ``labelled``.
    """
    known = labels.select("doc_id", *label_cols).dropna().dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id", F.lit(SEED))
    ids = docs.select("doc_id").distinct()
    chosen = ids.join(known, "doc_id").orderBy(order, "doc_id").limit(rows).withColumn("labelled", F.lit(True))
    if extra:
        others = ids.join(known, "doc_id", "left_anti").orderBy(order, "doc_id").limit(extra)
        blank = [F.lit(None).cast(labels.schema[c].dataType).alias(c) for c in label_cols]
        chosen = chosen.unionByName(others.select("doc_id", *blank, F.lit(False).alias("labelled")))
    # At most rows + extra ids, so they can go to every task.
    clash = [c for c in docs.columns if c in {*label_cols, "labelled"}]
    sample = docs.drop(*clash).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    sample.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
