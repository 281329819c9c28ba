"""Training rows for the classifiers: a bounded sample of the labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table

#: Most labelled documents that a classifier is fitted on.
FITTED_ROWS = 20_000


def fold_of(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column | None = None, rows: int = FITTED_ROWS
) -> DataFrame:
    """(doc_id, text, label) of up to ``rows`` labelled documents, the same ones on every run.

    Only rows of ``labels`` (doc_id, ``label`` 0 or 1) for which ``learn`` holds are used; rows with
    a NULL id or label are left out. The chosen ids are few enough to be sent to every task.
    """
    chosen = (
        labels.where(learn if learn is not None else F.lit(True))
        .where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return stage_table(texts.join(F.broadcast(chosen), "doc_id"), "labelled-sample")
