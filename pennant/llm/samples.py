"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def balanced_ids(labels: DataFrame, label: str, each: int) -> DataFrame:
    """``doc_id, label``: at most ``each`` rows of either label, chosen by a hash of the id.

    Rows without an id or with another label than 0 or 1 are left out; an id with
    both labels counts as 1.
    """
    own = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    pick = lambda value: own.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
    return pick(0).union(pick(1))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no label is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
