"""From raw documents to training sequences, stage by stage.

Each stage takes the documents its predecessor kept, with all their columns, and
returns those it keeps; the last returns packed pieces.  ``run`` chains them and
writes what each returns, so that a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm import decontaminate, identifiers, near_duplicates, packing, quality
from pennant.llm.joins import broadcast_if_small
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Each row is judged by itself, so repeated rows fare alike; a null text counts as empty.
    """
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Documents without words are near nothing and stay, as do rows without a doc_id.
    Of rows with one doc_id a single one stays.
    """
    groups = publish(spark, near_duplicates.near_duplicates(docs).where("doc_id IS NOT NULL"), "near_duplicates")
    spare = publish(spark, groups.where("component_id <> doc_id").select("doc_id").distinct(), "near_duplicates_dropped")
    kept = docs.join(broadcast_if_small(spare), "doc_id", "left_anti")
    repeated = publish(spark, groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if repeated.isEmpty():
        return kept.select(columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(columns).union(once.select(columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; a null or empty text holds none."""
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = broadcast_if_small(publish(spark, found.where(F.size("passages") > 0).select("row_key").distinct(), "contaminated"))
    return docs.join(leaks, decontaminate.row_key(docs) == leaks["row_key"], "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by their kind, such as ``<email>``; a null text stays null."""
    found = identifiers.find_identifiers(docs).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    side = broadcast_if_small(publish(spark, found, "personal_data")).alias("found")
    both = docs.alias("docs").join(side, identifiers.row_key(docs) == F.col("found.row_key"), "left")
    text = F.when(F.col("found.spans").isNull(), F.col("docs.text")).otherwise(identifiers.redact(F.col("docs.text"), F.col("found.spans")))
    new = {"text": text, "n_chars": F.when(F.col("found.spans").isNull(), F.col("docs.n_chars")).otherwise(F.length(text).cast("long"))}
    return both.select([new.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, with their token ids; a null text counts as empty."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
