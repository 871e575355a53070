"""Stages of the corpus pipeline on rows made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pennant.llm import packing

GOOD = "The town council met on Tuesday to discuss the new bridge, and most of the {} speakers were in favour of building it."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(GOOD.format(f"{i} {k}") for k in range(6)), "en", "web", 700, "x") for i in range(40)]
    rows += [(100, rows[3][1], "en", "web", 700, "copy"), (100, rows[3][1], "en", "web", 700, "copy"), (101, None, None, None, None, None), (102, "", "en", "", 0, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `extra.column` string")


def test_first_stages_keep_good_documents_with_all_their_columns(spark, docs, tmp_path):
    labels = docs.where("doc_id < 40").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    good = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and good.count() == docs.count()
    one = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert one.columns == docs.columns
    kept = sorted(r["doc_id"] for r in one.collect())
    assert 100 not in kept and kept[-2:] == [101, 102] and len(kept) == len(set(kept))


def test_very_long_runs_of_white_space_are_encoded():
    encode = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for blank in (" ", "\n"):
        short, long = encode(f"one{blank * 99_999}two"), encode(f"one{blank * 1_000_000}two")
        assert short[0] == long[0] and short[-1] == long[-1] and len(long) > len(short)
