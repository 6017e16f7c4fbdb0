"""Tests for the operators' shared helpers and command-line interface."""

import runpy

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gablemark.llm.batches import chunk_texts
from gablemark.llm.selection import sample_by_id
from gablemark.llm.words import Words
from tests.llm.corpus import write_table
from tests.support import values


def test_chunking_preserves_order_without_splitting_texts():
    texts = pa.array(["skipped", "aaaa", None, "b" * 50, "é", "d"])[1:]
    assert list(chunk_texts(texts, 10)) == [
        [b"aaaa", b"", b"b" * 50],
        ["é".encode()],
        [b"d"],
    ]


def test_word_hash_is_independent_of_position():
    words = Words([b"Cat, dog", b"", b"a_cat"])
    assert words.count_of_text.tolist() == [2, 0, 2]
    assert np.flatnonzero(words.hashes() == Words([b"cat"]).hashes()).tolist() == [0, 3]


def test_sample_selects_smallest_hashes_regardless_of_partitioning(spark):
    input_df = spark.range(5000).toDF("doc_id")
    expected_df = input_df.orderBy(F.shiftrightunsigned(F.xxhash64("doc_id"), 1)).limit(
        40
    )
    assert values(sample_by_id(input_df.repartition(7), 40)) == values(expected_df)
    assert sample_by_id(input_df, 5000).count() == 5000


def test_cli_runs_job(spark, tmp_path, output, monkeypatch):
    input_dir = write_table(tmp_path, "documents", doc_id=[1], text=["aab"])
    monkeypatch.setattr(
        "sys.argv",
        ["gablemark.llm", "phrase_fingerprints", input_dir, "--save", output],
    )
    runpy.run_module("gablemark.llm", run_name="__main__")
    assert len(spark.read.parquet(output).first().fingerprint) == 16
