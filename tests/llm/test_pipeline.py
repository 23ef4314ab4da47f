"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_unique_words,
    write_table,
)
from tierflow.llm.bpe import Tokenizer


def test_each_stage_reads_previous_stage_output(spark, tmp_path):
    first, second, third = (
        " ".join(generate_unique_words(seed, 100)) for seed in range(3)
    )
    rows = [
        (1, "a shared footer line", "x"),
        (2, f"{first}\na shared footer line", "x"),
        (3, f"{second}\nA shared footer line", "y"),
        (4, f"{second} and more", "x"),
        (5, third, "x"),
    ]
    data_dir = write_table(tmp_path, "documents", rows)
    encoded = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    stage_outputs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    filtered, line_deduped, near_deduped, mixed = (
        to_multiset(docs, "doc_id", "text") for docs in stage_outputs
    )
    input_schema = spark.read.parquet(f"{data_dir}/documents.parquet").schema
    assert all(docs.schema == input_schema for docs in stage_outputs)
    assert set(filtered) == {row[:2] for row in rows[1:]}
    assert set(line_deduped) == {rows[1][:2], (3, second), rows[3][:2], (5, third)}
    assert set(near_deduped) == {rows[1][:2], (3, second), (5, third)}
    assert mixed[3, second] == 2 and mixed.total() == 3
    decode = Tokenizer.load().decode
    assert sorted(
        (row.doc_id, decode(np.array(row.ids)).decode()) for row in encoded
    ) == sorted(mixed.elements())


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_quality, [904, 904, 905, None]),
        (corpus_pipeline.drop_repeated_lines, [row[0] for row in EDGE_CASE_ROWS]),
        (
            corpus_pipeline.drop_near_duplicates,
            [900, 901, 902, 903, 904, 905, None, None],
        ),
        (corpus_pipeline.tokenize, [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, stage, ids):
    data_dir = write_table(tmp_path, "documents", EDGE_CASE_ROWS)
    result = stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    assert sorted((row.doc_id for row in result.collect()), key=str) == sorted(
        ids, key=str
    )


def test_mixing_edge_case_rows_upsamples_small_source_and_skips_empty_texts(
    spark, tmp_path
):
    data_dir = write_table(tmp_path, "documents", EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir)
    copies = to_multiset(mixed, "doc_id")
    assert (copies[903,], copies[905,]) == (3, 1) and not {
        (900,),
        (901,),
        (902,),
    } & set(copies)


def test_empty_table_produces_no_tokens(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_table(tmp_path, "documents", []))
    assert encoded.columns == ["doc_id", "n_tokens", "ids"] and encoded.isEmpty()
