"""Tests for document quality rules and host-level filtering."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_unique_words,
    read_sample_rows,
    words,
    write_table,
)
from tierflow.llm.quality import (
    fit_beta_prior,
    evaluate_document_quality,
    keep_good_documents,
)
from tierflow.llm.queries import quality_verdicts
from tierflow.runtime.frames import create_small_df


def expected_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_reference_implementation(spark, tmp_path, data_root):
    extra_rows = [
        (800, "a " * 7),
        (801, "x\n\n \nx\nx \n \n#*$"),
        (802, "a b c d e " * 9_000),
    ]
    rows = [*read_sample_rows(data_root), *EDGE_CASE_ROWS, *extra_rows]
    result = quality_verdicts(spark, write_table(tmp_path, "documents", rows))
    assert to_multiset(result, *result.columns[:7]) == Counter(
        (row[0], *expected_quality_metrics(row[1])) for row in rows
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_value_at_threshold_passes(spark):
    repeated = generate_unique_words(1, 5)
    texts = [
        generate_unique_words(0, 10),
        generate_unique_words(0, 9),
        repeated + generate_unique_words(2, 40) + repeated,
        repeated + generate_unique_words(2, 39) + repeated,
    ]
    quality_df = evaluate_document_quality(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    failures = {row.doc_id: row.failures for row in quality_df.collect()}
    assert failures == {0: [], 1: ["short"], 2: [], 3: ["repetitive"]}


def test_drops_good_documents_from_low_quality_host_unless_sample_is_small(spark):
    hosts = {"bad": (10, 90), "unlucky": (1, 2), None: (1, 50)}
    hosts |= {f"h{n}": (19, 1) for n in range(40)}
    texts = [
        (text, host)
        for host, (num_good, num_bad) in hosts.items()
        for text in [" ".join(generate_unique_words(0, 20))] * num_good
        + ["too short"] * num_bad
    ]
    filtered_df = keep_good_documents(
        documents(spark, [(n, *row) for n, row in enumerate(texts)])
    )
    expected = {
        (host,): num_good for host, (num_good, _) in hosts.items() if host != "bad"
    }
    assert to_multiset(filtered_df, "source") == expected


def test_keeps_good_documents_when_only_host_is_low_quality(spark):
    rows = [
        (0, " ".join(generate_unique_words(0, 20))),
        *((n, "too short") for n in range(1, 60)),
    ]
    assert to_multiset(keep_good_documents(documents(spark, rows)), "doc_id") == {
        (0,): 1
    }


def test_fit_beta_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4_000)
    rows = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 17, len(sizes))).tolist()
    )
    mean, strength = fit_beta_prior(
        create_small_df(spark, rows, "documents long, failed long")
    )
    assert (mean, strength) == (
        pytest.approx(0.15, abs=0.01),
        pytest.approx(20, rel=0.15),
    )


def test_documents_labelled_good_are_rarely_dropped_after_passing_base_rules(
    spark, data_root
):
    labels_df = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet")).filter(
        "quality = 1"
    )
    quality_df = quality_verdicts(spark, str(data_root / "sf0.01")).filter(
        "NOT base_failed"
    )
    kept_counts = to_multiset(quality_df.join(labels_df, "doc_id"), "kept")
    assert kept_counts[(False,)] <= 0.01 * kept_counts[(True,)]
