"""Predefined queries that each apply one operator to the full `documents` or `pages` table.

The texts, spans and tokens returned by the operators are summarized as digests and counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tierflow.llm.bpe import Tokenizer, encode_documents
from tierflow.llm.exact_dedup import (
    DigestIndex,
    estimate_bucket_count,
    with_group_sizes,
)
from tierflow.llm.extraction import extract_pages
from tierflow.llm.licenses import BASE_PHRASES, scan_licenses
from tierflow.llm.line_dedup import dedup_lines
from tierflow.llm.mixing import plan_mix, rising_weights
from tierflow.llm.near_dedup import SimilaritySettings, find_near_duplicates
from tierflow.llm.quality import evaluate_document_quality
from tierflow.llm.secrets import BASE_CREDENTIAL_RULES, scan_secrets
from tierflow.llm.url_rules import ALLOW, BLOCK, UrlRule
from tierflow.llm.urls import label_urls_by_keywords, classify_urls
from tierflow.runtime.scratch import Workspace

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of the three base phrases."""
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).cast("long").alias("first_word"),
        array_max(base_spans["start"]).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text.

    The table is loaded into a new index in two batches, larger ids first, so that the second batch
    is deduplicated against the entries stored by the first.
    """
    docs = _read_documents(spark, data_dir)
    n_docs, mean_id = docs.agg(count("*"), avg("doc_id")).first()
    index = DigestIndex(
        spark, Workspace(spark).folder("index"), estimate_bucket_count(n_docs)
    )
    in_first_batch = coalesce(col("doc_id") > mean_id, lit(False))
    results = index.add(docs.filter(in_first_batch)).unionByName(
        index.add(docs.filter(~in_first_batch))
    )
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    return with_group_sizes(results).select(*columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document word usage for a corpus-sized mix weighted by `rising_weights`."""
    return plan_mix(_read_documents(spark, data_dir), rising_weights).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a spam URL classifier."""
    pages = _read_pages(spark, data_dir)
    classified = classify_urls(pages, URL_RULES, label_urls_by_keywords(pages))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_chance"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    docs = _read_documents(spark, data_dir)
    return encode_documents(
        docs, Tokenizer.load(), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_pages(_read_pages(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a digest of the remaining text."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilaritySettings(width=2)
    ).drop("row_key")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for the base kinds."""

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_CREDENTIAL_RULES]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, and whether it and its source pass the quality rules."""
    return evaluate_document_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failures", lit(["short", "repetitive"])).alias("base_failed"),
        "kept",
        array_join("failures", ",").alias("failures"),
        *("host_rate", "host_rejected"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")
