"""Rule-based quality filtering for documents and their hosts.

Simple heuristics catch only the worst pages of a low-quality host, so failures are aggregated per
host, and all documents from a host with a high failure rate are rejected. Each host's rate is first
shrunk towards the corpus mean using a beta prior fitted to all hosts, so that a small sample of bad
pages does not cause a rejection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tierflow.functions.basics import column, let
from tierflow.llm.rows import doc_id, with_row_key, row_key
from tierflow.llm.texts import (
    WORD_PATTERN,
    count_matches,
    extract_matches,
    map_ngrams,
    text_or_empty,
)
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize
from tierflow.runtime.session import configure

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5
    # Posterior standard deviations by which a rejected host's rate must exceed the corpus mean.
    host_margin: float = 2.0

    def failures(self) -> Column:
        """Return an array of the names of the rules violated by a row of `measures`."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        violations = {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


DEFAULT_RULES = QualityRules()


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, host: str = "source"
) -> DataFrame:
    """Return each row's quality metrics, `failures`, `host_rate`, `host_rejected` and `kept` flag.

    `host` is the name of the domain column. A row is kept if it passes every rule and its host is
    not rejected. Null and empty texts fail the `short` rule. Rows with a null host are checked only
    against the document rules. Duplicate rows are all counted and returned, and ids may be null.
    Values exactly at a threshold pass. Texts are read once and never shuffled.
    """
    configure(docs.sparkSession)
    metrics = docs.select(
        row_key("doc_id", "text", host),
        doc_id(),
        column(host).cast("string").alias("host"),
        inline(array(measures(text_or_empty()))),
    )
    metrics = materialize(metrics).withColumn("failures", rules.failures())
    outcomes = metrics.select("host", (F.size("failures") > 0).alias("failed"))
    hosts = evaluate_host_quality(outcomes, rules).select(
        "host", "host_rate", "host_rejected"
    )
    evaluated = lookup_join(metrics, hosts, ["host"]).fillna({"host_rejected": False})
    return evaluated.withColumn(
        "kept", (F.size("failures") == 0) & ~col("host_rejected")
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, host: str = "source"
) -> DataFrame:
    """Return the rows kept by `evaluate_document_quality`, with their original columns."""
    rejected_keys = (
        evaluate_document_quality(docs, rules, host)
        .filter(~col("kept"))
        .select("row_key")
    )
    accepted_docs = with_row_key(docs, "doc_id", "text", host).join(
        rejected_keys, "row_key", "left_anti"
    )
    return accepted_docs.select("row.*")


def evaluate_host_quality(
    outcomes: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate (`host`, `failed`) rows into counts, a smoothed `host_rate` and `host_rejected`.

    A host is rejected if its failure rate exceeds the threshold and is significantly above the
    corpus mean. No host is rejected if there is only one, or if all have similar rates.
    """
    counts = materialize(
        outcomes.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("failed").alias("failed"))
    )
    prior_mean, prior_strength = fit_beta_prior(counts)
    posterior_strength = col("documents") + prior_strength
    rate = (col("failed") + prior_mean * prior_strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > rules.max_host_rate) & (
        rate - rules.host_margin * stddev > prior_mean
    )
    return counts.withColumns({"host_rate": rate, "host_rejected": is_rejected})


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Variance in host failure rates that sampling noise does not explain is attributed to the prior.
    See Kleinman, "Proportions with extraneous variance" (1973).
    """
    size = col("documents").cast("double")
    failed = col("failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sq_rates = counts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
        return mean, max_strength
    chi_squared = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def measures(text: Column) -> Column:
    """Return a struct of the text metrics used by the quality rules.

    `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any 5-gram that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": let(
                map_ngrams(words, REPEAT_NGRAM_SIZE, xxhash64), _count_repeated_words
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(nonblank, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash = get(sorted_ngrams, i - 1)["hash"]
            next_hash = get(sorted_ngrams, i + 1)["hash"]
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(lit(REPEAT_NGRAM_SIZE), start - get(starts, i - 1))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    ngrams = transform(
        hashes, lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start"))
    )
    count = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return when(F.size(array_distinct(hashes)) < F.size(hashes), count).otherwise(0)
