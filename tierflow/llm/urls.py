"""Allow or block pages by URL, using rules first and a classifier as the fallback.

Two character-level language models are trained, one on accepted URLs and one on rejected URLs. A
URL that matches no rule is scored by its log-likelihood ratio under the two models. The score is
calibrated on held-out URLs to give the probability that the URL should be blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    exp,
    lit,
    pmod,
    regexp_replace,
    var_pop,
    when,
    xxhash64,
)

from tierflow.llm.markov import count_ngrams, log_likelihood_ratios
from tierflow.llm.rows import row_key
from tierflow.llm.texts import ascii_lower, extract_matches, text_or_empty
from tierflow.llm.url_rules import ALLOW, BLOCK, Rules, apply_rules, url_host
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize
from tierflow.runtime.session import configure

# Hostname keywords that indicate gambling, pornography, pharma spam, piracy, ads or abuse.
BLOCKED_KEYWORDS = tuple(
    "bet bets betting casino casinos gambling jackpot lottery poker roulette slots "
    "adult camgirls escorts hentai nsfw porn porno xxx cialis pills viagra keygen warez "
    "ads adserver malware phishing spam".split()
)
NUM_FOLDS = 5
# Keeps the calibration finite when all held-out URLs in a class have the same score.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """Two language models and a linear calibration from their score to the log-odds of blocking."""

    counts: DataFrame
    slope: float
    midpoint: float

    @classmethod
    def fit(cls, examples: DataFrame) -> UrlModel:
        """Train on all distinct (`url`, `accepted`) rows.

        The calibration is fitted on one held-out fold, scored by models trained on the other folds.
        It assumes equal class priors and normally distributed scores with a shared variance. If the
        fold lacks a class or doesn't separate the classes, the slope is 0 and every probability
        is 0.5.
        """
        examples = materialize(_normalize_urls(examples, "accepted").distinct())
        is_held_out = pmod(xxhash64("string"), lit(NUM_FOLDS)) == 0
        counts = materialize(
            count_ngrams(examples.withColumn("held_out", is_held_out), "held_out")
        )
        holdout_df = examples.filter(is_held_out)
        scores = log_likelihood_ratios(holdout_df, counts.filter(~col("held_out")))
        moments = (
            holdout_df.join(scores, "row_key")
            .groupBy("accepted")
            .agg(avg("score").alias("mean"), var_pop("score").alias("variance"))
        )
        class_stats = {row.accepted: row for row in moments.collect()}
        if True not in class_stats or False not in class_stats:
            return cls(counts, 0.0, 0.0)
        accepted = class_stats[True]
        rejected = class_stats[False]
        variance = max((accepted.variance + rejected.variance) / 2, MIN_VARIANCE)
        return cls(
            counts,
            max(accepted.mean - rejected.mean, 0.0) / variance,
            (accepted.mean + rejected.mean) / 2,
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Return the `score` and `block_chance` of each distinct `url`, keyed by `row_key`."""
        scores = log_likelihood_ratios(_normalize_urls(urls), self.counts)
        block_probability = 1 / (1 + exp(self.slope * (col("score") - self.midpoint)))
        return scores.withColumn("block_chance", block_probability)


def label_urls_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_KEYWORDS
) -> DataFrame:
    """Label an unlabeled crawl: a `url` is `accepted` unless its host contains a blocked keyword.

    Only whole words match, so `bet` doesn't match `alphabet`. Hosts that concatenate keywords or
    use variant spellings are left for the models to detect.
    """
    keyword_array = lit(list(keywords)).cast("array<string>")
    has_keyword = arrays_overlap(extract_matches(url_host(), "[a-z]+"), keyword_array)
    return pages.select("url", (~has_keyword).alias("accepted"))


def classify_urls(
    pages: DataFrame,
    rules: Rules,
    examples: DataFrame | None = None,
    block_threshold: float = 0.9,
) -> DataFrame:
    """Return the `apply_rules` columns, `score` and `block_chance`, with a `verdict` on every page.

    The models are trained on `examples` (`url`, `accepted`) or, by default, on the pages that match
    a rule. The default suits a blocklist of bad sites, but not language or top-level domain rules,
    which say nothing about page quality.

    An unmatched page is blocked if its probability exceeds `block_threshold`, so it is allowed when
    there is too little training data. A null URL, or one without `://`, has an empty host and path.
    URLs are deduplicated for training, but every input row is returned, even if its id is null.
    """
    configure(pages.sparkSession)
    rule_results = apply_rules(pages, rules)
    if examples is None:
        matched = rule_results.filter(col("rule").isNotNull())
        examples = matched.select("url", (col("verdict") == ALLOW).alias("accepted"))
    scores = UrlModel.fit(examples).score(pages)
    scored = lookup_join(rule_results.select("*", row_key("url")), scores, ["row_key"])
    model_verdict = when(col("block_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict)).drop(
        "row_key"
    )


def _normalize_urls(urls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Prepare URLs for the models by lowercasing them and stripping the scheme."""
    normalized = regexp_replace(
        ascii_lower(text_or_empty("url")), "^[a-z][a-z0-9+.-]*://", ""
    )
    return urls.select(row_key("url"), normalized.alias("string"), *passthrough_cols)
