"""Two character-level language models, for accepted and rejected strings, stored as Spark tables.

Each is a variable-order Markov model with Witten-Bell smoothing: a context gets more weight when it
is frequent and has few distinct successors, and the remaining weight goes to shorter contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    when,
)

from tierflow.llm.rows import prepare_join_side
from tierflow.operators.joins import lookup_join

NGRAM_ORDER = 5
CLASSES = ("accepted", "rejected")
START, END = "\x02", "\x03"
# Uniform prior probability of a character, before any counts are applied.
BASE_PROBABILITY = 1 / 256


def char_ngrams(text: Column) -> Column:
    """Return the padded n-gram of length `NGRAM_ORDER` ending at each character and at `END`."""
    padded = concat(lit(START * (NGRAM_ORDER - 1)), text, lit(END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{NGRAM_ORDER}}}))."), 1)


def count_ngrams(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Train the models by counting each `gram` in `accepted` and `rejected` values of `string`.

    Counts are additive, so filtering the result gives the models for the corresponding examples.
    """
    ngrams = examples.select(
        *group_cols, "accepted", explode(char_ngrams(col("string"))).alias("gram")
    )
    return ngrams.groupBy("gram", *group_cols).agg(
        count_if("accepted").alias("accepted"),
        count_if(~col("accepted")).alias("rejected"),
    )


def log_likelihood_ratios(strings: DataFrame, counts: DataFrame) -> DataFrame:
    """Score the `string` of each `row_key`. A positive `score` favors the accepted class.

    The score is the mean per-character difference between the two log-likelihoods.
    """
    ngrams = strings.select(
        "row_key", explode(char_ngrams(col("string"))).alias("gram")
    )
    log_ratios, _ = prepare_join_side(
        _ngram_log_ratios(ngrams.select("gram").distinct(), counts)
    )
    # Fixed-point sums (units of 1e-9) are order-independent, so equal strings get equal scores.
    mean = F.sum(F.round(col("ratio") * 1e9).cast("long")) / count("*") / 1e9
    return ngrams.join(log_ratios, "gram").groupBy("row_key").agg(mean.alias("score"))


def _ngram_log_ratios(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the accepted-to-rejected log probability ratio of each n-gram's last character."""
    suffix = explode(array(*(right("gram", lit(n)) for n in range(1, NGRAM_ORDER + 1))))
    context = left("suffix", length("suffix") - 1)
    suffix_counts = (
        counts.withColumn("suffix", suffix)
        .groupBy("suffix")
        .agg(*(F.sum(label).alias(label) for label in CLASSES))
    )
    context_counts = suffix_counts.groupBy(context.alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in CLASSES),
    )
    order_stats = struct(
        length("suffix").alias("order"), *CLASSES, *context_counts.columns[1:]
    )
    # Short suffixes and contexts are hot keys; every n-gram has the empty context.
    suffixes = lookup_join(
        ngrams.withColumn("suffix", suffix), suffix_counts, ["suffix"]
    )
    ngram_stats = (
        lookup_join(
            suffixes.withColumn("context", context), context_counts, ["context"]
        )
        .fillna(0)
        .groupBy("gram")
        .agg(sort_array(collect_list(order_stats)).alias("levels"))
    )
    return ngram_stats.select(
        "gram",
        log(
            _smoothed_probability("accepted") / _smoothed_probability("rejected")
        ).alias("ratio"),
    )


def _smoothed_probability(label: str) -> Column:
    def interpolate(lower_order_prob: Column, order_stats: Column) -> Column:
        total = order_stats[f"{label}_total"]
        n_distinct = order_stats[f"{label}_kinds"]
        smoothed = (order_stats[label] + n_distinct * lower_order_prob) / (
            total + n_distinct
        )
        return when(total > 0, smoothed).otherwise(lower_order_prob)

    return aggregate("levels", lit(BASE_PROBABILITY), interpolate)
