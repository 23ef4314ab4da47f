"""Match URLs against allow and block rules, scaling to millions of rules.

Each URL is looked up by its host suffixes, then by each path prefix whose length matches one of
that host's rules. Both steps are equi-joins with at most one match per join key, so the work
doesn't grow with the number of rules, even when the rules are skewed toward one host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
)

from tierflow.functions.basics import let
from tierflow.llm.rows import literal_table, row_key
from tierflow.llm.texts import ascii_lower, text_or_empty
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
RULES_SCHEMA = "verdict string, host string, path string, priority int"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


Rules = Sequence[UrlRule] | DataFrame


def url_host() -> Column:
    """Extract the lowercased host from `url`: after the first `://`, up to any `/`, `?` or `#`."""
    return ascii_lower(regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 1))


def extract_url_path() -> Column:
    """Extract the path from `url`, excluding the query string and fragment."""
    return regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 2)


def apply_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return each page's `host`, `path`, and matching `rule` and `verdict` (null if unmatched).

    `rules` is a list or, for large blocklists, a DataFrame with `RULES_SCHEMA` in which a null host
    or path is treated as empty. The longest match takes precedence, with ties broken by list order
    or lowest `priority`. Each page is returned once, even if its rule is duplicated.
    """
    rules_df, max_labels = _deduplicate_rules(pages.sparkSession, rules)
    prefix_lengths = rules_df.groupBy("ending").agg(
        collect_set(length("beginning")).alias("cuts")
    )
    url_parts = (url_host().alias("host"), extract_url_path().alias("path"))
    parsed = pages.select(
        row_key("url"), "page_id", col("url").cast("string"), *url_parts
    )

    suffixes = parsed.select(
        "row_key", "path", explode(_host_suffixes(max_labels)).alias("ending")
    )
    path_prefix = explode(transform("cuts", lambda n: left("path", n))).alias(
        "beginning"
    )
    candidates = lookup_join(suffixes, materialize(prefix_lengths), ["ending"], "inner")
    candidates = candidates.select("row_key", "ending", path_prefix)
    rule_name = concat("ending", "beginning")
    sort_key = struct(
        -length(rule_name), "priority", rule_name.alias("rule"), "verdict"
    )
    matches = lookup_join(candidates, rules_df, ["ending", "beginning"], "inner")
    best_matches = matches.groupBy("row_key").agg(F.min(sort_key).alias("best"))
    joined = lookup_join(parsed, best_matches, ["row_key"])
    return joined.select("page_id", "url", "host", "path", "best.rule", "best.verdict")


def _deduplicate_rules(spark: SparkSession, rules: Rules) -> tuple[DataFrame, int]:
    """Return one rule per host suffix and path prefix, and the maximum label count of any host."""
    if not isinstance(rules, DataFrame):
        records = [{**asdict(rule), "priority": i} for i, rule in enumerate(rules)]
        rules = literal_table(spark, records, RULES_SCHEMA)
    keys = (
        ascii_lower(text_or_empty("host")).alias("ending"),
        text_or_empty("path").alias("beginning"),
    )
    top_rule = F.min(struct("priority", "verdict")).alias("first")
    rules_df, metrics = materialize_with_metrics(
        rules.groupBy(*keys).agg(top_rule).select("ending", "beginning", "first.*"),
        labels=F.max(size(_split_host_labels("ending"))),
        unknown=count_if(~text_or_empty("verdict").isin(ALLOW, BLOCK)),
    )
    if metrics["unknown"]:
        raise ValueError(
            f"{metrics['unknown']:,} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    return rules_df, metrics["labels"] or 1


def _split_host_labels(host_col: str) -> Column:
    return split(host_col, r"\.")


def _host_suffixes(max_labels: int) -> Column:
    """Return the suffixes of `host` with up to `max_labels` labels, shortest first."""

    def build_suffixes(labels: Column) -> Column:
        lengths = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(lengths, lambda n: array_join(F.slice(labels, -n, n), "."))

    return let(_split_host_labels("host"), build_suffixes)
