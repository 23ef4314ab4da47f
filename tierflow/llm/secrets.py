"""Credential detection in documents, including multi-part credentials.

Strong matches, such as an assignment to `password`, are always reported. Weak matches, such as a
username, an address or a random-looking string, are harmless alone. They are reported only near a
complementary match in the same scope: a secret paired with an identifier or an endpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tierflow.functions.basics import all_of, let
from tierflow.llm.rows import doc_id, row_key
from tierflow.llm.texts import extract_matches, text_or_empty
from tierflow.runtime.scratch import materialize
from tierflow.runtime.session import configure

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"
# Maximum distance, in code points, between two parts of the same credential.
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one `kind` of span, with its `role` in a credential.

    Spans come from the leftmost non-overlapping matches of `pattern` that satisfy the `followed_by`
    lookahead; matches must not be empty. A span is the full match or the capture `group`, which
    must end the match. Spans shorter than `min_chars` or missing any `requires` pattern are dropped.
    If `whole` is set, these checks apply to the group, but the span covers the full match.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    requires: tuple[str, ...] = ()
    weak: bool = False
    followed_by: str = ""
    whole: bool = False


def make_assignment_rule(
    kind: str, role: str, name_pattern: str, value_pattern: str, **options: Any
) -> CredentialRule:
    """Build a rule matching `value_pattern` assigned to a case-insensitive `name_pattern`."""
    return CredentialRule(
        kind,
        role,
        rf"""(?i:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})""",
        1,
        **options,
    )


SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
BASE_CREDENTIAL_RULES = (
    make_assignment_rule(
        "assign",
        SECRET,
        SECRET_NAME_PATTERN,
        "[A-Za-z0-9+/_.=-]+",
        min_chars=6,
        whole=True,
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", SECRET, "[0-9a-f]{24,}"),
)
# A connection string has all three parts: scheme://user:password@host.
URL_USER, URL_LOGIN = r"[^\s/?#@:]", r"[^\s/?#@]"
URL_LOGIN_END_PATTERN = f":{URL_LOGIN}++@"
HOST_PREFIX_PATTERN = f"://(?:{URL_LOGIN}*+@)?|host(?:name)? *[:=] *"
CREDENTIAL_RULES = (
    *BASE_CREDENTIAL_RULES,
    CredentialRule(
        "key",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        requires=("[a-z]", "[A-Z]", r"\d"),
        weak=True,
    ),
    make_assignment_rule(
        "pass", SECRET, "pass(?:word|phrase)?|pwd", r"""[^\s"']+""", weak=True
    ),
    make_assignment_rule(
        "user",
        IDENTIFIER,
        "user(?:name)?|login|(?:client|key)_?id",
        r"[\w.@-]+",
        weak=True,
    ),
    CredentialRule(
        "url_user",
        IDENTIFIER,
        rf"://({URL_USER}++)",
        1,
        weak=True,
        followed_by=URL_LOGIN_END_PATTERN,
    ),
    CredentialRule(
        "url_pass",
        SECRET,
        rf"://{URL_USER}*+:({URL_LOGIN}++)",
        1,
        weak=True,
        followed_by="@",
    ),
    CredentialRule(
        "endpoint", ENDPOINT, rf"(?:{HOST_PREFIX_PATTERN})([\w.:-]+)", 1, weak=True
    ),
)
# A scope ends at a blank line or before a section heading in square brackets.
SCOPE_BOUNDARY_RULE = CredentialRule(
    "scope", BOUNDARY, r"\n(?=[ \t\r]*+(?:\n|\[[^\]\n]*+\]))", weak=True
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id` and credential `spans` (`start`, `end`, `kind`, `linked`).

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start,
    then by the order of `rules`. `linked` is true if a complementary match is within `max_distance`.
    Null and empty texts have no spans. Every row is returned, even if its id is null or duplicated.
    Texts are read once, and only match offsets are shuffled.
    """
    configure(docs.sparkSession)
    rules = [*rules, SCOPE_BOUNDARY_RULE]
    relative_spans = array(
        *(_relative_match_spans(text_or_empty(), rule) for rule in rules)
    ).alias("steps")
    doc_matches = materialize(
        docs.select(row_key("doc_id", "text"), doc_id(), relative_spans)
    )

    candidates = materialize(_find_candidate_spans(doc_matches, rules))
    findings = _link_credential_spans(candidates, max_distance).filter(
        col("linked") | ~col("weak")
    )
    span = struct("start", "part", "end", "kind", "linked")
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda span: span.dropFields("part")
    )
    spans = findings.groupBy("row_key").agg(sorted_spans.alias("spans"))
    scanned = doc_matches.select("row_key", "doc_id").join(spans, "row_key", "left")
    return scanned.select("doc_id", coalesce("spans", array()).alias("spans"))


def _relative_match_spans(text: Column, rule: CredentialRule) -> Column:
    """Return each match's span `size`, the `gap` preceding the span and a `valid` flag."""
    search_pattern = (
        f"(?:{rule.pattern})(?={rule.followed_by})"
        if rule.followed_by
        else rule.pattern
    )

    def build_span(match: Column, preceding_text: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        size = length(match if rule.whole else value)
        gap = length(preceding_text) + length(match) - size
        is_valid = all_of(
            [length(value) >= rule.min_chars, *map(value.rlike, rule.requires)]
        )
        return struct(gap.alias("gap"), size.alias("size"), is_valid.alias("valid"))

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, search_pattern), 1, F.size(matches))
        return when(F.size(matches) > 0, zip_with(matches, gaps, build_span))

    return let(extract_matches(text, search_pattern), build_spans)


def _find_candidate_spans(
    doc_matches: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return one row per valid span, with its absolute offsets and `scope`.

    Texts with neither a secret nor a strong match cannot produce findings and are skipped.
    """

    def get_rule_field(field: str) -> Column:
        return array(*(lit(getattr(rule, field)) for rule in rules))[col("part")]

    trigger_indices = [
        i for i, rule in enumerate(rules) if rule.role == SECRET or not rule.weak
    ]
    rule_window = Window.partitionBy("row_key", "part").orderBy("number")
    doc_window = Window.partitionBy("row_key").orderBy("start")
    return (
        doc_matches.filter(~all_of(col("steps")[i].isNull() for i in trigger_indices))
        .dropDuplicates(["row_key"])
        .select("row_key", posexplode("steps").alias("part", "own"))
        .select("row_key", "part", posexplode("own").alias("number", "step"))
        .withColumns(
            {field: get_rule_field(field) for field in ("kind", "role", "weak")}
        )
        .withColumn("end", F.sum(col("step.gap") + col("step.size")).over(rule_window))
        .withColumn("start", col("end") - col("step.size"))
        .withColumn("scope", count_if(col("role") == BOUNDARY).over(doc_window))
        .filter(col("step.valid") & (col("role") != BOUNDARY))
        .drop("number", "step")
    )


def _link_credential_spans(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Add the `linked` flag using an interval join of secret and non-secret spans in each scope.

    Offsets are grouped into bins of width `max_distance + 1`. Spans are compared only within shared
    bins, so the cost stays linear in the number of spans, even for texts with many matches.
    """

    def explode_bins(margin: int) -> Column:
        bounds = (col("start") - margin, col("end") + margin)
        return explode(
            sequence(*(floor(bound / (max_distance + 1)) for bound in bounds))
        ).alias("cell")

    is_secret = col("role") == SECRET
    span_cols = ("row_key", "scope", "start", "end")
    left = candidates.select(
        *span_cols, "part", is_secret.alias("side"), explode_bins(max_distance)
    )
    right = candidates.select(*span_cols, (~is_secret).alias("side"), explode_bins(0))
    right = right.withColumnsRenamed({"start": "other_start", "end": "other_end"})
    gap = greatest(col("other_start") - col("end"), col("start") - col("other_end"))
    linked_spans = (
        left.join(right, ["row_key", "scope", "cell", "side"])
        .filter(gap <= max_distance)
        .select("row_key", "part", "start", lit(True).alias("linked"))
        .distinct()
    )
    return candidates.join(linked_spans, ["row_key", "part", "start"], "left").fillna(
        {"linked": False}
    )
