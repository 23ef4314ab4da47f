"""Tests for URL rules and the fallback language models. All URLs are fictional."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import to_multiset, read_sample_rows, write_table
from tierflow.llm import markov
from tierflow.llm.queries import url_verdicts
from tierflow.llm.url_rules import ALLOW, BLOCK, RULES_SCHEMA, UrlRule, apply_rules
from tierflow.llm.urls import label_urls_by_keywords, classify_urls
from tierflow.runtime.frames import create_small_df

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark, tmp_path, data_root):
    cases = {
        "https://WWW.Example.NET/en/?a=/#c": (
            "www.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/a://b\n𝔘": ("net", "/a://b\n𝔘", "net/", BLOCK),
        "http://É.org/fr/"
        + "é" * 50_000: ("É.org", "/fr/" + "é" * 50_000, "org/fr/", ALLOW),
        "http://example.com/de/1#x": ("example.com", "/de/1", "example.com/de/", BLOCK),
        "http://example.net?q=/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [
        *enumerate(cases, 800),
        (800, next(iter(cases))),
        *read_sample_rows(data_root, "pages"),
    ]
    result = url_verdicts(spark, write_table(tmp_path, "pages", rows)).collect()
    assert Counter(row.page_id for row in result) == Counter(row[0] for row in rows)
    assert {row.verdict for row in result} == {ALLOW, BLOCK}
    by_id = {row.page_id: row for row in result}
    for page_id, expected in enumerate(cases.values(), 800):
        assert by_id[page_id][1 : 1 + len(expected)] == expected


def test_first_rule_takes_precedence_on_length_tie(spark):
    pages = create_small_df(spark, [(1, "http://a.b/cd")], PAGES_SCHEMA)
    rules = [UrlRule(BLOCK, "b", "/cd"), UrlRule(ALLOW, "a.b", "/")]
    assert apply_rules(pages, rules).first().verdict == BLOCK
    assert apply_rules(pages, rules[::-1]).first().verdict == ALLOW


def test_large_rule_table_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(2, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("xy𝔘/", k=rng.randint(1, max_path_chars))
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(4, 5), i)
        for i in range(1_500)
    ]
    host_paths = [generate_host_and_path(6, 7) for _ in range(400)]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (host_suffix + path_prefix, verdict)
            for verdict, host_suffix, path_prefix, _ in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return max(matches, key=lambda rule: len(rule[0]), default=(None, None))

    pages = create_small_df(
        spark,
        enumerate(f"http://{host}{path}" for host, path in host_paths),
        PAGES_SCHEMA,
    )
    result = apply_rules(pages, create_small_df(spark, rules * 2, RULES_SCHEMA))
    expected = Counter(
        (i, *find_longest_match(*host_path)) for i, host_path in enumerate(host_paths)
    )
    assert to_multiset(result, "page_id", "rule", "verdict") == expected


def test_empty_rules_give_null_verdict_and_unknown_verdict_is_rejected(spark):
    pages = create_small_df(spark, [(1, "http://a.b/c")], PAGES_SCHEMA)
    assert to_multiset(apply_rules(pages, []), "page_id", "verdict") == {(1, None): 1}
    rules_with_nulls = create_small_df(spark, [(BLOCK, "B", None, None)], RULES_SCHEMA)
    assert to_multiset(apply_rules(pages, rules_with_nulls), "rule", "verdict") == {
        ("b", BLOCK): 1
    }
    with pytest.raises(ValueError, match="verdict"):
        apply_rules(
            pages, create_small_df(spark, [("deny", "b", "/", 0)], RULES_SCHEMA)
        )


def test_models_trained_on_keyword_labels_block_unlisted_variants(spark):
    rng = random.Random(0)
    good_words = "alphabet science library garden arts"
    bad_words = "casino jackpot pills poker roulette"

    def generate_pages(
        page_id: int, words: str, separator: str, count: int
    ) -> list[tuple]:
        hosts = (separator.join(rng.sample(words.split(), 3)) for _ in range(count))
        return [
            (page_id, f"https://{host}.example/{rng.randrange(10**4)}")
            for host in hosts
        ]

    rows = [
        *generate_pages(0, good_words, "-", 600),
        *generate_pages(0, good_words, "", 50),
    ]
    pages = create_small_df(
        spark,
        [
            *rows,
            *generate_pages(1, bad_words, "-", 200),
            *generate_pages(2, bad_words, "", 10),
        ],
        PAGES_SCHEMA,
    )
    examples = label_urls_by_keywords(pages.filter("page_id < 2"))
    assert to_multiset(label_urls_by_keywords(pages), "accepted") == {
        (True,): 660,
        (False,): 200,
    }
    verdicts = to_multiset(classify_urls(pages, [], examples), "page_id", "verdict")
    assert verdicts == {(0, ALLOW): 650, (1, BLOCK): 200, (2, BLOCK): 10}


def test_language_path_rule_does_not_block_entire_domain(spark, tmp_path):
    tld_languages = [("com", "de"), ("com", "en"), ("org", "fr"), ("net", "en")]
    rows = [
        (page_id, f"https://site{n}.example.{tld}/{language}/{n}", "")
        for page_id, (tld, language) in enumerate(tld_languages)
        for n in range(100)
    ]
    rows += [(4, f"https://casino-{n}.example.com/en/{n}", "") for n in range(100)]
    classified_df = url_verdicts(spark, write_table(tmp_path, "pages", rows))
    expected = enumerate([BLOCK, ALLOW, ALLOW, ALLOW, BLOCK])
    assert to_multiset(classified_df, "page_id", "verdict") == dict.fromkeys(
        expected, 100
    )


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    rng = random.Random(0)
    topics = {
        "good": "news science library garden arts",
        "bad": "casino jackpot pills bonus xxx",
    }

    def generate_url(topic: str, tld: str) -> str:
        first, second, third = rng.sample(topics[topic].split(), 3)
        return f"https://{first}-{second}.{tld}/{third}/{rng.randrange(10**4)}"

    matched_rows = [
        (None, generate_url(topic, topic)) for topic in topics for _ in range(200)
    ]
    unmatched_rows = [
        (i, generate_url(topic, "example"))
        for i, topic in enumerate(topics)
        for _ in range(100)
    ]
    rules = [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")]
    classified_df = classify_urls(
        create_small_df(spark, matched_rows + unmatched_rows, PAGES_SCHEMA), rules
    )
    verdicts = to_multiset(classified_df, "page_id", "verdict")
    assert verdicts[0, ALLOW] >= 98 and verdicts[1, BLOCK] >= 98


def test_scores_match_reference_witten_bell_model(spark):
    examples = [("abcabd", True), ("ab𝔘", True), ("xbcxbcx", False), ("abx", False)]

    def get_ngrams(string: str) -> list[str]:
        padded = markov.START * (markov.NGRAM_ORDER - 1) + string + markov.END
        return [
            padded[start : start + markov.NGRAM_ORDER]
            for start in range(len(string) + 1)
        ]

    def estimate_probability(ngram: str, accepted: bool) -> float:
        training_ngrams = [
            gram
            for string, label in examples
            if label == accepted
            for gram in get_ngrams(string)
        ]
        probability = markov.BASE_PROBABILITY
        for order in range(1, markov.NGRAM_ORDER + 1):
            if next_chars := [
                gram[-1]
                for gram in training_ngrams
                if gram[-order:-1] == ngram[-order:-1]
            ]:
                num_distinct = len(set(next_chars))
                probability = (
                    next_chars.count(ngram[-1]) + num_distinct * probability
                ) / (len(next_chars) + num_distinct)
        return probability

    def score(string: str) -> float:
        ratios = [
            math.log(
                estimate_probability(ngram, True) / estimate_probability(ngram, False)
            )
            for ngram in get_ngrams(string)
        ]
        return sum(ratios) / len(ratios)

    inputs = ["abcab", "xbc𝔘", "", "???"]
    counts = markov.count_ngrams(
        create_small_df(spark, examples, "string string, accepted boolean")
    )
    strings = create_small_df(
        spark, zip(inputs, inputs), "row_key string, string string"
    )
    scores = dict(markov.log_likelihood_ratios(strings, counts).collect())
    assert scores == pytest.approx({string: score(string) for string in inputs})
