"""Detect license names and notices in documents using n-gram matching and diagonal voting.

Word n-grams are hashed and joined to their positions in the templates. Matches from the same notice
share a diagonal: the document position minus the template position. Insertions and deletions shift
the diagonal slightly, so nearby diagonals are merged into bands. The span covered by each band is
then verified word for word against the template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tierflow.errors import LimitExceededError
from tierflow.functions.basics import let
from tierflow.llm.rows import doc_id, literal_table, row_key
from tierflow.llm.texts import (
    ascii_lower,
    count_matches,
    extract_matches,
    map_ngrams,
    text_or_empty,
)
from tierflow.runtime.session import configure

# Matches ASCII letters and digits, and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Maximum gap between merged diagonals, as a fraction of the template length.
ALIGNMENT_TOLERANCE = 0.2
# Limit the total template size because the templates are broadcast.
MAX_TEMPLATE_WORDS = 500_000
TEMPLATE_METADATA_SCHEMA = "template int, label string, words int, width int, slack int"
TEMPLATE_NGRAMS_SCHEMA = "template int, place int, expected string"


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Set `exact` to disable fuzzy matching, e.g. for names."""

    label: str
    text: str
    exact: bool = False

    def words(self) -> list[str]:
        """Tokenize the template using the same rules as for documents."""
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())


BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by", exact=True),
    LicenseTemplate("gpl", "general public license", exact=True),
    LicenseTemplate("reserved", "all rights reserved", exact=True),
)
# Names of common licenses and the opening words of their standard notices.
TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate("agpl", "Affero General Public License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc0", "CC0 1.0", exact=True),
    LicenseTemplate("lgpl", "Lesser General Public License", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
    LicenseTemplate("mpl", "Mozilla Public License", exact=True),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return the `label`, `template` index, `start`, `end` and `score` of each template match.

    Positions are zero-based word offsets, and `end` is exclusive. The score is the number of
    matching words divided by the template length or the span length, whichever is greater. Spans
    from duplicate rows are returned once, under their shared `row_key`.
    """
    spark = configure(docs.sparkSession)
    metadata, template_ngrams = _describe(templates)
    metadata = broadcast(literal_table(spark, metadata, TEMPLATE_METADATA_SCHEMA))
    template_ngrams = broadcast(
        literal_table(spark, template_ngrams, TEMPLATE_NGRAMS_SCHEMA)
    )
    ngram_sizes = sorted(
        {min(len(template.words()), NGRAM_SIZE) for template in templates}
    )

    hits = _extract_ngrams(docs, ngram_sizes).join(
        template_ngrams, xxhash64("gram") == xxhash64("expected")
    )
    hit = struct("at", "place", (col("gram") == col("expected")).alias("same"))
    diagonal = (col("at") - col("place")).alias("diagonal")
    votes = hits.groupBy("row_key", "doc_id", "template", diagonal).agg(
        collect_set(hit).alias("hits")
    )

    diagonal_window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "slack"
    )
    bands = (
        votes.join(metadata, "template")
        .withColumn("apart", starts_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy("row_key", "doc_id", "band", *metadata.columns)
        .agg(flatten(collect_list("hits")).alias("hits"))
    )
    score_threshold = when(col("slack") == 0, 1.0).otherwise(min_score)
    spans = _verify_candidate_spans(bands).filter(col("score") >= score_threshold)
    return spans.select(
        "row_key", "doc_id", "label", "template", "start", "end", "score"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return each row's `n_words`, `spans` ordered by start, sorted `labels` and highest `score`.

    Null or empty texts and texts with no license match have no spans and a score of 0. All rows are
    returned, including those with null or duplicate IDs. Texts are read twice and never shuffled.
    """
    span = struct("start", "end", "label", "template", "score")
    spans = find_license_spans(docs, templates, min_score)
    spans_by_row = spans.groupBy("row_key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    n_words = count_matches(text_or_empty(), WORD_PATTERN).alias("n_words")
    joined = docs.select(row_key("doc_id", "text"), doc_id(), n_words).join(
        spans_by_row, "row_key", "left"
    )
    return joined.withColumn("spans", coalesce("spans", array())).select(
        *("doc_id", "n_words", "spans"),
        sort_array(array_distinct("spans.label")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def _describe(templates: Sequence[LicenseTemplate]) -> tuple[list[dict], list[dict]]:
    """Build one metadata row per template and one row per template n-gram."""
    metadata_rows, ngram_rows = [], []
    for template_id, template in enumerate(templates):
        if not (words := template.words()):
            raise ValueError(f"A template for {template.label} has no words")
        ngram_size = min(len(words), NGRAM_SIZE)
        max_gap = 0 if template.exact else max(1, int(ALIGNMENT_TOLERANCE * len(words)))
        metadata = {
            "label": template.label,
            "words": len(words),
            "width": ngram_size,
            "slack": max_gap,
        }
        metadata_rows.append({"template": template_id, **metadata})
        ngram_rows += (
            {
                "template": template_id,
                "place": offset,
                "expected": " ".join(words[offset : offset + ngram_size]),
            }
            for offset in range(len(words) - ngram_size + 1)
        )
    if not ngram_rows:
        raise ValueError("There is no template to look for")
    if len(ngram_rows) > MAX_TEMPLATE_WORDS:
        raise LimitExceededError(f"More than {MAX_TEMPLATE_WORDS:,} words of templates")
    return metadata_rows, ngram_rows


def _extract_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return every word n-gram (`gram`) of the given sizes with its starting word offset (`at`)."""

    def build_ngrams(words: Column) -> Column:
        return array(
            *(
                map_ngrams(words, n, lambda *tokens: concat_ws(" ", *tokens))
                for n in ngram_sizes
            )
        )

    ngrams_by_size = explode(
        let(extract_matches(ascii_lower(text_or_empty()), WORD_PATTERN), build_ngrams)
    ).alias("grams")
    return (
        docs.select(row_key("doc_id", "text"), doc_id(), "text")
        .select("row_key", "doc_id", ngrams_by_size)
        .select("row_key", "doc_id", posexplode("grams").alias("at", "gram"))
    )


def _verify_candidate_spans(bands: DataFrame) -> DataFrame:
    """Discard hash collisions, then compute each band's span and score from the remaining hits."""

    def count_covered_words(offsets_col: str) -> Column:
        positions = transform(
            offsets_col, lambda start: sequence(start, start + col("width") - 1)
        )
        return size(array_distinct(flatten(positions)))

    start = array_min("hits.at")
    end = array_max("hits.at") + col("width")
    n_matched = least(count_covered_words("hits.at"), count_covered_words("hits.place"))
    return bands.withColumn(
        "hits", F.filter("hits", lambda hit: hit["same"])
    ).withColumns(
        {
            "start": start,
            "end": end,
            "score": n_matched / greatest("words", end - start),
        }
    )
