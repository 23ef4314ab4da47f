"""Column expressions for text processing. Each runs in time linear in the length of the text."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

from tierflow.functions.basics import column

# In Java regexes, whitespace is exactly the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
WHITESPACE = " \t\n\v\f\r"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is all ASCII."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of the pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of the pattern."""
    return regexp_count(text, lit(pattern)).cast("long")


def map_ngrams(words: Column, n: int, func: Callable[..., Column]) -> Column:
    """Apply `func` to each word n-gram, in order. Callers should bind `words` with `let`."""
    starts = sequence(lit(0), size(words) - n)
    ngrams = transform(
        starts, lambda start: func(*(words[start + i] for i in range(n)))
    )
    return when(size(words) >= n, ngrams).otherwise(array())
