"""Parse feed strings into timestamps and numbers. Invalid values become null.

Each parser validates the format before casting. Spark's casts alone are too permissive (they accept
'1f' and 'NaN' as numbers, and timestamps without fractional seconds), and they throw an exception
for each invalid value, which is slow when a batch contains a lot of malformed data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, trim, upper, when

from tierflow.functions.basics import ColumnOrName, column, quoted

# Feed value formats. Timestamps use yyyy-MM-dd'T'HH:mm:ss.SSS.
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"
NUMBER_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"


def parse_time(name: str) -> Column:
    """Parse a valid timestamp in the feed's format. No surrounding characters are allowed."""
    return _cast_if(_full_match_sql(name, TIMESTAMP_PATTERN), name, "timestamp")


def parse_int(name: str) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring surrounding whitespace."""
    identifier = quoted(name)
    # Fast path: most counts are a single digit, which is cheaper to check without the regex.
    is_digit = f"octet_length({identifier}) = 1 AND {identifier} >= '0' AND {identifier} <= '9'"
    return _cast_if(
        f"{is_digit} OR {_full_match_sql(name, INTEGER_PATTERN)}", name, "int"
    )


def parse_number(name: str) -> Column:
    """Parse a decimal with an optional exponent as a double, ignoring surrounding whitespace."""
    return _cast_if(_full_match_sql(name, NUMBER_PATTERN), name, "double")


def _full_match_sql(name: str, pattern: str) -> str:
    return rf"{quoted(name)} RLIKE r'\A{pattern}\z'"


def _cast_if(condition: str, name: str, data_type: str) -> Column:
    return expr(
        f"CASE WHEN {condition} THEN try_cast({quoted(name)} AS {data_type}) END"
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase, returning null if the result is empty."""
    trimmed = trim(column(text))
    return when(trimmed != "", upper(trimmed))
