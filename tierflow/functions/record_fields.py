"""Column expressions over raw crash records, shared by reports, maps and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, to_date, unix_millis

from tierflow.functions.parsing import normalize_text, parse_int, parse_time
from tierflow.spec import REGION

NUMBERS_PER_BLOCK = 100


def crash_time() -> Column:
    """Return the crash timestamp, or null if it cannot be parsed."""
    return parse_time("crash_date")


def crash_day() -> Column:
    """Return the crash date."""
    return to_date(crash_time())


def total_injuries() -> Column:
    """Return the record's total injury count, or null if it cannot be parsed."""
    return parse_int("injuries_total")


def region() -> Column:
    """Return the raw region code from the feed."""
    return col(REGION)


def street() -> Column:
    """Return the normalized street name, or null if it is missing or blank."""
    return normalize_text("street_name")


def block() -> Column:
    """Return the street block of the house number. Negative numbers map to negative blocks."""
    return floor(parse_int("street_no") / NUMBERS_PER_BLOCK).cast("int")


def notification_delay_millis() -> Column:
    """Return milliseconds from crash to police notification; negative if notification is earlier."""
    return unix_millis(parse_time("date_police_notified")) - unix_millis(crash_time())
