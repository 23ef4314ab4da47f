"""Feed specification shared by the ingest, curate and present jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from tierflow.errors import SchemaError

# Metadata columns that the jobs add to every feed.
INGEST_DATE = "ingest_date"
RUN_ID = "run_id"
GROUP_ID = "group_id"
KEY_RANGE = "key_range"


@dataclass(frozen=True)
class FeedSpec:
    """The columns of a feed by role. Unlisted columns pass through as strings.

    Attributes:
        key: Deduplication key. Records whose key is already stored are not ingested again.
        event_time: Event timestamp field. Must be in `times`.
        year: Bronze partition column for the year of `event_time`, derived at ingestion.
        month: Bronze partition column for the month number, provided by the feed.
        weekday: Day-of-week field provided by the feed (Sunday = 1).
        times: Maps each time field, converted to a date in silver, to its timestamp column name.
        integers: Fields stored as 32-bit integers in silver.
        numbers: Fields stored as doubles in silver.
        points: Fields that hold a GeoJSON point.
        categories: Grouping columns for gold, together with the date of `event_time`.
        count: Name of the row count column in gold.
        sums: Maps each sum column in gold to its source field, which must be in `integers`.
    """

    key: str
    event_time: str
    year: str
    month: str
    weekday: str
    times: Mapping[str, str]
    integers: tuple[str, ...]
    numbers: tuple[str, ...]
    points: tuple[str, ...]
    categories: tuple[str, ...]
    count: str
    sums: Mapping[str, str]

    def __post_init__(self) -> None:
        if self.event_time not in self.times:
            raise SchemaError(
                f"The event time {self.event_time} must be one of the times"
            )
        if non_integer_fields := sorted(set(self.sums.values()) - set(self.integers)):
            raise SchemaError(
                f"Only integers can be summed, not {', '.join(non_integer_fields)}"
            )
        if self.weekday not in self.integers:
            raise SchemaError(f"The weekday {self.weekday} must be one of the integers")

    @classmethod
    def from_json(cls, text: str) -> FeedSpec:
        """Parse a spec from a JSON object with one entry per attribute."""
        try:
            roles = json.loads(text).items()
            return cls(
                **{role: tuple(v) if isinstance(v, list) else v for role, v in roles}
            )
        except (json.JSONDecodeError, TypeError) as error:
            raise SchemaError(f"Not a feed spec: {error}") from error

    @property
    def group(self) -> tuple[str, ...]:
        """The gold grouping columns, in the order in which they are hashed."""
        return (*self.categories, self.event_time)

    @property
    def calendar(self) -> tuple[str, str, str]:
        """The calendar columns stored in gold alongside the event date."""
        return (self.year, self.month, self.weekday)

    @property
    def measures(self) -> tuple[str, ...]:
        """The additive measure columns in gold."""
        return (self.count, *self.sums)

    @property
    def fields(self) -> tuple[str, ...]:
        """All raw record fields referenced by the spec."""
        base_fields = (
            self.key,
            self.month,
            self.weekday,
            *self.times,
            *self.categories,
        )
        return tuple(
            dict.fromkeys((*base_fields, *self.integers, *self.numbers, *self.points))
        )


# Source field names and derived column names for the traffic-crash feed.
RECORD_ID = "crash_record_id"
REGION = "computed_region_rpca_8um6"
INJURY_GRADES = (
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "injuries_reported_not_evident",
)
INJURY_FIELDS = (
    "injuries_total",
    *INJURY_GRADES,
    "injuries_no_indication",
    "injuries_unknown",
)
TRAFFIC_SPEC = FeedSpec(
    key=RECORD_ID,
    event_time="crash_date",
    year="crash_year",
    month="crash_month",
    weekday="crash_day_of_week",
    times={
        "crash_date": "crash_timestamp",
        "date_police_notified": "timestamp_police_notified",
    },
    integers=(
        "crash_day_of_week",
        "crash_hour",
        *INJURY_FIELDS,
        "num_units",
        "posted_speed_limit",
    ),
    numbers=("latitude", "longitude"),
    points=("location",),
    categories=("report_type", "crash_type"),
    count="crash_records",
    sums={"fatalities": "injuries_fatal", "injuries": "injuries_total"},
)
