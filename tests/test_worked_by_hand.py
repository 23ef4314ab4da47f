"""Test report, quality and step queries against hand-computed results on four synthetic records."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import write_edge_case_archive
from tests.builders import record
from tierflow.plans import step_queries as steps
from tierflow.quality import queries as quality
from tierflow.reports import queries as reports
from tierflow.spec import REGION
from tierflow.times import MICROSECOND, utc

EARLY, LATE, PULL, NEXT_PULL = map(
    utc, ("2023-04-01", "2024-05-01", "2025-02-01", "2025-02-08")
)
SUNDAY = date(2023, 3, 5)
TUESDAY = date(2024, 3, 5)
SUNDAY_AT_8 = utc("2023-03-05T08:00")
TUESDAY_AT_8 = utc("2024-03-05T08:00")
GROUP_JSON_TEMPLATE = '{"report_type":"SCENE","crash_type":"INJURY","crash_date":"%s"}'
SUNDAY_ID, TUESDAY_ID, BLANK_ID = (
    sha1(text.encode()).hexdigest()
    for text in (GROUP_JSON_TEMPLATE % SUNDAY, GROUP_JSON_TEMPLATE % TUESDAY, "{}")
)

LOCATION_FIELDS = {REGION: "17", "latitude": "44.3", "longitude": "-38.4"}
BRONZE = [
    record(
        "a",
        "2023-03-05",
        fatal=1,
        hurt=2,
        injuries_incapacitating="1",
        **LOCATION_FIELDS,
    )
    | {"date_police_notified": "2023-03-05T08:30:00.000", "posted_speed_limit": "30"}
    | {"street_name": " main st", "street_no": "150", "weather": "rain"}
    | {"location": '{"type": "Point", "coordinates": [-38.4, 44.3]}'}
    | {"ingest_date": EARLY, "crash_year": 2023, "crash_month": 3},
    record("b", injuries_incapacitating="1", crash_hour="8", **LOCATION_FIELDS)
    | {"date_police_notified": "2024-03-05T08:10:00.000", "posted_speed_limit": "+30"}
    | {"street_name": "MAIN ST", "street_no": "199", "weather": "RAIN"}
    | {"location": '{"coordinates": [44.3, -38.4, 0]}'}
    | {"ingest_date": LATE, "crash_year": 2024, "crash_month": 3},
    record(
        "c",
        fatal=None,
        hurt="1.0",
        crash_day_of_week="7",
        crash_hour="9",
        **LOCATION_FIELDS,
    )
    | {"date_police_notified": "2024-03-05T07:00:00.000"}
    | {"street_name": "OAK", "street_no": "5", "location": "junk"}
    | {"ingest_date": LATE, "crash_year": 2024, "crash_month": 3},
    {"crash_date": "bad", "injuries_total": "0", "ingest_date": LATE},
]
DELIVERIES = [
    record(
        "a",
        delivery_id=1,
        pulled_at=PULL,
        location={"type": "Point", "coordinates": [1.5]},
    ),
    record("n", "2025-01-31", delivery_id=2, pulled_at=PULL, crash_month=" 2"),
    record("n", delivery_id=3, pulled_at=NEXT_PULL, crash_date="", crash_month="x"),
]
PAGE_JSON = (
    f'[{{"crash_record_id":"n","crash_month":3,":@{REGION}":"2"}}, {{"novel":null}}, 7]'
)
TABLES = {
    "crash_bronze": BRONZE,
    "crash_deliveries": DELIVERIES,
    "feed_responses": [
        {
            "response_id": 1,
            "pulled_at": PULL,
            "url": "u",
            "attempt": 1,
            "status": 200,
            "body": PAGE_JSON,
        }
    ],
    "job_runs": [{"run_id": "first", "started_at": datetime(2024, 1, 1)}],
}

# Each case maps a query to the SQL that selects the output to check, followed by the expected rows.
SELECT_ALL_SQL = "SELECT * FROM {result}"
CASES = {
    reports.summary_rollup: (
        "SELECT * FROM {result} WHERE level IN (3, 4, 7)",
        (3, 2023, None, None, 1, 1, 2),
        (3, 2024, None, None, 2, 0, 1),
        (3, None, None, None, 1, None, 0),
        (4, None, "SCENE", "INJURY", 3, 1, 3),
        (4, None, None, None, 1, None, 0),
        (7, None, None, None, 4, 1, 3),
    ),
    reports.hour_weekday_profile: (
        "SELECT * FROM {result} WHERE crash_records > 0 OR weekday = 7 AND hour = 23",
        (1, 8, 1, 1 / 3, 1, 1, 1.0),
        (3, 8, 2, 2 / 3, 1, 1, 1.0),
        (7, 23, 0, 0.0, 0, 0, None),
    ),
    reports.speed_limit_severity: (
        SELECT_ALL_SQL,
        (30, 2, 1, 1, 0, 0, 0, 1.0),
        (None, 2, 0, 0, 0, 0, 2, 0.0),
    ),
    reports.notification_lag: (
        SELECT_ALL_SQL,
        (2023, "SCENE", 1, 0, 30, 30, 30, 30),
        (2024, "SCENE", 1, 1, 10, 10, 10, 10),
    ),
    reports.rolling_trend: (
        SELECT_ALL_SQL,
        ("17", SUNDAY, 1, 2, 1, 1, 2),
        ("17", TUESDAY, 2, 1, 2, 2, 1),
    ),
    reports.year_over_year: (
        SELECT_ALL_SQL,
        ("17", date(2023, 3, 1), "Notched", 1, 2, 0, 0, None, 2),
        ("17", date(2024, 3, 1), "Notched", 2, 1, 1, 2, 2.0, 1),
    ),
    reports.daily_spikes: (SELECT_ALL_SQL, (TUESDAY, 2, 0.0, 2.0, False)),
    reports.late_arrivals: (
        SELECT_ALL_SQL,
        (date(2023, 3, 1), 1, 1, 1, 1.0),
        (date(2024, 3, 1), 2, 2, 2, 1.0),
    ),
    reports.condition_patterns: (
        SELECT_ALL_SQL,
        ("weather=RAIN", 1, 2, 2, 1.5),
        ("posted_speed_limit=30", 1, 1, 1, 1.5),
        ("posted_speed_limit=+30", 1, 1, 1, 1.5),
        ("posted_speed_limit=30;weather=RAIN", 2, 1, 1, 1.5),
        ("posted_speed_limit=+30;weather=RAIN", 2, 1, 1, 1.5),
    ),
    reports.worst_streets_per_region: (
        SELECT_ALL_SQL,
        ("17", 2023, 1, "MAIN ST", 1, 2),
        ("17", 2024, 1, "MAIN ST", 1, 1),
        ("17", 2024, 2, "OAK", 1, 0),
    ),
    reports.high_injury_blocks: (SELECT_ALL_SQL, ("MAIN ST", 1, 2, 3, 1, 1.0, True)),
    quality.infer_json_records: (
        SELECT_ALL_SQL,
        ("crash_record_id", 1, 0, 0, 0, 0, 1, PULL, PULL),
        ("crash_month", 0, 1, 0, 0, 0, 1, PULL, PULL),
        (f":@{REGION}", 1, 0, 0, 0, 0, 1, PULL, PULL),
        ("novel", 0, 0, 0, 0, 1, 1, PULL, PULL),
    ),
    quality.schema_drift: (
        "SELECT * FROM {result} WHERE status <> 'missing' OR column_name = 'weather'",
        (PULL, "crash_record_id", "string", "string", "same", 1),
        (PULL, "crash_month", "string", "int", "type_changed", 1),
        (PULL, REGION, "string", "string", "same", 1),
        (PULL, "novel", "string", None, "added", 0),
        (PULL, "weather", None, "string", "missing", 0),
    ),
    quality.quarantine_unreadable: (
        SELECT_ALL_SQL,
        ("c", LATE, "injuries_total", "1.0", "int"),
        (None, LATE, "crash_date", "bad", "timestamp"),
    ),
    quality.release_quarantine: (
        SELECT_ALL_SQL,
        ("c", LATE, 1, 0, True, TUESDAY_AT_8, 1, 44.3, -38.4),
        (None, LATE, 1, 1, False, None, None, None, None),
    ),
    quality.merge_key_conflicts: (
        SELECT_ALL_SQL,
        (TUESDAY_ID, "SCENE", "INJURY", TUESDAY, 2, 2, 1),
    ),
    quality.consistency_checks: (
        "SELECT * FROM {result} WHERE year(ingest_date) = 2024",
        (LATE, "injury_sum", 0, 0, 3, None),
        (LATE, "not_negative", 1, 0, 2, 0.0),
        (LATE, "notified_after", 1, 1, 1, 0.5),
        (LATE, "month", 2, 0, 1, 0.0),
        (LATE, "weekday", 1, 1, 1, 0.5),
        (LATE, "hour", 1, 1, 1, 0.5),
    ),
    quality.parse_location: (
        SELECT_ALL_SQL,
        ("a", "Point", 2, -38.4, 44.3, "match"),
        ("b", None, 3, 44.3, -38.4, "swapped"),
        ("c", None, None, None, None, "malformed"),
        (None, None, None, None, None, "absent"),
    ),
    quality.column_profile: (
        "SELECT * FROM {result} WHERE column_name IN ('weather', 'remarks', 'street_name')",
        ("weather", 2, 0, 2, 4, 4, "RAIN", 1),
        ("remarks", 4, 0, 0, None, None, None, 0),
        ("street_name", 1, 0, 3, 3, 8, " main st", 1),
    ),
    quality.category_drift: (
        "SELECT * FROM {result} WHERE column_name IN ('report_type', 'weather', 'lighting')",
        (LATE, "report_type", 1, 1, 1 / 3),
        (LATE, "weather", 2, 3, 1.0),
        (LATE, "lighting", 0, 0, 0.0),
    ),
    quality.audit_sample: (
        SELECT_ALL_SQL,
        (EARLY, "INJURY", "a", 1, 1, 1.0),
        (LATE, "INJURY", "c", 1, 2, 1.0),
        (LATE, "INJURY", "b", 2, 2, 1.0),
    ),
    steps.scan_if_exists: (
        SELECT_ALL_SQL,
        (PULL, True, 0, 2),
        (NEXT_PULL, False, 2, 0),
    ),
    steps.partitioned_append: (
        SELECT_ALL_SQL,
        (2023, 3, 1, 1),
        (2024, 3, 2, 1),
        (None, None, 1, 1),
    ),
    steps.rename_columns: (f"SELECT {REGION} FROM {{result}}", ("2",), (None,)),
    steps.nested_to_json: (
        SELECT_ALL_SQL,
        (1, '{"type":"Point","coordinates":[1.5]}'),
        (2, None),
        (3, None),
    ),
    steps.derive_partition_year: (
        "SELECT * EXCEPT (crash_date) FROM {result}",
        (1, 2024, 3),
        (2, 2025, 2),
        (3, None, None),
    ),
    steps.audit_columns: (
        SELECT_ALL_SQL,
        ("a", EARLY, "first"),
        *((key, LATE, None) for key in ("b", "c", None)),
        *[("n", LATE + MICROSECOND, None)] * 2,
    ),
    steps.parse_timestamps: (
        SELECT_ALL_SQL,
        ("a", SUNDAY_AT_8, utc("2023-03-05T08:30")),
        ("b", TUESDAY_AT_8, utc("2024-03-05T08:10")),
        ("c", TUESDAY_AT_8, utc("2024-03-05T07:00")),
        (None, None, None),
    ),
    steps.derive_dates: (
        SELECT_ALL_SQL,
        ("a", SUNDAY, SUNDAY),
        ("b", TUESDAY, TUESDAY),
        ("c", TUESDAY, TUESDAY),
        (None, None, None),
    ),
    steps.cast_columns: (
        "SELECT injuries_total, posted_speed_limit, latitude FROM {result}",
        (2, 30, 44.3),
        (1, 30, 44.3),
        (None, None, 44.3),
        (0, None, None),
    ),
    steps.group_key_hash: (
        SELECT_ALL_SQL,
        ("SCENE", "INJURY", SUNDAY, SUNDAY_ID),
        ("SCENE", "INJURY", TUESDAY, TUESDAY_ID),
        (None, None, None, BLANK_ID),
    ),
    steps.keys_first: (
        "SELECT run_id, ingest_date, group_id FROM {result} WHERE crash_record_id = 'a'",
        ("preview", EARLY, SUNDAY_ID),
    ),
    steps.high_watermark_filter: (
        SELECT_ALL_SQL,
        ("b", LATE),
        ("c", LATE),
        (None, LATE),
    ),
    steps.catalog_table_scan: (SELECT_ALL_SQL, ("r1", 1, 1, EARLY), ("r2", 3, 2, LATE)),
    steps.run_filter: (
        SELECT_ALL_SQL,
        ("r2", LATE, TUESDAY_ID, "b"),
        ("r2", LATE, TUESDAY_ID, "c"),
        ("r2", LATE, BLANK_ID, None),
    ),
    steps.create_or_merge: (
        SELECT_ALL_SQL,
        (SUNDAY_ID, "SCENE", "INJURY", SUNDAY, 1, 1, 2, EARLY, "r1"),
        (TUESDAY_ID, "SCENE", "INJURY", TUESDAY, 2, 0, 1, LATE, "r2"),
        (BLANK_ID, None, None, None, 1, None, 0, LATE, "r2"),
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    archive_dir = write_edge_case_archive(tmp_path_factory.mktemp("tiny"))
    for name, rows in TABLES.items():
        path = archive_dir / f"{name}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
    return str(archive_dir)


def to_rounded_multiset(rows) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(spark, tiny_dir, query):
    select_sql, *expected = CASES[query]
    actual = spark.sql(select_sql, result=query(spark, tiny_dir)).toArrow().to_pylist()
    assert to_rounded_multiset(row.values() for row in actual) == to_rounded_multiset(
        expected
    )
