"""Generate a small edge-case archive that, like the real one, only guarantees non-null keys and timestamps.

All data is synthetic, including the deliberately corrupted values and pages.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierflow.spec import INJURY_FIELDS, REGION

TIMESTAMP_TYPE = pa.timestamp("us")
POINT_TYPE = pa.struct({"type": pa.string(), "coordinates": pa.list_(pa.float64())})
RING_TYPE = pa.list_(pa.struct({"longitude": pa.float64(), "latitude": pa.float64()}))

SAMPLE_DATES = [
    "2022-12-31",
    "2023-01-01",
    "2023-10-01",
    "2023-12-24",
    "2023-12-31",
    "2024-01-01",
]
BAD_TIMESTAMPS = [
    None,
    "",
    "2023-02-30T10:00:00.000",
    "2023-10-01T10:00:00",
    "2023-10-01T10:00:00.0",
]
BAD_COUNTS = [
    None,
    None,
    "",
    "1.0",
    "n/a",
    "-1",
    "+1",
    " 2\t",
    "01",
    "2147483647",
    "2147483648",
]
SAMPLE_COORDINATES = [
    (44.3, -38.4),
    (44.3005, -38.4),
    (44.31, -38.39),
    (10, 179.9999),
    (10, -179.9999),
]
SAMPLE_COORDINATES += [(89.9998, 0), (89.9998, 120), (0, 0.0002), (-0.0002, 0)]
BAD_NUMBERS = [None, "", "0", "999.0", "44,3", " 44.3 ", "NaN", "1f", "4.43e1"]
BAD_LOCATIONS = [
    None,
    "",
    "junk",
    "[1, 2]",
    "{}",
    '{"coordinates": ["a", 2], "type": "Point"}',
    '{"type": "Point", "coordinates": [null, 2]}',
    '{"type": "Point", "coordinates": [1]}',
    '{"type": "Point", "coordinates": [1, 2]} trailing',
    '{"type": "Point", "coordinates": [1, 2',
    '{"type": "Line", "coordinates": [[1, 2]], "type": "Point", "coordinates": [3, 4]}',
    '{"coordinates": [{"type": "Inner"}, 1], "type": "Point"}',
]
COLUMN_VALUE_CHOICES = {
    "report_type": [
        "SCENE",
        "SCENE",
        "DESK",
        "ONLINE",
        None,
        "",
        "desk ",
        'DÉ"P\\Ô\nT 😀',
    ],
    "crash_type": ["INJURY", "INJURY", "NO_INJURY / TOWED", None],
    REGION: ["17", "17", "2", "10", None, ""],
    "street_name": [
        "MAIN ST",
        "MAIN ST",
        " main st",
        "Görjor Way",
        "～",
        "😀",
        " ",
        "",
        None,
    ],
    "street_no": ["5", "150", "199", "+200", "-1", "-101", "1.0", None],
    "collision_kind": ["ANGLE", "angle", "PARKED", None],
    "weather": ["FAIR", "RAIN ", "", None],
    "lighting": ["DAY", "NIGHT_LIT"],
    "hit_and_run": ["Y", "N", None],
    "remarks": [None],
}
LOAD_TIMESTAMPS = [
    datetime(2022, 12, 31),
    datetime(2023, 3, 1),
    datetime(2023, 3, 2, 0, 0, 0, 7),
]
LOAD_TIMESTAMPS += [
    datetime(2024, 1, 1),
    datetime(2024, 5, 1),
    datetime(2024, 7, 1),
    datetime(2025, 1, 1),
]
PULL_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 7, 1),
    datetime(2025, 2, 1),
]
RUNS = [
    ("007", datetime(2023, 3, 2, 0, 0, 0, 7), "SUCCESS"),
    ("it's a/b=c", datetime(2024, 1, 1), None),
    ("later", datetime(2024, 1, 1), "FAILED"),
    ("0", datetime(2024, 6, 1), "SUCCESS"),
    ("last", datetime(2024, 8, 1), "success"),
]


def write_edge_case_archive(output_dir: Path) -> Path:
    """Write the eight archive tables to `output_dir`. The data is deterministic."""
    rng = random.Random(7)
    raw_types = dict.fromkeys(_generate_record(rng), pa.string())
    bronze_types = {
        name: dtype for name, dtype in raw_types.items() if name != "crash_month"
    }
    bronze_types |= {"legacy_report_no": pa.string(), "ingest_date": TIMESTAMP_TYPE}
    bronze_types |= {"crash_year": pa.int32(), "crash_month": pa.int32()}
    response_types = {"url": pa.string(), "attempt": pa.int32(), "status": pa.int32()}
    tables = {
        "crash_bronze": (_generate_bronze_rows(rng), bronze_types),
        "crash_deliveries": (
            _generate_deliveries(rng),
            {
                "delivery_id": pa.int64(),
                "pulled_at": TIMESTAMP_TYPE,
                **raw_types,
                "location": POINT_TYPE,
            },
        ),
        "feed_responses": (
            _generate_responses(rng),
            {
                "response_id": pa.int64(),
                "pulled_at": TIMESTAMP_TYPE,
                **response_types,
                "body": pa.string(),
            },
        ),
        "feed_pages": (
            _generate_paged_responses(rng),
            {
                "answer_id": pa.int64(),
                "pulled_at": TIMESTAMP_TYPE,
                **response_types,
                "body": pa.string(),
            }
            | {"page_offset": pa.int64(), "page_size": pa.int32()},
        ),
        "load_parts": (
            _build_load_parts(),
            {
                "part_id": pa.int64(),
                "ingest_date": TIMESTAMP_TYPE,
                "visible_at": TIMESTAMP_TYPE,
            }
            | {"from_date": pa.string()},
        ),
        "bronze_loads": (
            _build_loads(),
            {"ingest_date": TIMESTAMP_TYPE, "committed_at": TIMESTAMP_TYPE},
        ),
        "job_runs": (
            RUNS,
            {
                "run_id": pa.string(),
                "started_at": TIMESTAMP_TYPE,
                "present_state": pa.string(),
            },
        ),
        "region_outlines": (
            _build_region_boundaries(),
            {
                "region_code": pa.string(),
                "region_name": pa.string(),
                "outline": RING_TYPE,
            },
        ),
    }
    for name, (rows, types) in tables.items():
        records = [
            row if isinstance(row, dict) else dict(zip(types, row)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _generate_record(rng: random.Random) -> dict:
    def maybe_corrupt(valid_value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.25 else valid_value

    def format_timestamp(timestamp: datetime) -> str:
        return timestamp.isoformat(timespec="milliseconds")

    def generate_count() -> str | None:
        return maybe_corrupt(str(rng.randrange(3)), BAD_COUNTS)

    crash_time = datetime.fromisoformat(rng.choice(SAMPLE_DATES)) + timedelta(
        minutes=rng.randrange(5) * 30
    )
    notified_at = crash_time + timedelta(
        milliseconds=rng.choice([-1, 0, 1, 60_000, 86_400_001])
    )
    latitude, longitude = rng.choice(SAMPLE_COORDINATES)
    latitude = round(latitude + rng.choice([0, 0, 0.0001]), 6)
    point = rng.choice(
        [[longitude, latitude]] * 3 + [[latitude, longitude], [longitude, 1, 5]]
    )
    return {
        "crash_record_id": maybe_corrupt(
            f"id{rng.randrange(400)}", [None, "", "hot", "hot", "HOT "]
        ),
        "crash_date": maybe_corrupt(
            format_timestamp(crash_time),
            BAD_TIMESTAMPS + [format_timestamp(crash_time)] * 5,
        ),
        "date_police_notified": maybe_corrupt(
            format_timestamp(notified_at), BAD_TIMESTAMPS
        ),
        "crash_month": maybe_corrupt(
            str(crash_time.month), [None, "x", f" {crash_time.month}"]
        ),
        "crash_day_of_week": maybe_corrupt(
            str(crash_time.isoweekday() % 7 + 1), [None, "0", "Mon"]
        ),
        "crash_hour": maybe_corrupt(str(crash_time.hour), [None, "24"]),
        **{
            name: rng.choice(COLUMN_VALUE_CHOICES[name])
            for name in ("report_type", "crash_type")
        },
        **{
            name: generate_count()
            for name in (*INJURY_FIELDS, "num_units", "posted_speed_limit")
        },
        "latitude": maybe_corrupt(str(latitude), BAD_NUMBERS),
        "longitude": maybe_corrupt(str(longitude), ["0", str(longitude)]),
        "location": maybe_corrupt(
            json.dumps({"type": "Point", "coordinates": point}), BAD_LOCATIONS
        ),
        **{name: rng.choice(values) for name, values in COLUMN_VALUE_CHOICES.items()},
    }


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(300):
        row = _generate_record(rng)
        ingested_at = rng.choice(LOAD_TIMESTAMPS)
        year = (
            None if row["crash_date"] in BAD_TIMESTAMPS else int(row["crash_date"][:4])
        )
        month = None if row["crash_month"] in (None, "x") else int(row["crash_month"])
        row |= {"ingest_date": ingested_at, "crash_year": year, "crash_month": month}
        row |= (
            {"legacy_report_no": "R1", "hit_and_run": None}
            if ingested_at.year < 2024
            else {}
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _generate_deliveries(rng: random.Random) -> list[dict]:
    points = [
        None,
        {},
        {"type": "Point", "coordinates": [-38.4, 44.3]},
        {"coordinates": []},
    ]
    return [
        _generate_record(rng)
        | {
            "delivery_id": i,
            "pulled_at": rng.choice(PULL_TIMESTAMPS),
            "location": rng.choice(points),
        }
        for i in range(200)
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    def generate_feed_record(overrides: dict) -> dict:
        fields = {
            name: value
            for name, value in _generate_record(rng).items()
            if value is not None
        }
        fields[f":@{REGION}"] = fields.pop(REGION, None)
        fields["location"] = rng.choice(
            [{"type": "Point"}, [1.5, 2], "POINT (1 2)", None]
        )
        return fields | overrides

    responses = []
    for pulled_at, overrides in zip(
        PULL_TIMESTAMPS[1:], [{}, {"num_units": 2, "ok": True, "a.b `c": 1.5}]
    ):
        pages = [
            json.dumps([generate_feed_record(overrides) for _ in range(12)])
            for _ in range(5)
        ]
        mixed_body = json.dumps(
            [
                7,
                None,
                '{"crash_record_id":"text"}',
                [generate_feed_record({})],
                {},
                generate_feed_record(overrides),
            ]
        )
        scenarios = [
            [(200, pages[0]), (200, pages[0])],
            [(None, None), (503, "[]"), (200, f" {pages[1]}\n")],
            [(500, None)] * 6 + [(200, pages[2])],
            [(502, None)] * 5 + [(200, mixed_body)],
            [(504, pages[3])],
            [(429, "slow down"), (200, "[]")],
            [(200, '[{"crash_record_id":"a","crash_record_id":"b","ok":1,"ok":null}]')],
            *(
                [(200, body)]
                for body in (None, "", "[]", "{}", pages[4][:-1], pages[4] + "]")
            ),
        ]
        for page, scenario in enumerate(scenarios):
            url = f"https://feed.invalid/?page={page}"
            for attempt, response in enumerate(scenario):
                responses.append((pulled_at, url, max(1, attempt), *response))
    responses.append((PULL_TIMESTAMPS[0], "https://feed.invalid/?page=0", 1, 404, None))
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _generate_paged_responses(rng: random.Random) -> list[tuple]:
    def build_page(size: int, *extra_items: object) -> tuple:
        return 200, json.dumps(
            [*(_generate_record(rng) for _ in range(size)), *extra_items]
        )

    responses = []
    for pulled_at in PULL_TIMESTAMPS[1:]:
        feeds = {
            "steady": {
                0: [build_page(9)],
                9: [(None, ""), build_page(9), build_page(2)],
                18: [build_page(0)],
            },
            "short": {
                0: [build_page(3, 7)],
                4: [build_page(5)],
                5: [(404, "")],
                9: [build_page(0)],
                18: [build_page(4)],
            },
            "outage": {0: [build_page(9)], 9: [(503, "[]")] * 6 + [build_page(0)]},
            "hole": {0: [build_page(2)], 9: [build_page(0)]},
            "cut": {0: [(200, build_page(2)[1][:-1])]},
            "no start": {9: [build_page(0)]},
            "empty": {0: [(502, ""), build_page(0)]},
        }
        responses += (
            (pulled_at, url, max(1, attempt), *response, offset, 9)
            for url, pages in feeds.items()
            for offset, attempts in pages.items()
            for attempt, response in enumerate(attempts)
        )
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _build_load_parts() -> list[tuple]:
    """Build load parts so job runs see two partial loads and skip one. Other loads are omitted."""
    delay = timedelta(days=60)
    parts = [
        (LOAD_TIMESTAMPS[1], LOAD_TIMESTAMPS[1] + delay, ""),
        (LOAD_TIMESTAMPS[3], LOAD_TIMESTAMPS[3], ""),
    ]
    parts += [
        (LOAD_TIMESTAMPS[3], LOAD_TIMESTAMPS[3] + delay, SAMPLE_DATES[3]),
        (LOAD_TIMESTAMPS[5], LOAD_TIMESTAMPS[5] + delay, SAMPLE_DATES[1]),
    ]
    return [(part_id, *part) for part_id, part in enumerate(parts)]


def _build_loads() -> list[tuple]:
    """Build load commits. The second is late enough to be skipped, and the third is omitted."""
    delays = {
        LOAD_TIMESTAMPS[1]: timedelta(days=30),
        LOAD_TIMESTAMPS[3]: timedelta(microseconds=1),
    }
    return [
        (ts, ts + delays.get(ts, timedelta()))
        for ts in LOAD_TIMESTAMPS
        if ts != LOAD_TIMESTAMPS[2]
    ]


def _build_region_boundaries() -> list[tuple]:
    def build_square(x: float, y: float, half_width: float) -> list:
        corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
        return [(x + dx * half_width, y + dy * half_width) for dx, dy in corners]

    concave_ring = [
        (-39, 44),
        (-38, 44),
        (-38, 45),
        (-38.39, 44.305),
        (-39, 45),
        (-39, 44),
    ]
    return [
        ("17", "Notched", concave_ring),
        ("10", "Tiny", build_square(-38.4, 44.3, 0.00025)),
        ("2", None, build_square(0, 0, 60.5)),
        ("0", "Too short", build_square(0, 0, 200)[:3]),
        ("00", "Broken", [*build_square(0, 0, 200), (None, 1)]),
        ("000", "Missing", None),
    ]
