"""Synthetic source tables with far more data quality issues than production data.

Includes widespread nulls, duplicate rows, orphaned foreign keys, extreme IDs, a hot key with a third of each table,
many tied timestamps, timestamps on both sides of every cutoff, and timestamps inside daylight-saving gaps.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import at, write_tables

BASE_TIMESTAMPS = [
    at(day)
    for day in (
        "2023-02-01",
        "2024-09-08",
        "2024-12-31",
        "2025-01-01",
        "2025-10-01",
        "2025-12-31",
    )
]
DAY_OFFSETS = [timedelta(days) for days in (0, 0, 0, 1, 7, 14, 30, 31, 90, 180, -1)]
TIME_OFFSETS = [
    timedelta(microseconds=micros)
    for micros in (0, 0, 0, 1, -1, 400, 500, 1600, 1_800_000_000, 3_600_000_000)
]
STEPS = [701, 701, 702, 702, 703, 707, 708, 709, 710, 711, 712, 799]
TEXTS = [
    "",
    " ",
    "fit",
    "Fit",
    " fit ",
    "Émile",
    "émile",
    "émile",
    "～",
    "\U0001f600",
    'a "b"\nc',
    "x" * 900,
]
STEP_VALUES = [
    "701",
    "702",
    "703",
    "701.5",
    "702.4",
    "7.02e2",
    '"702"',
    "null",
    "true",
    "[702]",
    "-3",
    "1e30",
    "799",
]
BAD_DOCUMENTS = [
    "",
    "{}",
    "[]",
    "7",
    '{"lastStepReached": 70',
    '{"lastStepReached": 701} x',
    '{"laststepreached": 7}',
]
INTEGERS = [
    "30",
    " 30 ",
    "+30",
    "-0",
    "007",
    "30.0",
    "",
    "3 0",
    "30\n",
    "٣",
    str(2**63 - 1),
    str(2**63),
]
DATES = [
    "2024-03-05",
    "2024-3-5",
    "2024-02-30",
    "2024",
    " 2024-03-05",
    "2024-03-05 10:00",
    "0000-1-1",
    "0987-6-5",
    "",
]
AMOUNTS = [
    0.0,
    1.9,
    -1.9,
    1e18,
    2.0**63,
    -1e300,
    float("inf"),
    float("nan"),
    12.5,
    99.0,
    3.0,
    4.0,
]
LOOKUP_TYPES = [
    "business_unit",
    "office_location",
    "job_level",
    "career_stream",
    "source",
    "source_category",
]


def write_messy_tables(output_dir: Path, seed: int) -> str:
    for name, columns in messy_orders(seed).items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return write_tables(output_dir, messy_tables(seed))


def messy_orders(seed: int) -> dict[str, dict[str, list]]:
    rng = random.Random(seed)

    def sample_with_nulls(values, count: int) -> list:
        return rng.choices([*values, None], k=count)

    return {
        "customer": {
            "c_custkey": list(range(8)),
            "c_name": sample_with_nulls(TEXTS[:4], 8),
        },
        "orders": {
            "o_orderkey": list(range(80)),
            "o_custkey": sample_with_nulls(range(10), 80),
            "o_orderstatus": sample_with_nulls(["O", "O", "P", "F", "o", "O "], 80),
            "o_totalprice": sample_with_nulls(AMOUNTS[:5], 80),
            "o_orderdate": sample_with_nulls(BASE_TIMESTAMPS, 80),
        },
        "lineitem": {
            "l_orderkey": rng.choices([1] * 50 + list(range(100)), k=150),
            "l_returnflag": sample_with_nulls("RrN", 150),
            "l_shipdate": sample_with_nulls(BASE_TIMESTAMPS[:3], 150),
        },
    }


def messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def make_ids(count: int) -> list[int]:
        return [1, 0, -7, 2**40, 2**63 - 1, -(2**63) + 1, *range(2, count - 4)]

    def sample_or_null(values, null_rate: float = 0.04):
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_foreign_key(keys: list[int]):
        return keys[0] if rng.random() < 1 / 3 else sample_or_null([*keys, 999_999])

    def sample_time(null_rate: float = 0.05):
        base_timestamp = sample_or_null(BASE_TIMESTAMPS, null_rate)
        return base_timestamp and base_timestamp + rng.choice(DAY_OFFSETS) + rng.choice(
            TIME_OFFSETS
        )

    def sample_lookup_id():
        return sample_or_null([1, 2, 3] * 10 + [9], 0.02)

    def make_metadata_json():
        if rng.random() < 0.1:
            return sample_or_null(BAD_DOCUMENTS, 0.2)
        moved_from = rng.choice(
            [sample_foreign_key(app_ids) or 0, rng.choice(app_ids), '"5"', 5.5, "null"]
        )
        step = rng.choice(STEP_VALUES[:3] * 8 + STEP_VALUES)
        score = rng.choice([-5, 40, 80, 1e300])
        notice_days = rng.choice([0, 30, '"x"'])
        numeric_fields = f'"screenScore": {score}, "noticeDays": {notice_days}'
        nested_field = '"draft": {"lastStepReached": 3}'
        return f'{{{nested_field},\n "lastStepReached" : {step}, "movedFromAppId": {moved_from}, {numeric_fields}}}'

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(all_rows)
        return all_rows

    opening_ids = make_ids(40)
    app_ids = make_ids(700)
    applicant_ids = make_ids(30)
    employee_ids = make_ids(12)
    tenants = ["north", "north", "south", "east_2", "Wést/Co."]
    positions = [
        (
            position_id,
            sample_foreign_key(opening_ids),
            sample_lookup_id(),
            sample_or_null([3, 4, 8, 9]),
            sample_or_null(TEXTS, 0.5),
            sample_foreign_key(app_ids),
        )
        for position_id in make_ids(200)
    ]
    position_keys = [
        (opening_id, position_id) for position_id, opening_id, *_ in positions
    ] + [(opening_id, 0) for opening_id in opening_ids] * 2
    position_keys += [(1, 0)] * 100 + [(1, None), (2, 5)]

    def make_opening(key: int) -> tuple:
        if key == opening_ids[0]:
            return key, 4, False, 1, 1, 1, 1, 1, "fit", "fit", "north"
        state = sample_or_null([3, 4, 4, 5, 6]), sample_or_null([False] * 6 + [True])
        owners = sample_foreign_key(employee_ids), sample_foreign_key(employee_ids)
        return (
            key,
            *state,
            sample_lookup_id(),
            sample_lookup_id(),
            sample_lookup_id(),
            *owners,
            sample_or_null(TEXTS),
            sample_or_null(TEXTS),
            rng.choice(tenants),
        )

    def make_application(key: int) -> tuple:
        state = sample_or_null([12, 13, 13, 14, 15]), sample_or_null(STEPS)
        timestamps = (
            sample_time(),
            sample_time(),
            sample_time(0.3),
            sample_time(0.3),
            sample_time(0.3),
        )
        return (
            key,
            sample_foreign_key(opening_ids),
            sample_foreign_key(applicant_ids),
            sample_lookup_id(),
            *state,
            make_metadata_json(),
            *timestamps,
        )

    def make_offer(row_no: int) -> tuple:
        extract_key = (
            rng.choice([1, 2, 5]),
            rng.choice([1, 1, 2, 2, 3, 3, 4]),
            sample_foreign_key(app_ids[:60]),
        )
        terms = (
            sample_or_null(TEXTS, 0.2),
            sample_or_null(AMOUNTS[:5], 0.2),
            sample_or_null(AMOUNTS, 0.2),
            sample_or_null(INTEGERS[:5] * 3 + INTEGERS, 0.2),
        )
        return (
            row_no,
            *extract_key,
            *terms,
            sample_or_null(["true", "FALSE", " true", "yes", ""], 0.2),
            sample_or_null(DATES),
            sample_or_null(TEXTS, 0.2),
        )

    def make_evaluation(key: int) -> tuple:
        return (
            key,
            sample_foreign_key(app_ids),
            sample_or_null(STEPS),
            sample_or_null([9001, 9002, 9003]),
            sample_or_null(range(-1, 12)),
            sample_time(),
            sample_time(),
        )

    return {
        "opening": [make_opening(key) for key in opening_ids]
        + [(500, 6, None, 1, 1, 1, 1, 1, None, None, "idle")],
        "req_positions": positions,
        "open_state_hist": add_duplicates(
            [
                (
                    *rng.choice(position_keys),
                    sample_or_null([3, 3, 4, 6, 8]),
                    sample_time(),
                )
                for _ in range(1500)
            ]
        ),
        "application": [make_application(key) for key in app_ids],
        "application_state_history": add_duplicates(
            [
                (
                    sample_foreign_key(app_ids[:200]),
                    sample_or_null(STEPS),
                    sample_or_null(STEPS),
                    sample_time(),
                )
                for _ in range(3000)
            ]
        ),
        "application_exit": add_duplicates(
            [
                (
                    sample_foreign_key(app_ids),
                    sample_or_null(STEPS),
                    sample_or_null(TEXTS),
                    sample_or_null(TEXTS),
                )
                for _ in range(2000)
            ]
        ),
        "evaluation": [make_evaluation(key) for key in make_ids(1200)],
        "applicant_attributes": add_duplicates(
            [
                (sample_foreign_key(applicant_ids), sample_or_null(TEXTS[:5], 0.2))
                for _ in range(90)
            ]
        ),
        "employee": [
            (key, sample_or_null(TEXTS, 0.3), sample_or_null(TEXTS, 0.3))
            for key in employee_ids
        ],
        "offer_extracts": [make_offer(key) for key in make_ids(600)],
        "status_codes": [
            (key, sample_or_null(TEXTS, 0.2))
            for key in (*range(1, 9), *range(701, 713))
        ],
        "lookups": [
            (
                key,
                lookup_type,
                sample_or_null(TEXTS, 0.2),
                sample_or_null(TEXTS, 0.2),
                sample_lookup_id(),
            )
            for lookup_type in LOOKUP_TYPES
            for key in (1, 2, 3)
        ],
        "row_updates": [
            (
                key,
                sample_time(),
                *(
                    sample_or_null([*keys, 999_999], 0.8)
                    for keys in (
                        opening_ids,
                        make_ids(200),
                        employee_ids,
                        applicant_ids,
                    )
                ),
            )
            for key in make_ids(30)
        ],
    }
