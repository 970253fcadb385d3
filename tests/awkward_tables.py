"""Generate a small synthetic test dataset with many edge cases.

Timestamps are coarse-grained, so ties and boundary values are common. The data is skewed: one
device sends a third of all records.
"""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from gaugelake.schema import (
    DEAD_LETTER_SCHEMA,
    DEAD_LETTER_REASON,
    MESSAGE_SCHEMA,
    READING_COLUMNS,
    STATUSES,
    UNITS,
)
from gaugelake.session import session_defaults
from tests import support
from tests.support import ABSENT, at, message, payload, reading

_DEVICE_IDS = ["hot"] * 5 + [
    "a",
    "A",
    "a ",
    " ",
    "é",
    "😀",
    "～",
    'q"\\',
    "x" * 300,
    "107",
]
_NOMINAL_RANGES = {name: (low, high) for name, _, low, high, _ in support.DEVICE_TYPES}
_EDGE_CASE_TIMES = [
    datetime(year, 12, 31, 23, 30, tzinfo=timezone.utc) for year in (1969, 2025, 2036)
]
_EDGE_CASE_VALUES = [math.nan, math.inf, -math.inf, -999.0, 65535.0, 0.0]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "\n",
    "boot a1: ok",
    "[1]",
    "null",
    "7",
    '{"device_id": "a',
    "{}",
]
_INVALID_FIELD_OVERRIDES = [
    {"device_id": ""},
    {"device_id": 107},
    {"device_id": ABSENT, "deviceId": "a"},
    {"device_type": " CO2"},
    {"device_type": "pressure"},
    {"timestamp": 1773100800},
    {"timestamp": "1773100800250"},
    {"timestamp": "86400"},
    {"timestamp": "2026"},
    {"timestamp": "2026-3-24 1:2:3"},
    {"timestamp": "2026-03-24T23:30:00-02:00"},
    {"timestamp": "2026-03-08T02:30:00"},
    {"timestamp": "2026-02-30"},
    {"timestamp": ""},
    {"value": "21.5"},
    {"value": "NaN"},
    {"value": True},
    {"value": None},
    {"unit": None},
    {"status": "ok "},
    {"status": ABSENT, "Status": "OK"},
    {"firmware": "1.2", "battery": 80},
    {"firmware": 3, "battery": "low", "place": {"floor": 2}},
]
_POLL_SCHEMA = (
    "run_id string, query_id string, query_name string, polled_at timestamp, batch_id long, "
    "num_input_rows long, input_rows_per_second double, "
    "duration_ms struct<trigger_execution: long>, "
    "status_message string"
)
_BATCH_SCHEMA = (
    "batch_id long, query_name string, msg_partition long, start_offset long, end_offset long, "
    "planned_at timestamp, is_committed boolean"
)


def write_tables(
    spark: SparkSession, data_dir: Path, seed: int = 0, empty: bool = False
) -> Path:
    """Write all input tables to ``data_dir``. With ``empty``, only ``device_types`` has rows."""
    rng = random.Random(seed)
    lake_rows = _readings(rng, 2_500, first_day=-3, days=14)
    stream_rows = _readings(rng, 900, first_day=14, days=4) + rng.sample(lake_rows, 60)
    flat_rows = _readings(rng, 100, first_day=-4, days=2) + rng.sample(lake_rows, 30)
    flat_rows = [
        [None if rng.random() < 0.04 else field for field in row] for row in flat_rows
    ]
    device_rows = [
        (device, "co2") for device in ("hot", "a", "é", "😀", "107", "never heard")
    ]
    tables = {
        "lake_readings": support.create_readings_df(spark, lake_rows),
        "local_date_readings": support.create_readings_df(spark, lake_rows),
        "sensor_messages": support.create_df(
            spark, _messages(rng, stream_rows), MESSAGE_SCHEMA
        ),
        "dead_letters": support.create_df(
            spark, _generate_dead_letters(rng, stream_rows), DEAD_LETTER_SCHEMA
        ),
        "flat_readings": support.create_readings_df(spark, flat_rows).select(
            READING_COLUMNS
        ),
        "devices": support.devices(spark, device_rows),
        "batch_offsets": support.create_df(
            spark, _generate_batches(rng), _BATCH_SCHEMA
        ),
        "progress_polls": support.create_df(spark, _generate_polls(rng), _POLL_SCHEMA),
    }
    with session_defaults(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        for name, df in tables.items():
            (df.limit(0) if empty else df).coalesce(3).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
    support.device_types(spark).write.parquet(f"{data_dir}/device_types.parquet")
    return data_dir


def _readings(rng: random.Random, count: int, first_day: int, days: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        device = rng.choice(_DEVICE_IDS)
        device_type = list(UNITS)[
            _DEVICE_IDS.index(device) % 3 if rng.random() < 0.97 else 3
        ]
        day, quarter_hour = rng.randrange(days), rng.randrange(96)
        event_time = at(
            days=first_day + day,
            minutes=15 * quarter_hour,
            microseconds=rng.random() < 0.1,
        )
        low, high = _NOMINAL_RANGES[device_type]
        is_stuck = day % 5 == 1
        fraction = 0.3 * (day // 5 % 2) + (0.1 if is_stuck else rng.randrange(20) / 100)
        is_alert_storm = quarter_hour % 12 == 0 and len(device) != 2
        status = (
            "ALERT"
            if is_alert_storm
            else rng.choices([*STATUSES, "ok"], [16, 2, 2, 0.3])[0]
        )
        row = reading(
            device if rng.random() < 0.99 else "",
            rng.choice(_EDGE_CASE_TIMES) if rng.random() < 0.004 else event_time,
            (
                rng.choice(_EDGE_CASE_VALUES)
                if rng.random() < 0.03
                else low + fraction * (high - low)
            ),
            status,
            device_type if rng.random() < 0.995 else rng.choice(["", "007", "a/b=c%"]),
            rng.choice(["", "K"]) if rng.random() < 0.03 else None,
        )
        wrong_date_row = (*row[:-1], row[-1] + timedelta(days=1))
        rows += [wrong_date_row if rng.random() < 0.02 else row] * rng.choices(
            [1, 2, 9], [40, 4, 1]
        )[0]
        if status == "ALERT" and device in ("a", "é", "😀"):
            rows += [
                (correlated_id, *row[1:])
                for correlated_id in (f"{device}1", f"{device}2", "A")[: 2 + day % 2]
            ]
    return rows


def _generate_payload(rng: random.Random, row: tuple, error_rate: float) -> str | None:
    device, device_type, value, unit, status, event_time, _ = row
    fields = dict(
        device_id=device, device_type=device_type, value=value, unit=unit, status=status
    )
    if rng.random() < error_rate / 3:
        return rng.choice(_MALFORMED_PAYLOADS)
    overrides = (
        rng.choice(_INVALID_FIELD_OVERRIDES) if rng.random() < error_rate else {}
    )
    return payload(event_time, **fields | overrides)


def _messages(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    delays = [0, 0, 0, 1, 15, 60, 61, -60, -61, -1440, -1441, 3000]
    timestamps = [row[5] + timedelta(minutes=rng.choice(delays)) for row in rows]
    timestamps = [min(max(ts, at(days=14)), at(days=18, hours=9)) for ts in timestamps]
    offsets, messages = [100, 0, 2**40], []
    for ts, row in sorted(zip(timestamps, rows), key=lambda pair: pair[0].date()):
        partition = rng.randrange(3)
        offsets[partition] += rng.choices([1, 2, 7], [30, 1, 1])[0]
        body = (
            b"\x02\xff7\xe2\x82"
            if rng.random() < 0.01
            else _generate_payload(rng, row, 0.2)
        )
        messages.append(message(body, offsets[partition], partition, ts))
    return messages


def _generate_dead_letters(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    timestamps = [at(hours=rng.randrange(60)) for _ in range(300)]
    bodies = [_generate_payload(rng, rng.choice(rows), 0.95) for _ in timestamps]
    return [
        (body, ts, DEAD_LETTER_REASON, ts.date())
        for body, ts in zip(bodies, timestamps)
    ]


def _generate_batches(rng: random.Random) -> list[tuple]:
    rows = [
        (99, "audit", 2, -5, 2**62, at(), False),
        (99, "audit", 0, 150, 5_000, at(), True),
    ]
    for query, partitions in (
        ("iot_good_records", (0, 1, 7)),
        ("iot_dead_letter", (1,)),
    ):
        for batch_id in range(8):
            for partition in partitions:
                start = 30 * batch_id + rng.randrange(10)
                end = start + rng.choice([30, 30, 45, 0, -3])
                rows.append(
                    (batch_id, query, partition, start, end, at(), rng.random() < 0.8)
                )
    return rows


def _generate_polls(rng: random.Random) -> list[tuple]:
    rows = []
    for run in range(24):
        query = rng.choice("pq")
        first_batch_id = rng.choice([0, 0, 4, 30])
        hour = rng.randrange(9)
        for poll in range(rng.choice([1, 5, 60])):
            duration = {
                "trigger_execution": rng.choice([None, 30_000, rng.randrange(60_000)])
            }
            progress = (
                first_batch_id + poll // 3 if poll else None,
                rng.choice([None, 0, 1_234_567]),
                rng.choice([None, math.nan, math.inf, 0.4, 2 / 3, 1.5e12]),
                rng.choice([None, duration, duration]),
                rng.choice([None, "", "100% done"]),
            )
            rows.append(
                (
                    f"run-{run}",
                    query,
                    f"{query}%s",
                    at(hours=hour, minutes=poll),
                    *progress,
                )
            )
    return rows + rng.sample(rows, 20)
