"""Tests for payload parsing and validation. All malformed payloads here are synthetic."""

import json
import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.clock import parse_timestamp, utc_date
from gaugelake.operators import parsing, validation
from gaugelake.schema import DEAD_LETTER_REASON, LAKE_SCHEMA, PAYLOAD_SCHEMA, UNITS
from gaugelake.sources.topic import FileTopic
from tests import support
from tests.support import ABSENT, START, collect_column, payload, collect_rows

VALIDATORS = (
    validation.ingest_verdicts,
    validation.parsed_verdicts,
    validation.strict_verdicts,
)
FIELD_NAMES = PAYLOAD_SCHEMA.names
VALID_PAYLOAD = payload()
EXTRA_FIELDS_PAYLOAD = payload(
    unit="°C", firmware="4.1", place={"floors": [1, "2"]}, battery=80.5
)
ALL_FIELDS = "device_id,device_type,timestamp,value,unit,status"
ALL_ERROR_CODES = (
    "device_id_required,device_type_unknown,timestamp_required,value_not_numeric,unit_required,"
    "status_unknown"
)

# Each case is a payload and its expected errors under the ingest, parsed and strict rules.
VALIDATION_CASES = [
    *[
        (payload(device_type=device_type, unit=unit), "", "", "")
        for device_type, unit in UNITS.items()
    ],
    (payload(device_id=" "), "", "", ""),
    (payload(device_id='a "b" \\'), "", "", ""),
    (payload(device_id="107"), "", "", ""),
    (payload(timestamp="2026-03-10"), "", "", ""),
    (json.dumps(json.loads(VALID_PAYLOAD), indent=2, sort_keys=True), "", "", ""),
    (VALID_PAYLOAD.replace("status", "st\\u0061tus"), "", "", ""),
    (VALID_PAYLOAD.replace("500", "1e999"), "", "", ""),
    (VALID_PAYLOAD.replace("500", "9" * 60), "", "", ""),
    (VALID_PAYLOAD + " and more", "", "", ""),
    (VALID_PAYLOAD.replace('"', "'"), "", "", "malformed_json"),
    (VALID_PAYLOAD.replace("{", '{"status": "?", '), "", "", "malformed_json"),
    (payload(value=math.nan), "", "", "malformed_json"),
    (payload(value=-math.inf), "", "", "malformed_json"),
    (payload(value="NaN"), "", "", "value_not_numeric"),
    (payload(device_id=107), "", "", "device_id_required"),
    (payload(device_id={"a": 1}), "", "", "device_id_required"),
    (payload(firmware="1.2"), "", "", "extra_fields"),
    (payload(unit="K"), "", "unit_mismatch", "unit_mismatch"),
    (payload(unit=""), "", "unit_required", "unit_mismatch"),
    (payload(timestamp="2026-3-5"), "", "timestamp_not_iso", "timestamp_not_iso"),
    (payload(timestamp="2026-03-05\n"), "", "timestamp_not_iso", "timestamp_not_iso"),
    (payload(timestamp=2026), "", "timestamp_not_iso", "timestamp_required"),
    (payload(timestamp=""), "timestamp", "timestamp_required", "timestamp_not_iso"),
    (payload(timestamp="soon"), "timestamp", "timestamp_not_iso", "timestamp_not_iso"),
    (payload(device_id=""), "device_id", "device_id_required", "device_id_required"),
    (
        payload(device_type="CO2"),
        "device_type",
        "device_type_unknown",
        "device_type_unknown",
    ),
    *[
        (payload(value=value), "value", "value_not_numeric", "value_not_numeric")
        for value in (None, "24.5", "", True, [1], {"a": 1})
    ],
    # Spark's parser accepts extra spellings of infinity and skips duplicate keys it cannot parse.
    *[
        (payload(value=value), "", "", "value_not_numeric")
        for value in ("+INF", "+Infinity")
    ],
    (VALID_PAYLOAD.replace("}", ', "value": "x"}'), "", "", "malformed_json"),
    (payload(unit=None), "unit", "unit_required", "unit_mismatch"),
    (payload(status="ok"), "status", "status_unknown", "status_unknown"),
    (
        payload(status=ABSENT),
        "status",
        "status_unknown",
        "missing_fields,status_unknown",
    ),
    (
        payload(status=ABSENT, Status="OK"),
        "status",
        "status_unknown",
        "missing_fields,extra_fields,status_unknown",
    ),
    *[
        (text, ALL_FIELDS, ALL_ERROR_CODES, "malformed_json")
        for text in (
            None,
            "",
            " ",
            "boot ok",
            "7",
            "null",
            f"[{VALID_PAYLOAD}]",
            b"\xff\xfe",
            VALID_PAYLOAD[:-1],
        )
    ],
    (
        VALID_PAYLOAD.replace("500", "0500"),
        ALL_FIELDS,
        ALL_ERROR_CODES,
        "malformed_json",
    ),
]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


TIMESTAMP_CASES = {
    "2026-06-17T12:00:00Z": (utc(2026, 6, 17, 12), "iso_zoned"),
    "2026-06-17T23:30:00-02:00": (utc(2026, 6, 18, 1, 30), "iso_zoned"),
    "2026-06-17T12:00:00.123456789+00:00": (
        utc(2026, 6, 17, 12, 0, 0, 123456),
        "iso_zoned",
    ),
    "2026-03-08 02:30:00": (utc(2026, 3, 8, 2, 30), "iso_unzoned"),
    "2026-06-17": (utc(2026, 6, 17), "iso_unzoned"),
    " 2026-06-17T12:00:00Z ": (utc(2026, 6, 17, 12), "not_iso"),
    "2026-6-7 1:2:3": (utc(2026, 6, 7, 1, 2, 3), "not_iso"),
    "2026-06": (utc(2026, 6, 1), "not_iso"),
    "2026": (utc(2026, 1, 1), "not_iso"),
    **dict.fromkeys(
        [
            "2026-02-30",
            "2026-06-17T25:00:00",
            "1750161600",
            "86400",
            "20260617",
            "2026/06/17",
        ],
        (None, "unreadable"),
    ),
    "now": (None, "unreadable"),
    "12:00:00": (None, "unreadable"),
    "": (None, "missing"),
    None: (None, "missing"),
}


@pytest.fixture(scope="module")
def cases(spark):
    return support.messages(spark, [text for text, *_ in VALIDATION_CASES])


@pytest.fixture(scope="module")
def mangled_texts() -> list[str]:
    """Return fuzzed copies of a valid payload, each mutated at a random position."""
    rng = random.Random(0)
    positions = [rng.randrange(len(VALID_PAYLOAD)) for _ in range(3_000)]
    replacements = [
        "",
        '"',
        "\\",
        '\\"',
        "'",
        ",",
        "}",
        "{",
        "0",
        "e",
        "-",
        " ",
        "\n",
        "é",
        '", "x": "',
    ]
    return [
        VALID_PAYLOAD[:pos]
        + rng.choice(replacements)
        + VALID_PAYLOAD[pos + rng.randrange(3) :]
        for pos in positions
    ]


@pytest.mark.parametrize("place, check", list(enumerate(VALIDATORS)))
def test_each_validator_reports_all_errors_in_order(cases, place, check):
    results_df = check(cases)
    actual = dict(
        zip(
            [text for text, *_ in VALIDATION_CASES],
            collect_column(results_df, "errors"),
        )
    )
    assert actual == {text: errors[place] for text, *errors in VALIDATION_CASES}
    assert collect_column(results_df, "is_valid") == [
        errors[place] == "" for _, *errors in VALIDATION_CASES
    ]


def test_messages_are_either_accepted_or_dead_lettered_with_raw_payload(cases):
    parsed_df = parsing.parse_messages(cases)
    rejected = [text for text, invalid_fields, *_ in VALIDATION_CASES if invalid_fields]
    decoded = [
        t.decode(errors="replace") if isinstance(t, bytes) else t for t in rejected
    ]
    support.assert_same_rows(
        parsing.dead_letters(parsed_df, clock=F.lit(START)),
        [(text, START, DEAD_LETTER_REASON, START.date()) for text in decoded],
    )
    assert parsing.filter_accepted(parsed_df).count() == len(VALIDATION_CASES) - len(
        rejected
    )


def test_each_invalid_byte_sequence_becomes_one_replacement_character(spark):
    rng = random.Random(0)
    boundary_bytes = (
        b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5\xff"
    )
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(3_000)
    ]
    decoded = collect_column(
        parsing.decode(support.messages(spark, payloads)), "raw_json"
    )
    assert decoded == [value.decode(errors="replace") for value in payloads]


def parse_with_python(text: str) -> tuple:
    """Extract the six payload fields with Python's JSON parser, assuming scalar values."""
    try:
        parsed, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        parsed = {}
    fields = {
        name: parsed.get(name) if isinstance(parsed, dict) else None
        for name in FIELD_NAMES
    }
    if isinstance(fields["value"], str):
        fields["value"] = None
    return tuple(fields.values())


def parse_with_spark(spark, payloads: list[str]) -> dict[str, tuple]:
    parsed_df = parsing.parse_messages(support.messages(spark, payloads))
    return {
        text: tuple(fields)
        for text, *fields in collect_rows(parsed_df, "raw_json", *FIELD_NAMES)
    }


def make_corrupted_payloads(chars: str) -> list[str]:
    return [
        EXTRA_FIELDS_PAYLOAD[:pos] + char + EXTRA_FIELDS_PAYLOAD[pos + 1 :]
        for pos in range(len(EXTRA_FIELDS_PAYLOAD))
        for char in chars
    ]


def test_parsing_truncated_or_corrupted_payloads_matches_python(spark):
    payloads = [
        EXTRA_FIELDS_PAYLOAD[:length] for length in range(len(EXTRA_FIELDS_PAYLOAD))
    ] + make_corrupted_payloads('"\\,}x')
    assert parse_with_spark(spark, payloads) == {
        text: parse_with_python(text) for text in payloads
    }


def test_payload_corrupted_by_newline_has_at_least_one_null_field(spark):
    for text, fields in parse_with_spark(spark, make_corrupted_payloads("\n")).items():
        expected = parse_with_python(text)
        assert fields == expected if any(expected) else None in fields


def test_optional_fields_are_parsed_like_required_fields(spark):
    payloads = [
        VALID_PAYLOAD,
        EXTRA_FIELDS_PAYLOAD,
        payload(firmware=3, battery="low"),
        payload(battery=1),
    ]
    payloads[-1] = payloads[-1].replace("battery", "b\\u0061ttery")
    parsed_df = parsing.with_optional_fields(
        parsing.parse_accepted_messages(support.messages(spark, payloads))
    )
    assert collect_column(parsed_df, "firmware") == [None, "4.1", "3", None]
    assert collect_column(parsed_df, "battery") == [None, 80.5, None, 1]


def test_payloads_passing_stricter_rules_also_pass_lenient_rules(spark, mangled_texts):
    messages_df = support.messages(spark, mangled_texts)
    outcomes = set(
        zip(
            *[
                collect_column(validator(messages_df), "is_valid")
                for validator in VALIDATORS
            ]
        )
    )
    assert {sum(outcome) for outcome in outcomes} == {0, 1, 2, 3}
    assert all(strict <= parsed <= ingest for ingest, parsed, strict in outcomes)


def dead_letters_of(messages):
    dead_letters_df = parsing.dead_letters(parsing.parse_suspect_messages(messages))
    return dead_letters_df.select(F.ltrim("raw_json"))


@pytest.mark.parametrize(
    "check", [*VALIDATORS, validation.key_differences, dead_letters_of]
)
def test_prefilter_does_not_change_validation_results(spark, mangled_texts, check):
    days = [
        f"2026-{month:02d}-{day:02d}T00:00:00Z"
        for month in range(14)
        for day in range(33)
    ]
    times = [
        template % n
        for template in ("%02d:00:00", "00:%02d:00", "00:00:%02d")
        for n in range(62)
    ]
    timestamps = days + [
        f"2026-03-10T{time}.{'9' * n}Z" for time in times for n in (0, 9, 10)
    ]
    timestamps += [
        f"2026-03-10 00:00:00{sign}{time[:5]}" for time in times for sign in "+-"
    ]
    payloads = [
        *mangled_texts,
        *[payload(timestamp=timestamp) for timestamp in timestamps],
        *[
            payload(device_type=device_type, unit=unit)
            for device_type in UNITS
            for unit in UNITS.values()
        ],
    ]
    # A leading space makes a payload fail the prefilter without changing its content.
    fast_path_df, slow_path_df = (
        support.messages(spark, [prefix + text for text in payloads])
        for prefix in ("", " ")
    )
    assert parsing.parse_suspect_messages(fast_path_df).count() < len(payloads) - 500
    assert parsing.parse_suspect_messages(slow_path_df).count() == len(payloads)
    support.assert_same_rows(check(fast_path_df), check(slow_path_df))


def test_timestamps_are_parsed_and_classified(spark):
    messages_df = support.messages(
        spark, [payload(timestamp=text) for text in TIMESTAMP_CASES]
    )
    actual = collect_rows(
        validation.validate_timestamps(messages_df),
        "timestamp_text",
        "event_time",
        "verdict",
    )
    assert {text: (time, verdict) for text, time, verdict in actual} == TIMESTAMP_CASES


def test_partition_date_is_utc_date_even_before_1970(spark):
    expected_dates = {
        "1969-12-31T23:59:59.999999Z": "1969-12-31",
        "2026-03-10T00:30:00+01:00": "2026-03-09",
    }
    timestamps_df = support.create_df(
        spark, [(text,) for text in expected_dates], "text string"
    )
    dates_df = timestamps_df.select(
        "text", utc_date(parse_timestamp(F.col("text"))).cast("string")
    )
    assert dict(collect_rows(dates_df)) == expected_dates


def test_key_differences_are_sorted_and_treat_null_values_as_present(spark):
    payloads = [
        payload(unit=None),
        payload(value=ABSENT, device_id=ABSENT, b={"x": 1}, Z=1),
        "[]",
    ]
    differences_df = validation.key_differences(support.messages(spark, payloads))
    assert collect_rows(differences_df) == [(0, 1, "device_id,value", "Z,b")]


@pytest.mark.parametrize(
    "check", [validation.parsed_verdicts, validation.strict_verdicts]
)
def test_streaming_validation_matches_batch(spark, tmp_path, cases, check):
    topic = FileTopic(f"{tmp_path}/topic")
    topic.add(cases)
    writer = check(topic.read_stream(spark)).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/verdicts", checkpointLocation=f"{tmp_path}/place"
    ).awaitTermination()
    support.assert_same_rows(spark.read.parquet(f"{tmp_path}/verdicts"), check(cases))


def test_routing_parses_once_without_python_udf_or_shuffle(spark, awkward_dir):
    messages_df = spark.read.parquet(f"{awkward_dir}/sensor_messages.parquet")
    plan = support.get_physical_plan(
        parsing.parse_accepted_messages(messages_df).select(LAKE_SCHEMA.names)
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan
