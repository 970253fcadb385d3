"""Tests for ingest settings validation. Host and bucket names are placeholders."""

from dataclasses import replace

import pytest

from gaugelake.streaming.settings import IngestSettings, SettingsError

VALID_SETTINGS = IngestSettings.under("s3a://bucket/sensors", "kafka://broker:9092")


def get_validation_errors(**changes) -> list[str]:
    with pytest.raises(SettingsError) as exc_info:
        replace(VALID_SETTINGS, **changes).check()
    return exc_info.value.faults


def test_defaults_use_latest_offsets_and_30_second_trigger():
    VALID_SETTINGS.check()
    assert (VALID_SETTINGS.topic, VALID_SETTINGS.starting_offsets) == (
        "iot_sensors",
        "latest",
    )
    assert VALID_SETTINGS.trigger_interval == "30 seconds"


@pytest.mark.parametrize(
    "changes, fault",
    [
        ({"topic": " "}, "topic is empty"),
        ({"lake_path": ""}, "lake_path is empty"),
        ({"source": "kafka://"}, "source names no broker"),
        ({"starting_offsets": "middle"}, "not earliest or latest"),
        ({"rules": "parsed"}, "not ingest or strict"),
        ({"trigger_interval": "often"}, "not a time"),
        ({"batch_limit": 0}, "below 1"),
        ({"rules": "strict", "optional_fields": True}, "no extra keys"),
        ({"lake_path": "s3a:///lake"}, "names no bucket"),
        ({"lake_path": "s3a://s3://bucket/lake"}, "names no bucket"),
        *[
            ({"lake_path": f"s3a://{bucket}/lake"}, f"malformed bucket name '{bucket}'")
            for bucket in (
                "ab",
                "a" * 64,
                "My-Bucket",
                "my_bucket",
                "-bucket",
                "bucket.",
            )
        ],
        ({"source": "gs://No/export"}, "source has the malformed bucket name"),
        ({"lake_checkpoint": f"{VALID_SETTINGS.lake_path}/"}, "the same path"),
        (
            {"lake_path": "/data/a", "dead_letter_path": "file:///data/./a"},
            "the same path",
        ),
        (
            {"progress_path": f"{VALID_SETTINGS.lake_path}/progress"},
            "one inside the other",
        ),
    ],
)
def test_invalid_setting_reports_expected_error(changes, fault):
    (error,) = get_validation_errors(**changes)
    assert fault in error


def test_all_validation_errors_are_reported_together():
    assert (
        len(
            get_validation_errors(
                topic="", starting_offsets="", dead_letter_path=VALID_SETTINGS.lake_path
            )
        )
        == 3
    )


def test_paths_may_share_a_prefix_or_differ_only_in_their_bucket():
    replace(
        VALID_SETTINGS, dead_letter_path=f"{VALID_SETTINGS.lake_path}_rejects"
    ).check()
    replace(
        VALID_SETTINGS,
        dead_letter_path=VALID_SETTINGS.lake_path.replace("bucket", "other"),
    ).check()


def test_missing_connectors_are_reported(spark):
    with pytest.raises(SettingsError) as exc_info:
        replace(
            VALID_SETTINGS, progress_path="nowhere://host/progress"
        ).check_connectors(spark)
    kafka_error, scheme_error, s3_error = exc_info.value.faults
    assert (
        "spark-sql-kafka" in kafka_error
        and "nowhere://" in scheme_error
        and "hadoop-aws" in s3_error
    )
