"""Tests for reading and publishing topic messages. Broker addresses are placeholders."""

import json
import math
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timezone
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.payloads import serialize_reading
from gaugelake.operators.parsing import parse_messages
from gaugelake.schema import (
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    PAYLOAD_SCHEMA,
    READING_COLUMNS,
)
from gaugelake.sources.stream_logs import Checkpoint
from gaugelake.sources.tables import repartition_small_input
from gaugelake.sources.topic import (
    FileTopic,
    KafkaTopic,
    StartPosition,
    from_kafka_records,
    open_topic,
)
from tests import support
from tests.support import START, at, reading, collect_rows

KAFKA_TOPIC = KafkaTopic("one:9092,two:9092")


def test_open_topic_selects_type_by_uri_scheme():
    assert open_topic("kafka://one:9092,two:9092") == KAFKA_TOPIC
    assert open_topic("s3a://bucket/export") == FileTopic("s3a://bucket/export")


def test_reader_and_writer_options_include_client_settings():
    ssl_topic = open_topic("kafka://one:9093?security.protocol=SSL", "other")
    client_options = {
        "kafka.bootstrap.servers": "one:9093",
        "kafka.security.protocol": "SSL",
    }
    assert ssl_topic.writer_options() == client_options | {"topic": "other"}
    assert (
        client_options.items()
        <= ssl_topic.reader_options(StartPosition(), tasks=1).items()
    )


def test_kafka_reader_starts_at_earliest_with_requested_parallelism():
    assert KAFKA_TOPIC.reader_options(StartPosition(), tasks=64) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "iot_sensors",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "640000000",
        "startingOffsets": "earliest",
    }


def test_partition_without_saved_offset_starts_at_earliest():
    options = KAFKA_TOPIC.reader_options(StartPosition({1: 40}), tasks=1)
    assert json.loads(options["startingOffsets"]) == {
        "iot_sensors": {"0": -2, "1": 40, "2": -2}
    }


@dataclass(frozen=True)
class FakeTopicPartition:
    """Test double for the Kafka client's TopicPartition class."""

    topic: str
    number: int

    def partition(self) -> int:
        return self.number


def test_kafka_beginning_and_end_use_broker_offsets():
    consumer = Mock(
        partitionsFor=lambda topic: [
            FakeTopicPartition(topic, number) for number in range(3)
        ],
        beginningOffsets=lambda partitions: dict.fromkeys(partitions, 5),
        endOffsets=lambda partitions: {tp: 40 + tp.number for tp in partitions},
    )
    jvm_classes = {
        "org.apache.kafka.clients.consumer.KafkaConsumer": lambda settings: consumer,
        "org.apache.kafka.common.TopicPartition": FakeTopicPartition,
    }
    session = SimpleNamespace(_jvm=SimpleNamespace(**jvm_classes))
    assert KAFKA_TOPIC.beginning(session) == StartPosition({0: 5, 1: 5, 2: 5})
    options = KAFKA_TOPIC.reader_options(KAFKA_TOPIC.end(session), tasks=1)
    assert json.loads(options["startingOffsets"]) == {
        "iot_sensors": {"0": 40, "1": 41, "2": 42}
    }
    assert consumer.close.call_count == 2


def test_kafka_batch_size_is_computed_from_checkpoint_offsets(spark, tmp_path):
    # Write synthetic checkpoint files.
    offsets_by_file = {"sources/0/0": (5, 5), "offsets/0": (9, 5), "offsets/1": (10, 7)}
    for name, offsets in offsets_by_file.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        offsets_json = json.dumps({"iot_sensors": dict(enumerate(offsets))})
        (tmp_path / name).write_text(f"v1\n{{}}\n{offsets_json}")
    assert [
        KAFKA_TOPIC.batch_size(Checkpoint(spark, str(tmp_path)), batch_id)
        for batch_id in (0, 1)
    ] == [4, 3]


def test_from_kafka_records_maps_to_message_schema(spark):
    columns = "key binary, value binary, topic string, partition int, offset long"
    record = (None, b"{}", "iot_sensors", 2, 7, START, 0)
    kafka_df = support.create_df(
        spark, [record], f"{columns}, timestamp timestamp, timestampType int"
    )
    assert from_kafka_records(kafka_df).schema == MESSAGE_SCHEMA
    assert collect_rows(from_kafka_records(kafka_df)) == [
        support.message("{}", offset=7, partition=2)
    ]


def test_publish_round_trip_is_lossless(spark, tmp_path):
    ids = ["", " ", 'q"\\\n\t\x00', "é😀", "x" * 100_000]
    values = [math.nan, math.inf, -math.inf, 5e-324, 1.7e308, 0.1 + 0.2]
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
        at(microseconds=1),
    ]
    rows = [
        reading(device, time, value)
        for device in ids
        for time in times
        for value in values
    ]
    source_df = support.create_readings_df(
        spark, rows + rows[:3] + [reading(device_type="?", unit="")]
    )
    topic = FileTopic(f"{tmp_path}/topic")
    topic.publish(source_df, serialize_reading())

    parsed_df = parse_messages(topic.read(spark))
    assert Counter(map(repr, collect_rows(parsed_df, *READING_COLUMNS))) == Counter(
        map(repr, collect_rows(source_df, *READING_COLUMNS))
    )
    for key, raw_json in collect_rows(parsed_df, "msg_key", "raw_json"):
        assert key is None and list(json.loads(raw_json)) == PAYLOAD_SCHEMA.names
        assert json.loads(raw_json)["timestamp"].endswith("+00:00")


def test_publish_balances_partitions_and_continues_from_end_offsets(spark, tmp_path):
    topic = FileTopic(f"{tmp_path}/topic", partitions=4)
    for _ in range(2):
        topic.publish(
            support.create_readings_df(spark, [reading()] * 20).repartition(3),
            serialize_reading(),
        )
    expected_keys = [
        (partition, offset) for partition in range(4) for offset in range(10)
    ]
    assert collect_rows(topic.read(spark), *MESSAGE_KEY) == expected_keys


def test_file_topic_add_rejects_streaming_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="written by a stream"):
        FileTopic(str(tmp_path)).add(support.messages(spark, ["{}"]))


@pytest.mark.parametrize(
    "rows, files, is_shuffled", [(10, 1, False), (30_000, 1, True), (30_000, 64, False)]
)
def test_input_is_repartitioned_only_when_cores_would_be_idle(
    spark, tmp_path, rows, files, is_shuffled
):
    path = f"{tmp_path}/table"
    spark.range(rows, numPartitions=files).select(
        F.md5(F.bin("id")).alias("x")
    ).write.parquet(path)
    assert (
        "Exchange"
        in support.get_physical_plan(
            repartition_small_input(spark.read.parquet(path), path)
        )
    ) == is_shuffled
