"""Message topics backed by Kafka or by Parquet files with the same schema."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.clock import floor_div
from gaugelake.operators.numbering import with_row_index
from gaugelake.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA
from gaugelake.sources.paths import HadoopPath, escape_glob
from gaugelake.sources.stream_logs import Checkpoint, FileLog
from gaugelake.sources.tables import (
    empty_table,
    build_file_stream_reader,
    repartition_small_input,
)

BROKER_SCHEME = "kafka://"
DEFAULT_PARTITIONS = 3

_BATCH_MESSAGES_PER_TASK = 10_000_000
_KAFKA_EARLIEST_OFFSET = -2
_TIMESTAMP_TYPE_CREATE_TIME = 0

_KAFKA_CONSUMER_CLASS = "org.apache.kafka.clients.consumer.KafkaConsumer"
_KAFKA_TOPIC_PARTITION_CLASS = "org.apache.kafka.common.TopicPartition"
_KAFKA_DESERIALIZER_CLASS = (
    "org.apache.kafka.common.serialization.ByteArrayDeserializer"
)


@dataclass(frozen=True)
class StartPosition:
    """Starting offsets for a new query. Defaults to the earliest offset of every partition.

    ``offsets`` maps a partition to the first offset to read. Omitted partitions start at their
    earliest offset.
    """

    offsets: dict[int, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, data: dict) -> StartPosition:
        """Deserialize a start position, converting JSON's string keys back to partition IDs."""
        return cls(
            {int(partition): offset for partition, offset in data["offsets"].items()}
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``batch_limit`` caps the messages per micro-batch; the rest go to later batches. ``client``
    holds extra Kafka client properties, such as ``security.protocol``.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    batch_limit: int | None = None
    client: dict[str, str] = field(default_factory=dict, repr=False)

    def beginning(self, spark: SparkSession) -> StartPosition:
        """Return the earliest offset that the broker retains for each partition."""
        return self._positions(spark, "beginningOffsets")

    def end(self, spark: SparkSession) -> StartPosition:
        """Return end offsets that skip the backlog. Unlike ``latest``, queries can share them."""
        return self._positions(spark, "endOffsets")

    def batch_size(self, checkpoint: Checkpoint, batch_id: int) -> int:
        """Return the number of offsets that a past batch covered."""
        if batch_id:
            start_offsets = checkpoint.position(batch_id - 1)
        else:
            start_offsets = json.loads(
                (checkpoint.root / "sources/0/0").read_bytes().splitlines()[-1]
            )
        end_offsets = checkpoint.position(batch_id)
        return sum(end_offsets[self.name].values()) - sum(
            start_offsets[self.name].values()
        )

    def reader_options(self, start: StartPosition, tasks: int) -> dict[str, str]:
        """Return Kafka source options. ``tasks`` spreads a few partitions across the cluster."""
        options = self._client_options() | {
            "subscribe": self.name,
            "minPartitions": str(tasks),
            "maxOffsetsPerTrigger": str(
                self.batch_limit or tasks * _BATCH_MESSAGES_PER_TASK
            ),
        }
        if start.offsets:
            offsets = (
                dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST_OFFSET)
                | start.offsets
            )
            options["startingOffsets"] = json.dumps({self.name: offsets})
        else:
            options["startingOffsets"] = "earliest"
        return options

    def writer_options(self) -> dict[str, str]:
        """Return Kafka sink options."""
        return self._client_options() | {"topic": self.name}

    def read_stream(
        self, spark: SparkSession, start: StartPosition = StartPosition()
    ) -> DataFrame:
        """Read the topic as a stream, beginning at ``start``."""
        # The connector requires starting offsets for exactly the partitions that exist.
        num_partitions = (
            len(self.beginning(spark).offsets) if start.offsets else self.partitions
        )
        resolved_topic = replace(self, partitions=num_partitions)
        options = resolved_topic.reader_options(
            start, spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, df: DataFrame, payload: Column) -> None:
        """Send one keyless message per row. The Kafka producer assigns the partitions."""
        records_df = df.select(payload.alias("value"))
        records_df.write.format("kafka").options(**self.writer_options()).save()

    def stream_writer(
        self, df: DataFrame, payload: Column, row_index: Column
    ) -> DataStreamWriter:
        """Build a writer that sends one keyless message per row. The broker assigns the offsets."""
        records_df = df.select(payload.alias("value"))
        return records_df.writeStream.format("kafka").options(**self.writer_options())

    def _positions(self, spark: SparkSession, method_name: str) -> StartPosition:
        with closing(self._consumer(spark)) as consumer:
            partitions = [
                info.partition() for info in consumer.partitionsFor(self.name) or ()
            ]
            if not partitions:
                raise ValueError(f"{self.servers} has no topic {self.name}")
            topic_partition_class = getattr(spark._jvm, _KAFKA_TOPIC_PARTITION_CLASS)
            offsets = getattr(consumer, method_name)(
                [
                    topic_partition_class(self.name, partition)
                    for partition in partitions
                ]
            )
            return StartPosition(
                {tp.partition(): offset for tp, offset in offsets.items()}
            )

    def _consumer(self, spark: SparkSession) -> Any:
        """Create a Kafka consumer from the connector's JVM library. The caller must close it."""
        config = {"bootstrap.servers": self.servers, **self.client}
        deserializers = dict.fromkeys(
            ("key.deserializer", "value.deserializer"), _KAFKA_DESERIALIZER_CLASS
        )
        return getattr(spark._jvm, _KAFKA_CONSUMER_CLASS)(config | deserializers)

    def _client_options(self) -> dict[str, str]:
        config = {"bootstrap.servers": self.servers, **self.client}
        return {f"kafka.{key}": value for key, value in config.items()}


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as a Parquet file or directory, such as an export from a broker.

    ``batch_limit`` caps the files per micro-batch; the rest go to later batches.
    """

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        if not HadoopPath(spark, self.path).exists():
            return empty_table(spark, MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def beginning(self, spark: SparkSession) -> StartPosition:
        """Return the earliest offset of each partition."""
        min_offsets_df = (
            self.read(spark).groupBy("msg_partition").agg(F.min("msg_offset"))
        )
        return StartPosition(dict(min_offsets_df.collect()))

    def end(self, spark: SparkSession) -> StartPosition:
        """Return end offsets that skip the current backlog."""
        return get_next_start_position(self.read(spark))

    def batch_size(self, checkpoint: Checkpoint, batch_id: int) -> int:
        """Return the number of messages in the files that a past batch read."""
        previous_offset = (
            checkpoint.position(batch_id - 1)["logOffset"] if batch_id else -1
        )
        log = FileLog(checkpoint.root / "sources/0")
        return log.row_count(
            previous_offset, checkpoint.position(batch_id)["logOffset"]
        )

    def read_stream(
        self, spark: SparkSession, start: StartPosition = StartPosition()
    ) -> DataFrame:
        """Read the topic as a stream, beginning at ``start``."""
        reader = build_file_stream_reader(spark, MESSAGE_SCHEMA, self.batch_limit)
        # Spark only streams directories and globs, so pass a single file as a glob matching itself.
        file_glob = f"{escape_glob(self.path[:-1])}[{self.path[-1]}]"
        messages_df = reader.parquet(
            file_glob if HadoopPath(spark, self.path).is_file() else self.path
        )
        filtered_df = (
            messages_df.filter(is_at_or_after(start)) if start.offsets else messages_df
        )
        return repartition_small_input(filtered_df, self.path)

    def add(self, messages_df: DataFrame) -> None:
        """Append messages that already have partitions and offsets assigned."""
        if (
            HadoopPath(messages_df.sparkSession, self.path) / "_spark_metadata"
        ).exists():
            raise ValueError(
                f"{self.path} is written by a stream, whose log would hide new files"
            )
        messages_df.select(MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)

    def add_in_two_parts(
        self, messages_df: DataFrame, is_later: Column
    ) -> Iterator[None]:
        """Append earlier, then later messages, yielding after each. One write stages both parts."""
        root = HadoopPath(messages_df.sparkSession, self.path)
        staging_dir = root.draft()
        flagged_df = messages_df.select(
            *MESSAGE_SCHEMA.names, is_later.alias("is_later")
        )
        flagged_df.write.partitionBy("is_later").parquet(staging_dir.uri)
        root.make_folder()
        for part in ("false", "true"):
            for file in staging_dir.glob(f"is_later={part}/*.parquet"):
                file.move_to(root / f"{part}-{file.name}")
            yield

    def publish(self, df: DataFrame, payload: Column) -> None:
        """Append one keyless message per row, distributed round-robin across partitions."""
        start = self.end(df.sparkSession)
        self.add(
            self._messages(
                with_row_index(df, "number"), payload, F.col("number"), start
            )
        )

    def stream_writer(
        self, df: DataFrame, payload: Column, row_index: Column
    ) -> DataStreamWriter:
        """Build a writer for a new topic. ``row_index`` numbers the stream's rows from 0."""
        messages_df = self._messages(df, payload, row_index, StartPosition())
        return messages_df.writeStream.format("parquet").option("path", self.path)

    def _messages(
        self, df: DataFrame, payload: Column, row_index: Column, start: StartPosition
    ) -> DataFrame:
        partition = row_index % self.partitions
        first_offset = F.coalesce(_get_start_offset(start, partition), F.lit(0))
        return df.select(
            (first_offset + floor_div(row_index, self.partitions)).alias("msg_offset"),
            partition.alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            payload.alias("msg_value"),
            F.current_timestamp().alias("msg_timestamp"),
            F.lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("msg_timestamp_type"),
        )


Topic = KafkaTopic | FileTopic


def open_topic(
    source: str,
    name: str = DEFAULT_TOPIC,
    num_partitions: int = DEFAULT_PARTITIONS,
    batch_limit: int | None = None,
) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port][?setting=value&...]`` or a Parquet path."""
    if source.startswith(BROKER_SCHEME):
        servers, _, query_string = source.removeprefix(BROKER_SCHEME).partition("?")
        return KafkaTopic(
            servers, name, num_partitions, batch_limit, dict(parse_qsl(query_string))
        )
    return FileTopic(source, name, num_partitions, batch_limit)


def get_next_start_position(messages_df: DataFrame) -> StartPosition:
    """Return the next offset to read for each partition present in ``messages_df``."""
    max_offsets_df = messages_df.groupBy("msg_partition").agg(F.max("msg_offset"))
    return StartPosition(
        {partition: offset + 1 for partition, offset in max_offsets_df.collect()}
    )


def is_at_or_after(start: StartPosition) -> Column:
    """Return a non-null predicate for messages at or after their partition's starting offset."""
    is_in_range = F.col("msg_offset") >= _get_start_offset(
        start, F.col("msg_partition")
    )
    return F.coalesce(is_in_range, F.lit(True))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema, avoiding collisions with payload fields."""
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("timestampType").alias("msg_timestamp_type"),
    )


def _get_start_offset(start: StartPosition, partition: Column) -> Column:
    partitions = F.lit(list(start.offsets)).cast("array<long>")
    offsets = F.lit(list(start.offsets.values())).cast("array<long>")
    return F.try_element_at(F.map_from_arrays(partitions, offsets), partition)
