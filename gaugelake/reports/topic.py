"""Topic reports: offset gaps, throughput, duplicate payloads and consumer lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, SECOND, period_start, utc_date
from gaugelake.functions.rules import is_accepted
from gaugelake.operators.joins import range_join
from gaugelake.operators.parsing import parse_messages
from gaugelake.operators.scans import lag
from gaugelake.operators.slices import Slices
from gaugelake.schema import MESSAGE_KEY
from gaugelake.sources.workspace import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""
    slices = Slices(
        messages.select(*MESSAGE_KEY, "msg_timestamp"), ["msg_partition"], "msg_offset"
    )
    with_previous = slices.scan(
        slices.rows, offset_before=lag("msg_offset"), sent_before=lag("msg_timestamp")
    )
    gap_start = F.col("offset_before") + 1
    gap_end = F.col("msg_offset") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        "msg_partition",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_count"),
        "sent_before",
        F.col("msg_timestamp").alias("sent_after"),
    )


def compute_throughput(
    messages: DataFrame, batch_interval: int = 30 * SECOND
) -> DataFrame:
    """Compute each partition's hourly throughput, peak batch size and share of the hour's messages."""
    size = _payload_bytes()
    batch_stats = messages.groupBy(
        "msg_partition",
        period_start("msg_timestamp", HOUR).alias("hour_start"),
        period_start("msg_timestamp", batch_interval),
    ).agg(
        F.count("*").alias("messages"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("largest"),
    )
    hourly_stats = batch_stats.groupBy("msg_partition", "hour_start").agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("largest").alias("largest_bytes"),
        F.max("messages").alias("peak_batch_messages"),
    )
    hourly_total = F.sum("message_count").over(Window.partitionBy("hour_start"))
    return hourly_stats.withColumn("hour_share", F.col("message_count") / hourly_total)


def find_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Find byte-identical duplicate payloads, each identified by its first message.

    Payloads are grouped by SHA-256 digest, so a large payload is shuffled as just 32 bytes.
    """
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    per_partition = (
        messages.filter(F.isnotnull("msg_value"))
        .groupBy(digest, _payload_bytes().alias("payload_bytes"), "msg_partition")
        .agg(
            F.min(F.struct("msg_timestamp", *MESSAGE_KEY)).alias("first"),
            F.max("msg_timestamp").alias("last_sent"),
            F.count("*").alias("copies"),
        )
    )
    payloads = per_partition.groupBy("digest", "payload_bytes").agg(
        F.min("first").alias("first"),
        F.max("last_sent").alias("last_sent"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("partition_count"),
    )
    return payloads.filter(F.col("copies") > 1).select(
        "first.msg_partition",
        "first.msg_offset",
        "copies",
        "partition_count",
        F.col("first.msg_timestamp").alias("first_sent"),
        "last_sent",
        "payload_bytes",
    )


def compute_sink_lag(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Compute the message backlog after the last committed batch, per query and partition."""
    consumer_keys = ["query_name", "msg_partition"]
    committed_batches = batch_offsets.filter("is_committed").groupBy(consumer_keys)
    committed_offsets = committed_batches.agg(
        F.max("end_offset").alias("committed_offset")
    )
    query_names = batch_offsets.agg(F.collect_set("query_name")).scalar()
    partitions = (
        messages.select("msg_partition").distinct().withColumn("names", query_names)
    )
    query_partitions = partitions.select(
        F.explode("names").alias("query_name"), "msg_partition"
    )
    positions = materialize(
        query_partitions.join(committed_offsets, consumer_keys, "left")
    )
    is_pending = F.isnull("committed_offset") | (
        F.col("msg_offset") >= F.col("committed_offset")
    )
    return materialize(
        messages.select(*MESSAGE_KEY, "msg_timestamp", _payload_bytes().alias("bytes"))
        .join(positions, "msg_partition")
        .groupBy(*consumer_keys, "committed_offset")
        .agg(
            F.count_if(is_pending).alias("pending_count"),
            F.sum(F.when(is_pending, F.col("bytes")).otherwise(0)).alias(
                "pending_bytes"
            ),
            F.min(F.when(is_pending, F.col("msg_timestamp"))).alias("oldest_pending"),
        )
    )


def count_batch_messages(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Count input, accepted and rejected messages and target lake partitions for each past batch."""
    batch_keys = ["query_name", "batch_id"]
    validated = parse_messages(messages).select(
        *MESSAGE_KEY,
        F.when(is_accepted(), utc_date("event_time")).alias("event_date"),
        F.when(is_accepted(), F.col("device_type")).alias("device_type"),
    )
    batch_messages = range_join(
        validated,
        batch_offsets,
        ["msg_partition"],
        "msg_offset",
        "start_offset",
        "end_offset",
    )
    # A batch's rejected messages form one extra group with a null event_date.
    per_lake_partition = batch_messages.groupBy(
        *batch_keys, "event_date", "device_type"
    ).count()
    total_count = F.coalesce(F.sum("count"), F.lit(0))
    accepted_count = F.sum(
        F.when(F.isnotnull("event_date"), F.col("count")).otherwise(0)
    )
    return (
        per_lake_partition.unionByName(
            batch_offsets.select(*batch_keys, "is_committed"), True
        )
        .groupBy(batch_keys)
        .agg(
            F.bool_and("is_committed").alias("is_committed"),
            total_count.alias("input_rows"),
            accepted_count.alias("accepted_rows"),
            (total_count - accepted_count).alias("rejected_rows"),
            F.count("event_date").alias("folder_count"),
        )
    )


def with_skipped_count(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Add ``skipped_count``, the number of messages before each ``(msg_partition, start_offset)``.

    ``start_offsets`` is safe to broadcast: it has a few rows per partition regardless of topic size.
    """
    joined = messages.select(MESSAGE_KEY).join(
        F.broadcast(start_offsets), "msg_partition"
    )
    skipped_count = F.count_if(F.col("msg_offset") < F.col("start_offset")).alias(
        "skipped_count"
    )
    return joined.groupBy(start_offsets.columns).agg(skipped_count)


def _payload_bytes() -> Column:
    return F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")
