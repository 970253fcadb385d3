"""Reports on incoming messages: data quality, schema drift and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.clock import SECOND, micros_between, utc_date
from gaugelake.functions.payloads import json_type, parse_json_object
from gaugelake.operators import parsing
from gaugelake.operators.percentiles import compute_exact_percentiles
from gaugelake.operators.scans import agg_before
from gaugelake.operators.slices import Slices
from gaugelake.schema import MESSAGE_KEY, PAYLOAD_SCHEMA
from gaugelake.sources.workspace import materialize


def compare_rule_sets(messages: DataFrame) -> DataFrame:
    """Count the messages that pass the ingest, parsed-record and strict rules on each day."""
    passes_all_rules = F.col("is_flawless")
    validated = parsing.parse_for_validation(messages).withColumns(
        {
            "pass_ingest": rules.is_accepted(),
            "pass_parsed": rules.passes_rules(rules.parsed_faults()),
        }
    )
    by_date = parsing.apply_strict_types(validated).groupBy(
        utc_date("msg_timestamp").alias("sent_date")
    )
    return by_date.agg(
        F.count("*").alias("message_count"),
        F.count_if(passes_all_rules | F.col("pass_ingest")).alias("pass_ingest"),
        F.count_if(passes_all_rules | F.col("pass_parsed")).alias("pass_parsed"),
        F.count_if(passes_all_rules | rules.passes_rules(rules.strict_faults())).alias(
            "pass_strict"
        ),
    )


def summarise_schema_drift(messages: DataFrame) -> DataFrame:
    """Count each top-level key and type in standard JSON payloads, with first and last send times."""
    json_fields = F.explode(parse_json_object(F.col("raw_json"))).alias(
        "field_name", "member"
    )
    fields = parsing.decode(messages).select("msg_timestamp", json_fields)
    fields = fields.withColumn("sql_type", F.schema_of_variant("member"))
    field_stats = fields.groupBy(
        "field_name", json_type(F.col("sql_type")).alias("json_type")
    ).agg(
        F.count("*").alias("message_count"),
        F.min("msg_timestamp").alias("first_sent"),
        F.max("msg_timestamp").alias("last_sent"),
    )
    name = F.col("field_name")
    declared_type = F.when(name == "value", "number").when(
        name.isin(PAYLOAD_SCHEMA.names), "string"
    )
    return field_stats.withColumn(
        "in_contract", declared_type.eqNullSafe(F.col("json_type"))
    )


def summarise_arrival_delays(messages: DataFrame) -> DataFrame:
    """Report exact delay percentiles and date partitions written, per send date and device type."""
    group_keys = ["sent_date", "device_type"]
    delays = materialize(
        parsing.parse_accepted_messages(messages).select(
            utc_date("msg_timestamp").alias("sent_date"),
            "device_type",
            "event_date",
            micros_between("event_time", "msg_timestamp").alias("delay"),
        )
    )
    percentiles = {f"p{percentile}_delay_us": percentile for percentile in (50, 95, 99)}
    counts = delays.groupBy(group_keys).agg(
        F.count("*").alias("reading_count"),
        F.count_if(F.col("event_date") < F.col("sent_date")).alias("late_count"),
        F.count_if(F.col("event_date") > F.col("sent_date")).alias("future_count"),
        F.count_distinct("event_date").alias("folder_count"),
    )
    return counts.join(
        compute_exact_percentiles(delays, group_keys, "delay", percentiles), group_keys
    ).select(
        *group_keys,
        "reading_count",
        *percentiles,
        "late_count",
        "future_count",
        "folder_count",
    )


def count_watermark_drops(
    messages: DataFrame, thresholds_seconds: Sequence[int] = (30, 600, 3_600, 86_400)
) -> DataFrame:
    """Count the readings that each watermark threshold would drop, per topic partition.

    The watermark tracks the maximum event time seen so far. Readings with an event time after their
    send time do not advance it, so one fast clock does not make other devices appear late.
    """
    advances_watermark = F.col("event_time") <= F.col("msg_timestamp")
    event_times = materialize(
        parsing.parse_accepted_messages(messages).select(
            *MESSAGE_KEY,
            F.unix_micros("event_time").alias("micros"),
            advances_watermark.alias("credible"),
        )
    )
    slices = Slices(event_times, ["msg_partition"], "msg_offset")
    max_event_time = agg_before(F.max, F.when(F.col("credible"), F.col("micros")))
    lateness = F.col("front") - F.col("micros")
    drop_counts = [
        F.struct(
            F.lit(threshold).alias("limit_seconds"),
            F.count("*").alias("reading_count"),
            F.count_if(lateness > threshold * SECOND).alias("lost_count"),
        )
        for threshold in thresholds_seconds
    ]
    by_partition = slices.scan(slices.rows, front=max_event_time).groupBy(
        "msg_partition"
    )
    return by_partition.agg(F.array(drop_counts).alias("losses")).select(
        "msg_partition", F.inline("losses")
    )


def build_device_scorecard(messages: DataFrame) -> DataFrame:
    """Report rejections, unit mismatches, duplicate readings and median clock offset per device."""
    is_accepted = rules.is_accepted()
    device_messages = materialize(
        parsing.parse_messages(messages)
        .filter(F.col("device_id") != "")
        .select(
            "device_id",
            F.when(is_accepted, F.col("device_type")).alias("device_type"),
            F.when(is_accepted, F.unix_micros("event_time")).alias("micros"),
            F.when(is_accepted, micros_between("msg_timestamp", "event_time")).alias(
                "offset"
            ),
            (is_accepted & rules.has_wrong_unit()).alias("has_wrong_unit"),
        )
    )
    rejected_count = F.count("*") - F.count("offset")
    counts = device_messages.groupBy("device_id").agg(
        F.count("*").alias("message_count"),
        rejected_count.alias("rejected_count"),
        (rejected_count / F.count("*")).alias("reject_rate"),
        F.count_if("has_wrong_unit").alias("wrong_unit_count"),
        (F.count("offset") - F.count_distinct("device_type", "micros")).alias(
            "repeat_count"
        ),
    )
    median_offsets = compute_exact_percentiles(
        device_messages, ["device_id"], "offset", {"clock_offset_us": 50}
    )
    return counts.join(median_offsets, "device_id", "left")
