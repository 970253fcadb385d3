"""Operational reports for sizing, monitoring and troubleshooting the ingest service."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.plans.inputs import read_messages_for_parsing
from gaugelake.reports import comparisons, messages, progress, topic
from gaugelake.sources.tables import read_table, read_tables


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each topic partition, which suggest lost messages."""
    return topic.find_offset_gaps(read_table(spark, data_dir, "sensor_messages"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's hourly throughput, bursts and partition skew."""
    return topic.compute_throughput(read_table(spark, data_dir, "sensor_messages"))


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads, which were sent and therefore stored more than once."""
    return topic.find_duplicate_payloads(read_messages_for_parsing(spark, data_dir))


def sink_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's consumer lag per topic partition."""
    return topic.compute_sink_lag(
        *read_tables(spark, data_dir, "sensor_messages", "batch_offsets")
    )


def batch_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages read, accepted and rejected by each past micro-batch."""
    batch_offsets = read_table(spark, data_dir, "batch_offsets")
    return topic.count_batch_messages(
        read_messages_for_parsing(spark, data_dir), batch_offsets
    )


def topic_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accepted readings with the lake, counting stored and missing rows per partition."""
    lake_df = read_table(spark, data_dir, "lake_readings")
    return comparisons.reconcile(read_messages_for_parsing(spark, data_dir), lake_df)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays and the number of date partitions each day's traffic writes to."""
    return messages.summarise_arrival_delays(read_messages_for_parsing(spark, data_dir))


def lateness_limit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings a consumer would drop under each of four watermark delays."""
    return messages.count_watermark_drops(read_messages_for_parsing(spark, data_dir))


def progress_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each polled progress report as a service log line."""
    return progress.format_log_lines(read_table(spark, data_dir, "progress_polls"))


def progress_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's throughput and how often its batches exceeded the trigger interval."""
    return progress.summarise_run_health(read_table(spark, data_dir, "progress_polls"))


def progress_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query restart, its downtime, and whether it reprocessed batches."""
    return progress.summarise_restarts(read_table(spark, data_dir, "progress_polls"))
