"""Ingestion jobs that read the topic export in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_midnight
from gaugelake.maintenance.promotion import promote
from gaugelake.operators import parsing
from gaugelake.plans.inputs import read_messages_for_parsing, create_lake_copy
from gaugelake.reports.summaries import summarise_firmware
from gaugelake.reports.topic import with_skipped_count
from gaugelake.schema import DEAD_LETTER_QUERY, LAKE_SCHEMA, LAKE_QUERY
from gaugelake.sources.folder_table import lake_table
from gaugelake.sources.tables import read_table, table_path
from gaugelake.sources.topic import get_next_start_position, is_at_or_after
from gaugelake.sources.workspace import new_scratch_path
from gaugelake.streaming.ingest import IngestService, get_resume_positions
from gaugelake.streaming.settings import STARTING_OFFSETS, IngestSettings

FIRST_START = utc_midnight(2026, 3, 26)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that ingestion would append to the lake, as a batch dry run."""
    messages = read_messages_for_parsing(spark, data_dir)
    return parsing.parse_accepted_messages(messages).select(LAKE_SCHEMA.names)


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's dead-letter records as a batch, dated by message timestamp."""
    messages = read_messages_for_parsing(spark, data_dir)
    return parsing.dead_letters(
        parsing.parse_suspect_messages(messages), clock=F.col("msg_timestamp")
    )


def ingest_accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's accepted readings into a lake, and return the lake."""
    service = _build_ingest_from_export(spark, data_dir)
    service.run_alone(LAKE_QUERY, drain=True)
    return service.lake.read()


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's rejected payloads into a dead-letter table, and return the table."""
    service = _build_ingest_from_export(spark, data_dir)
    service.run_alone(DEAD_LETTER_QUERY, drain=True)
    return service.dead_letters.read()


def ingest_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full service until the topic is drained, and count rows per output directory."""
    service = _build_ingest_from_export(spark, data_dir)
    service.run(drain=True)
    return service.stored_counts()


def ingest_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a first run in each mode, and report its starting offsets and skipped messages."""
    offset_rows = []
    for mode in STARTING_OFFSETS:
        service = _build_ingest_from_export(spark, data_dir, starting_offsets=mode)
        service.prepare()
        for query_name, start in service.saved_starts().items():
            offset_rows += [
                (mode, query_name, *partition_offset)
                for partition_offset in start.offsets.items()
            ]
    schema = (
        "start_mode string, query_name string, msg_partition long, start_offset long"
    )
    messages = read_table(spark, data_dir, "sensor_messages")
    return with_skipped_count(messages, spark.createDataFrame(offset_rows, schema))


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the older half of the topic, resume for the rest, then restart with no new input."""
    messages = read_table(spark, data_dir, "sensor_messages")
    sent_micros = F.unix_micros("msg_timestamp")
    min_micros, max_micros = messages.agg(
        F.min(sent_micros), F.max(sent_micros)
    ).first()
    is_after_midpoint = sent_micros > ((min_micros or 0) + (max_micros or 0)) // 2
    settings = _build_empty_topic_settings(spark, starting_offsets="earliest")
    for _ in settings.open_topic().add_in_two_parts(messages, is_after_midpoint):
        IngestService(spark, settings).run(drain=True)
    restarted_service = IngestService(spark, settings)
    restarted_service.run(drain=True)
    return restarted_service.stored_rows()


def ingest_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the latest offsets as of ``FIRST_START``, and ingest only subsequent messages."""
    messages = read_table(spark, data_dir, "sensor_messages")
    is_after_backlog = is_at_or_after(
        get_next_start_position(messages.filter(F.col("msg_timestamp") < FIRST_START))
    )
    service = IngestService(
        spark, _build_empty_topic_settings(spark, starting_offsets="latest")
    )
    for _ in service.topic.add_in_two_parts(messages, is_after_backlog):
        service.run(drain=True)
    return service.stored_rows()


def ingest_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each query from its last committed batch, using new outputs and checkpoints."""
    service = _build_ingest_from_export(spark, data_dir)
    service.run(
        drain=True,
        starts=get_resume_positions(read_table(spark, data_dir, "batch_offsets")),
    )
    return service.stored_rows()


def ingest_progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic (in two batches if it has several files) and total each query's progress."""
    file_count = len(read_table(spark, data_dir, "sensor_messages").inputFiles())
    files_per_batch = max(1, (file_count + 1) // 2)
    progress_path = new_scratch_path(spark, "progress")
    service = _build_ingest_from_export(
        spark, data_dir, batch_limit=files_per_batch, progress_path=progress_path
    )
    service.run(drain=True)
    return service.progress.totals()


def ingest_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with strict validation, and count stored messages and rejections by reason."""
    service = _build_ingest_from_export(spark, data_dir, rules="strict")
    service.run(drain=True)
    stored_df = service.lake.read().select(F.lit("stored").alias("outcome"))
    outcomes_df = stored_df.union(service.dead_letters.read().select("reason"))
    return outcomes_df.groupBy("outcome").agg(F.count("*").alias("message_count"))


def ingest_added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a new lake with firmware and battery fields, and summarise old and new data."""
    old_path = create_lake_copy(spark, data_dir).root.uri
    service = _build_ingest_from_export(spark, data_dir, optional_fields=True)
    service.run_alone(LAKE_QUERY, drain=True)
    old_lake = lake_table(spark, old_path, service.lake.schema)
    return summarise_firmware(old_lake.read().unionByName(service.lake.read()))


def lake_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, promote the output to the curated lake, and count rows per partition."""
    curated_lake = create_lake_copy(spark, data_dir)
    service = _build_ingest_from_export(spark, data_dir)
    service.run_alone(LAKE_QUERY, drain=True)
    promote(service.lake, curated_lake, new_scratch_path(spark, "promotion"))
    return curated_lake.row_counts()


def _build_ingest_from_export(
    spark: SparkSession, data_dir: str, **others
) -> IngestService:
    source_path = table_path(data_dir, "sensor_messages")
    scratch_dir = new_scratch_path(spark, "ingest")
    settings = IngestSettings.under(
        scratch_dir, source_path, **{"starting_offsets": "earliest"} | others
    )
    return IngestService(spark, settings)


def _build_empty_topic_settings(spark: SparkSession, **others) -> IngestSettings:
    """Build settings with an empty source topic, for replaying an export incrementally."""
    scratch_dir = new_scratch_path(spark, "ingest")
    return IngestSettings.under(scratch_dir, f"{scratch_dir}/topic", **others)
