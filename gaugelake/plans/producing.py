"""Jobs that generate and publish readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_midnight
from gaugelake.functions.payloads import serialize_reading
from gaugelake.operators.generation import fleet_readings, join_value_ranges
from gaugelake.operators.parsing import parse_messages
from gaugelake.plans.inputs import read_repartitioned_table
from gaugelake.schema import MEASUREMENT_COLUMNS, READING_COLUMNS, SERIES_KEY
from gaugelake.sources.tables import read_tables
from gaugelake.sources.topic import FileTopic
from gaugelake.sources.workspace import new_scratch_path
from gaugelake.streaming.feed import Feed
from gaugelake.streaming.ingest import IngestService
from gaugelake.streaming.runner import Schedule
from gaugelake.streaming.settings import IngestSettings

FEED_START = utc_midnight(2026, 4, 1)
READINGS_PER_DEVICE = 100


def generate_fleet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 100 valid readings at one-minute intervals for each registered device."""
    devices, device_types = read_tables(spark, data_dir, "devices", "device_types")
    return fleet_readings(devices, device_types, READINGS_PER_DEVICE, FEED_START)


def generate_and_publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-test ingestion: publish a synthetic feed, ingest it, and return the lake."""
    fleet_df = join_value_ranges(
        *read_tables(spark, data_dir, "devices", "device_types")
    )
    scratch_dir = new_scratch_path(spark, "load-test")
    settings = IngestSettings.under(
        scratch_dir, f"{scratch_dir}/topic", starting_offsets="earliest"
    )
    service = IngestService(spark, settings)
    if total_rows := READINGS_PER_DEVICE * fleet_df.count():
        feed = Feed(FEED_START, rows_per_batch=total_rows // 2, total=total_rows)
        feed.publish(
            fleet_df, service.topic, f"{scratch_dir}/checkpoints/feed", Schedule()
        )
        service.run(drain=True)
    if not service.dead_letters.read().isEmpty():
        raise RuntimeError(
            f"generated readings were rejected; see {settings.dead_letter_path}"
        )
    return service.lake.read().select("event_time", *SERIES_KEY, *MEASUREMENT_COLUMNS)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake's readings to a topic, then consume and return the parsed messages."""
    topic = FileTopic(new_scratch_path(spark, "topic"))
    topic.publish(
        read_repartitioned_table(spark, data_dir, "lake_readings").select(
            READING_COLUMNS
        ),
        serialize_reading(),
    )
    consumed_df = parse_messages(topic.read(spark))
    return consumed_df.select(
        "topic", F.col("raw_json").alias("payload"), *READING_COLUMNS
    )
