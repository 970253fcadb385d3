"""Commands that read or write a topic. Streaming commands stop gracefully on Ctrl+C or SIGTERM."""

import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from gaugelake.cli.commands import add_command, positive
from gaugelake.functions.clock import SECOND
from gaugelake.functions.payloads import serialize_reading
from gaugelake.operators.generation import (
    join_value_ranges,
    build_default_device_types,
    generate_devices,
)
from gaugelake.schema import DEFAULT_TOPIC, READING_COLUMNS
from gaugelake.sketches.heavy_senders import HeavyHitters
from gaugelake.sources.folder_table import lake_table
from gaugelake.sources.topic import DEFAULT_PARTITIONS, open_topic
from gaugelake.streaming.alerts import AlertRecoveries, BaselineOutliers
from gaugelake.streaming.daily_totals import DailyTotals
from gaugelake.streaming.deduplication import DistinctReadings
from gaugelake.streaming.devices import LatestReadings, SilentDevices
from gaugelake.streaming.feed import Feed
from gaugelake.streaming.ingest import IngestService, get_resume_positions
from gaugelake.streaming.runner import DEFAULT_TRIGGER_INTERVAL, Schedule
from gaugelake.streaming.sessions import DeviceSessions
from gaugelake.streaming.settings import IngestSettings, SettingsError
from gaugelake.streaming.windows import RejectRateAlarm, WindowStats

_TOPIC_LOCATION_HELP = "kafka://host:port, or a folder of message files"
_VIEWS = {
    "alert-recoveries": AlertRecoveries,
    "baseline-outliers": BaselineOutliers,
    "daily-totals": DailyTotals,
    "distinct-readings": DistinctReadings,
    "heavy-senders": HeavyHitters,
    "latest-readings": LatestReadings,
    "reject-rate": RejectRateAlarm,
    "sessions": DeviceSessions,
    "silent-devices": SilentDevices,
    "window-stats": WindowStats,
}
# For views that compare their stream with a reference table, the option giving that table's path.
_REFERENCE_TABLE_OPTIONS = {BaselineOutliers: "history", SilentDevices: "devices"}

log = logging.getLogger(__name__)


def add_commands(subparsers) -> None:
    """Register the ``ingest``, ``feed``, ``publish`` and ``watch`` subcommands."""
    _add_ingest_command(subparsers)
    _add_feed_command(subparsers)
    publish_parser = add_command(
        subparsers,
        "publish",
        _publish,
        lake="what to send",
        target=_TOPIC_LOCATION_HELP,
    )
    _add_topic_options(publish_parser)
    _add_watch_command(subparsers)


def _add_ingest_command(subparsers) -> None:
    parser = add_command(
        subparsers,
        "ingest",
        _ingest,
        source=_TOPIC_LOCATION_HELP,
        lake_path="where accepted readings go",
        lake_checkpoint="the checkpoint of the lake's query",
        dead_letter_path="where rejected payloads go",
        dead_letter_checkpoint="the checkpoint of the dead letters' query",
    )
    _add_topic_options(parser)
    _add_schedule_options(parser)
    add = parser.add_argument
    add("--starting-offsets", default="latest", help="latest (the default) or earliest")
    add(
        "--saved-offsets",
        help="start after the committed batches in this batch_offsets table",
    )
    add("--rules", default="ingest", help="ingest (the default) or strict")
    add(
        "--optional-fields", action="store_true", help="also store firmware and battery"
    )
    add("--progress-path", help="record each batch in a table here")
    add(
        "--prepare-only",
        action="store_true",
        help="check all and settle the start, then end",
    )
    parser.set_defaults(check=lambda options: _build_ingest_settings(options).check())


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Route a topic's messages to a lake and a dead-letter table."""
    settings = _build_ingest_settings(options)
    start_offsets = None
    if options.saved_offsets:
        start_offsets = get_resume_positions(spark.read.parquet(options.saved_offsets))
    service = IngestService(spark, settings)
    if options.prepare_only:
        service.prepare(start_offsets)
        log.info("the queries will start from %s", service.saved_starts())
        return
    with _stop_on_signal() as stop_event:
        log.info("ingesting %s into %s", settings.topic, settings.lake_path)
        service.run(options.drain, stop_event, start_offsets)
    log.info("stopped")


def _build_ingest_settings(options: Namespace) -> IngestSettings:
    field_names = [field.name for field in fields(IngestSettings)]
    return IngestSettings(**{name: getattr(options, name) for name in field_names})


def _add_feed_command(subparsers) -> None:
    parser = add_command(
        subparsers,
        "feed",
        _feed,
        target=_TOPIC_LOCATION_HELP,
        checkpoint="where the feed keeps its place",
    )
    _add_topic_options(parser)
    add = parser.add_argument
    add("--rate", type=positive, default=1, help="readings per second (default: 1)")
    add(
        "--total",
        type=positive,
        help="send this many readings without pausing, then end",
    )
    add("--seed", type=int, default=0, help="the same seed gives the same values")
    add(
        "--fleet-size", type=positive, default=5, help="devices to make up (default: 5)"
    )
    add("--devices", help="send as the devices in this table instead")
    add("--device-types", help="take units and ranges from this table")


def _feed(spark: SparkSession, options: Namespace) -> None:
    """Publish synthetic readings to smoke-test or load-test ingestion."""
    devices = generate_devices(spark, options.fleet_size)
    device_types = build_default_device_types(spark)
    if options.devices:
        devices = spark.read.parquet(options.devices)
    if options.device_types:
        device_types = spark.read.parquet(options.device_types)
    interval_micros = max(1, SECOND // options.rate)
    feed = Feed(
        datetime.now(timezone.utc),
        options.rate,
        interval_micros,
        options.seed,
        options.total,
    )
    topic = open_topic(options.target, options.topic, options.partitions)
    with _stop_on_signal() as stop_event:
        schedule = Schedule("1 second", stop=stop_event)
        feed.publish(
            join_value_ranges(devices, device_types),
            topic,
            options.checkpoint,
            schedule,
        )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a lake's readings to a topic, for example to backfill a new consumer."""
    readings = lake_table(spark, options.lake).required().read().select(READING_COLUMNS)
    topic = open_topic(options.target, options.topic, options.partitions)
    topic.publish(readings, serialize_reading())


def _add_watch_command(subparsers) -> None:
    parser = add_command(
        subparsers,
        "watch",
        _watch,
        source=f"{_TOPIC_LOCATION_HELP}; for daily-totals, a lake",
        path="where the view keeps its tables and checkpoints",
    )
    parser.add_argument("view", choices=_VIEWS)
    _add_topic_options(parser)
    _add_schedule_options(parser)
    parser.add_argument(
        "--history", help="for baseline-outliers: the lake to learn from"
    )
    parser.add_argument(
        "--devices", help="for silent-devices: the table of registered devices"
    )
    parser.set_defaults(check=_validate_watch_options)


def _validate_watch_options(options: Namespace) -> None:
    required_option = _REFERENCE_TABLE_OPTIONS.get(_VIEWS[options.view])
    if required_option and not getattr(options, required_option):
        raise SettingsError([f"{options.view} needs --{required_option}"])


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live view from a stream and show its first rows on shutdown."""
    view_cls = _VIEWS[options.view]
    if view_cls in _REFERENCE_TABLE_OPTIONS:
        view = view_cls(
            spark,
            options.path,
            spark.read.parquet(getattr(options, _REFERENCE_TABLE_OPTIONS[view_cls])),
        )
    else:
        view = view_cls(spark, options.path)
    if view_cls is DailyTotals:
        stream = lake_table(spark, options.source).read_stream(options.batch_limit)
    else:
        topic = open_topic(
            options.source, options.topic, options.partitions, options.batch_limit
        )
        stream = topic.read_stream(spark)
    with _stop_on_signal() as stop_event:
        view.run(stream, Schedule(options.trigger_interval, options.drain, stop_event))
    view.read().show(truncate=False)


def _add_topic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="its name (default: %(default)s)"
    )
    parser.add_argument(
        "--partitions",
        type=positive,
        default=DEFAULT_PARTITIONS,
        help="how many the topic has (default: %(default)s)",
    )


def _add_schedule_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--trigger-interval",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="default: %(default)s",
    )
    add(
        "--batch-limit", type=positive, help="the most messages, or files, in one batch"
    )
    add("--drain", action="store_true", help="work through what is there now, then end")


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()

    # Set the event from another thread to avoid a deadlock: signal handlers interrupt the main
    # thread, which may already hold the event's lock.
    def request_stop(*_) -> None:
        threading.Thread(target=stop_event.set).start()

    stop_signals = signal.SIGINT, signal.SIGTERM
    previous_handlers = {
        signum: signal.signal(signum, request_stop) for signum in stop_signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
