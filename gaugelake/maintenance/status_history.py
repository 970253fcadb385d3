"""Maintain each device's status periods as an SCD Type 2 table that accepts late-arriving readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.functions.clock import DAY, date_of_day, floor_div, floor_to_multiple
from gaugelake.functions.readings import severity, severity_to_status
from gaugelake.operators.runs import RunSpec
from gaugelake.operators.slices import Slices
from gaugelake.operators.tasks import BYTES_PER_ROW, size_shuffles_for
from gaugelake.schema import STATUSES
from gaugelake.series.instants import select_status_severities
from gaugelake.sources.folder_table import PartitionedTable, new_change_id
from gaugelake.sources.state_table import StateTable
from gaugelake.sources.workspace import materialize, release

_PERIOD_SCHEMA = (
    "device_id string, valid_from timestamp, valid_to timestamp, status string"
)
_MARK_COLUMNS = ["device_id", "micros", "severity"]
_MARK_SCHEMA = "device_id string, micros long, severity int"
_DEVICE_DAY_KEY = ["device_id", "event_date"]

# Sentinel severity that closes a range of rebuilt periods. Any real severity takes precedence.
_END_OF_RANGE = -1


class StatusHistory:
    """Status history with one row per run of equal status, valid until the device's next run.

    A late alert inside an OK period splits it at the next OK reading, which cannot be derived from
    the periods alone. Each distinct timestamp and severity is therefore stored as a *mark*,
    partitioned by date. Each merge also indexes its first new mark per device and day, so the next
    mark after a day can be found without scanning later partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        def get_marks_table(
            name: str, partition_column: str, partition_type: str
        ) -> PartitionedTable:
            schema = StructType.fromDDL(
                f"{_MARK_SCHEMA}, {partition_column} {partition_type}"
            )
            return PartitionedTable(spark, f"{path}/{name}", schema, [partition_column])

        self._marks = get_marks_table("marks", "event_date", "date")
        self._firsts = get_marks_table("first_marks", "version", "int")
        self._periods = StateTable(
            spark, f"{path}/periods", _PERIOD_SCHEMA, ["device_id", "valid_from"]
        )

    def read(self) -> DataFrame:
        """Return all periods. Each device's latest period has a null ``valid_to``."""
        return self._periods.read()

    def merge(self, readings: DataFrame) -> None:
        """Merge readings, scanning only their days' marks and rebuilding only the affected periods.

        The merge is idempotent, and an interrupted merge is completed by the next one.
        """
        self._marks.finish_pending_change()
        event_date = date_of_day(floor_div(F.col("micros"), DAY))
        incoming = materialize(
            select_status_severities(readings).withColumn("event_date", event_date)
        )
        slices = Slices(incoming, ["device_id"], "micros")
        _, stored_bytes = self._marks.root.usage()
        estimated_rows = slices.row_count + stored_bytes / BYTES_PER_ROW
        with size_shuffles_for(incoming.sparkSession, estimated_rows):
            version = len(self._firsts.root.glob("version=*"))
            for pending_version in range(self._periods.next_version(), version):
                self._rebuild(pending_version)
            distinct_marks = slices.points(also_by=["severity", "event_date"]).select(
                incoming.columns
            )
            if version:
                self._extend(version, distinct_marks, incoming)
            elif slices.row_count or not incoming.isEmpty():
                self._add_marks(version, distinct_marks, like=incoming)
                self._periods.reset(version, build_status_periods(incoming, slices))
        release(incoming)

    def _extend(
        self, version: int, distinct_marks: DataFrame, incoming: DataFrame
    ) -> None:
        """Merge the marks that are not stored yet.

        Existing marks for the incoming devices and days are read once. They are used to identify
        new marks, and are the only stored marks that the rebuild needs.
        """
        device_days = materialize(incoming.select(_DEVICE_DAY_KEY).distinct())
        existing_marks = materialize(
            self._marks.read_days_of(device_days).join(
                device_days, _DEVICE_DAY_KEY, "semi"
            )
        )
        new_marks = materialize(
            distinct_marks.join(existing_marks, _MARK_COLUMNS, "anti")
        )
        if not new_marks.isEmpty():
            self._add_marks(version, new_marks, like=new_marks)
            self._rebuild(version, existing_marks, new_marks)
        release(device_days, existing_marks, new_marks)

    def _add_marks(self, version: int, new_marks: DataFrame, like: DataFrame) -> None:
        """Append new marks. Each day's first mark comes from ``like``, which may have duplicates."""
        first_marks = like.groupBy(_DEVICE_DAY_KEY).agg(_earliest_mark_without_sort())
        index_rows = first_marks.select(
            "device_id", "first.*", F.lit(version).alias("version")
        )
        self._marks.append(new_marks, new_change_id(), [(self._firsts, index_rows)])

    def _rebuild(
        self,
        version: int,
        existing_marks: DataFrame | None = None,
        new_marks: DataFrame | None = None,
    ) -> None:
        """Update the periods with all marks from ``version`` onwards.

        Marks for the affected days are read from the table, unless ``existing_marks`` and
        ``new_marks`` are provided.
        """
        if version == 0:
            self._periods.reset(
                version, build_status_periods(self._marks.read().select(_MARK_COLUMNS))
            )
            return
        changed_ranges = materialize(_find_changed_ranges(self._firsts.read(), version))
        start = F.unix_micros("valid_from")
        end = F.unix_micros("valid_to")

        def overlaps_period(time_range: Column) -> Column:
            is_disjoint = (end < time_range["day_start"]) | (
                start > time_range["next_mark"]["micros"]
            )
            return ~is_disjoint.eqNullSafe(True)

        candidates = self._periods.read().join(changed_ranges, "device_id")
        stale_periods = materialize(
            candidates.filter(F.exists("stretches", overlaps_period)).drop("stretches")
        )
        device_days = changed_ranges.select("device_id", F.inline("stretches"))
        device_days = device_days.withColumn(
            "event_date", date_of_day(floor_div(F.col("day_start"), DAY))
        )
        stored_marks = (
            self._marks.read_days_of(device_days)
            if existing_marks is None
            else existing_marks
        )
        marks = materialize(
            stored_marks.join(device_days, _DEVICE_DAY_KEY, "semi")
            .select(_MARK_COLUMNS)
            .union(device_days.select("device_id", "next_mark.*"))
            .union(stale_periods.select("device_id", start, severity()))
            .union(stale_periods.select("device_id", end, F.lit(_END_OF_RANGE)))
            .dropna()
        )
        if new_marks is not None:
            marks = marks.union(new_marks.select(_MARK_COLUMNS).dropna())
        rebuilt_periods = build_status_periods(marks).dropna(subset="status")
        self._periods.upsert(version, rebuilt_periods, removed=stale_periods)


def build_status_periods(marks: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Build status periods from the output of ``select_status_severities``.

    The highest severity at each timestamp is used. Pass precomputed ``slices`` of the marks by
    device and time to avoid a scan.
    """
    slices = slices or Slices(marks, ["device_id"], "micros")
    max_severities = slices.points(F.max("severity").alias("severity"))
    periods = RunSpec("severity").find(slices, max_severities)
    return periods.select(
        "device_id",
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros("next_start").alias("valid_to"),
        severity_to_status(F.col("severity")).alias("status"),
    )


def _find_changed_ranges(first_marks: DataFrame, version: int) -> DataFrame:
    """Return, per device, the start of each day changed from ``version`` on and the next day's mark."""
    is_new = F.col("version") >= version
    affected_device_marks = first_marks.join(
        first_marks.filter(is_new).select("device_id"), "device_id", "semi"
    )
    device_days = affected_device_marks.groupBy(
        "device_id", floor_to_multiple(F.col("micros"), DAY).alias("day_start")
    ).agg(_earliest_mark(), F.bool_or(is_new).alias("is_new"))
    next_mark = F.lead("first").over(
        Window.partitionBy("device_id").orderBy("day_start")
    )
    changed_days = device_days.withColumn("next_mark", next_mark).filter("is_new")
    daily_ranges = F.collect_list(F.struct("day_start", "next_mark"))
    return changed_days.groupBy("device_id").agg(daily_ranges.alias("stretches"))


def _earliest_mark() -> Column:
    """Return the earliest mark in a group, breaking ties by highest severity."""
    sort_key = F.struct("micros", -F.col("severity"))
    return F.min_by(F.struct("micros", "severity"), sort_key).alias("first")


def _earliest_mark_without_sort() -> Column:
    """Compute ``_earliest_mark`` from numeric minima to avoid a sort-based aggregation."""

    def get_min_micros(level: int) -> Column:
        return F.min(F.when(F.col("severity") == level, F.col("micros")))

    levels = range(len(STATUSES))
    first_micros = F.least(*map(get_min_micros, levels))
    max_severity = F.greatest(
        *[F.when(get_min_micros(level) == first_micros, level) for level in levels]
    )
    return F.struct(first_micros.alias("micros"), max_severity.alias("severity")).alias(
        "first"
    )
