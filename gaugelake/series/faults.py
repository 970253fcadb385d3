"""Sensor fault detection: reporting gaps, stuck values and drift."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import DAY, HOUR, MINUTE, to_epoch_micros, period_index
from gaugelake.operators.joins import materialize_lookup
from gaugelake.operators.percentiles import compute_exact_percentiles
from gaugelake.operators.periods import find_plausible_period
from gaugelake.operators.runs import RunSpec
from gaugelake.operators.scans import lead, lag, up_to
from gaugelake.operators.slices import Slices
from gaugelake.operators.tasks import size_shuffles_for
from gaugelake.schema import SERIES_KEY
from gaugelake.series.instants import event_time_micros, select_usable_values
from gaugelake.sources.workspace import materialize


def reporting_gaps(
    readings: DataFrame, factor: int = 3, min_gap: int = 10 * MINUTE
) -> DataFrame:
    """Find gaps longer than both ``min_gap`` and ``factor`` times the device's median interval."""
    slices = Slices(
        readings.select("device_id", event_time_micros()), ["device_id"], "micros"
    )
    lagged_df = slices.scan(slices.points(), like=slices.rows, start=lag("micros"))
    duration = F.col("micros") - F.col("start")
    gap_start = F.when(duration > min_gap, F.col("start")).alias("start")
    intervals_df = materialize(
        lagged_df.select("device_id", gap_start, duration.alias("gap_us"))
    )
    medians_df = materialize_lookup(
        compute_exact_percentiles(
            intervals_df, ["device_id"], "gap_us", {"usual_us": 50}
        )
    )
    gaps_df = intervals_df.filter(F.col("gap_us") > min_gap).join(
        medians_df, "device_id"
    )
    return gaps_df.filter(F.col("gap_us") > factor * F.col("usual_us")).select(
        "device_id",
        F.timestamp_micros("start").alias("gap_start"),
        F.timestamp_micros(F.col("start") + F.col("gap_us")).alias("gap_end"),
        "gap_us",
        "usual_us",
    )


def fleet_outages(
    readings: DataFrame, factor: int = 2, min_devices: int = 10
) -> DataFrame:
    """Find periods, to the minute, when silent devices exceed ``factor`` times the baseline count.

    These indicate a gateway, network or ingestion failure rather than sensor faults. Only readings
    within the range from ``find_plausible_period`` are used. A device is in service from its first
    reading to its last, and silent during its ``reporting_gaps``, regardless of their duration. The
    baseline is the median over all minutes in which at least ``min_devices`` were in service and
    most of them were reporting.
    """
    start_day, end_day = find_plausible_period(
        readings, period_index("event_time", DAY)
    )
    in_range_df = readings.filter(
        event_time_micros().between(start_day * DAY, (end_day + 1) * DAY - 1)
    )
    service_periods_df = in_range_df.groupBy("device_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    deltas_df = (
        _steps(reporting_gaps(in_range_df), "gap_start", "gap_end", "fell_silent")
        .unionByName(
            _steps(service_periods_df, "first", "last", "joined"),
            allowMissingColumns=True,
        )
        .groupBy(F.lit("all").alias("fleet"), "minute")
        .agg(F.sum("fell_silent").alias("fell_silent"), F.sum("joined").alias("joined"))
    )
    with size_shuffles_for(readings.sparkSession, readings.count()):
        deltas_df = materialize(deltas_df.fillna(0))
    slices = Slices(deltas_df, ["fleet"], "minute")
    device_counts_df = materialize(
        slices.scan(
            slices.rows,
            silent=up_to(F.sum, "fell_silent"),
            serving=up_to(F.sum, "joined"),
            next_minute=lead("minute"),
        )
    )
    baseline = _median_silent_count(device_counts_df, min_devices)
    is_down = (F.col("silent") >= min_devices) & (F.col("silent") > factor * baseline)
    outage_spec = RunSpec("is_down", only=F.col("is_down"), peaks=["silent"])
    return outage_spec.find(
        slices, device_counts_df.withColumn("is_down", is_down)
    ).select(
        F.timestamp_micros(F.col("start") * MINUTE).alias("outage_start"),
        F.timestamp_micros(F.col("next_start") * MINUTE).alias("outage_end"),
        F.col("silent").alias("peak_silent_devices"),
        F.lit(baseline).cast("long").alias("usual_silent_devices"),
    )


def stuck_runs(
    readings: DataFrame, min_points: int = 6, min_length: int = 3 * HOUR
) -> DataFrame:
    """Find runs in which a series reported a constant value. Duplicate readings count once."""
    slices = Slices(select_usable_values(readings), SERIES_KEY, "micros")
    runs_df = RunSpec("value", min_points=min_points).find(
        slices, slices.points(also_by=["value"])
    )
    return runs_df.filter(F.col("end") - F.col("start") >= min_length).select(
        *SERIES_KEY,
        F.timestamp_micros("start").alias("run_start"),
        F.timestamp_micros("end").alias("run_end"),
        "value",
        "point_count",
    )


def compute_drift_trends(
    readings: DataFrame, start: datetime, end: datetime, min_span: int = DAY
) -> DataFrame:
    """Compute the least-squares slope per day for each series spanning at least ``min_span``.

    Only event times in ``[start, end)`` are used, since a single reading from a reset clock would
    dominate the fit.
    """
    in_range_df = readings.filter(
        (F.col("event_time") >= start) & (F.col("event_time") < end)
    )
    elapsed_days = (F.col("micros") - to_epoch_micros(start)) / DAY
    slope = F.when(F.min("value") == F.max("value"), 0.0).otherwise(
        F.regr_slope("value", elapsed_days)
    )
    trends_df = (
        select_usable_values(in_range_df)
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("value").alias("mean_value"),
            slope.alias("slope_per_day"),
            (F.max("micros") - F.min("micros")).alias("span"),
        )
    )
    return trends_df.filter(F.col("span") >= min_span).drop("span")


def _steps(
    intervals_df: DataFrame, start_col: str, end_col: str, delta_col: str
) -> DataFrame:
    """Emit a +1 delta at each interval's start minute and a -1 delta at its end minute."""
    boundary_events = [
        F.struct(
            period_index(time_col, MINUTE).alias("minute"),
            F.lit(delta).alias(delta_col),
        )
        for time_col, delta in ((start_col, 1), (end_col, -1))
    ]
    return intervals_df.select(F.inline(F.array(boundary_events)))


def _median_silent_count(device_counts_df: DataFrame, min_devices: int) -> int:
    """Return the time-weighted lower median, sorting only one row per distinct silent count."""
    is_healthy = (F.col("serving") >= min_devices) & (
        2 * F.col("silent") < F.col("serving")
    )
    duration = F.sum(F.col("next_minute") - F.col("minute")).alias("length")
    durations_df = (
        device_counts_df.filter(is_healthy).groupBy("fleet", "silent").agg(duration)
    )
    window = Window.partitionBy("fleet")
    is_past_half = 2 * F.sum("length").over(window.orderBy("silent")) >= F.sum(
        "length"
    ).over(window)
    upper_half_df = durations_df.withColumn("is_past_half", is_past_half).filter(
        "is_past_half"
    )
    return upper_half_df.agg(F.min("silent")).first()[0] or 0
