"""Alert episodes and availability derived from device-reported statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import DAY, HOUR, date_of_day, floor_div
from gaugelake.functions.readings import is_alert, is_usable
from gaugelake.operators.runs import RunSpec
from gaugelake.operators.scans import lead
from gaugelake.operators.slices import Slices
from gaugelake.schema import SERIES_KEY, STATUSES
from gaugelake.series.instants import event_time_micros, select_status_severities


def find_alert_episodes(readings: DataFrame, max_gap: int = 6 * HOUR) -> DataFrame:
    """Return one row per run of a series' consecutive alert timestamps at most ``max_gap`` apart.

    ``cleared_at`` is the next timestamp if it has no alert. It is null if the alerts continue after
    a longer gap or there are no later readings.
    """
    alert_value = F.when(is_alert() & is_usable(), F.col("value")).alias("peak")
    flagged_df = readings.select(
        *SERIES_KEY, event_time_micros(), is_alert().alias("alerting"), alert_value
    )
    slices = Slices(flagged_df, SERIES_KEY, "micros")
    points_df = slices.points(
        F.max("alerting").alias("alerting"), F.max("peak").alias("peak_value")
    )
    episode_spec = RunSpec(
        "alerting", max_gap, only=F.col("alerting"), peaks=["peak_value"]
    )
    return episode_spec.find(slices, points_df).select(
        *SERIES_KEY,
        F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("last_alert_at"),
        F.col("point_count").alias("instant_count"),
        "peak_value",
        F.when(~F.col("next_value"), F.timestamp_micros("next_start")).alias(
            "cleared_at"
        ),
    )


def time_in_status(readings: DataFrame, max_hold: int = 6 * HOUR) -> DataFrame:
    """Compute the microseconds each device spent in each status per UTC day.

    The most severe status at each timestamp is carried forward to the next timestamp, for at most
    ``max_hold``. The rest of the day is reported as unknown.
    """
    slices = Slices(select_status_severities(readings), ["device_id"], "micros")
    points_df = slices.points(F.max("severity").alias("severity"))
    start, end = F.col("micros"), F.col("end")
    intervals_df = slices.scan(points_df, like=slices.rows, next_micros=lead("micros"))
    intervals_df = intervals_df.withColumn(
        "end", F.least("next_micros", start + max_hold)
    )
    daily_intervals_df = intervals_df.withColumn(
        "day_number",
        F.explode(F.sequence(floor_div(start, DAY), floor_div(end - 1, DAY))),
    )
    day_start = F.col("day_number") * DAY
    duration = F.least(end, day_start + DAY) - F.greatest(start, day_start)
    status_durations = {
        f"{status.lower()}_us": F.when(F.col("severity") == level, duration).otherwise(
            0
        )
        for level, status in enumerate(STATUSES)
    }
    daily_totals_df = slices.folded(
        daily_intervals_df,
        F.sum,
        {**status_durations, "held": duration},
        also_by=["day_number"],
    )
    return daily_totals_df.select(
        "device_id",
        date_of_day(F.col("day_number")).alias("day"),
        *status_durations,
        (DAY - F.col("held")).alias("unknown_us"),
    )
