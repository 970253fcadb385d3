"""Windowed streaming aggregations. State is a few rows per window, regardless of input volume."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.clock import (
    HOUR,
    MINUTE,
    micros_between,
    period_start,
    utc_date,
)
from gaugelake.functions.readings import is_alert, is_usable
from gaugelake.functions.rules import is_accepted
from gaugelake.operators.parsing import parse_accepted_messages, parse_for_validation
from gaugelake.streaming.live_view import MaterializedView, upsert_aggregates


class WindowStats(MaterializedView):
    """Counts and value statistics per device type and event-time window.

    A reading whose event time differs from its message timestamp by more than ``tolerance`` does
    not reflect current conditions, so it is routed to the ``set_aside`` table instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: int = 5 * MINUTE,
        tolerance: int = HOUR,
    ):
        super().__init__(spark, path)
        self._window = window
        self._tolerance = tolerance
        self._stats = self._state_table(
            "window_stats",
            "window_start timestamp, device_type string, reading_count long, alert_count long, "
            "min_value double, max_value double, mean_value double",
            key=["window_start", "device_type"],
        )
        self.set_aside = self._daily_table(
            "set_aside",
            "msg_partition long, msg_offset long, msg_timestamp timestamp, device_id string, "
            "device_type string, event_time timestamp, value double, unit string, status string, "
            "sent_date date",
        )

    def read(self) -> DataFrame:
        return self._stats.read()

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        readings_df = parse_accepted_messages(stream_df)
        is_timely = (
            F.abs(micros_between("event_time", "msg_timestamp")) <= self._tolerance
        )
        usable_value = F.when(is_usable(), F.col("value"))
        stats_df = (
            readings_df.filter(is_timely)
            .groupBy(
                period_start("event_time", self._window).alias("window_start"),
                "device_type",
            )
            .agg(
                F.count("*").alias("reading_count"),
                F.count_if(is_alert()).alias("alert_count"),
                F.min(usable_value).alias("min_value"),
                F.max(usable_value).alias("max_value"),
                F.avg(usable_value).alias("mean_value"),
            )
        )
        untimely_df = readings_df.filter(~is_timely).withColumn(
            "sent_date", utc_date("msg_timestamp")
        )
        return [
            self._each_batch(
                "window_stats", stats_df, partial(upsert_aggregates, self._stats)
            ),
            self._appending("untimely_readings", untimely_df, self.set_aside),
        ]


class RejectRateAlarm(MaterializedView):
    """One-hour windows, sliding every 15 minutes, whose reject rate exceeds the threshold.

    Each batch upserts every affected window with its alarm flag, so an alarm fires immediately and
    clears if later messages in the window bring the reject rate back down.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_percent: int = 20,
        min_messages: int = 5,
    ):
        super().__init__(spark, path)
        self._max_percent = max_percent
        self._min_messages = min_messages
        self._windows = self._state_table(
            "alarms",
            "window_start timestamp, window_end timestamp, message_count long, "
            "rejected_count long, reject_rate double, is_alarm boolean",
            key=["window_start"],
        )

    def read(self) -> DataFrame:
        return self._windows.read().filter("is_alarm").drop("is_alarm")

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        accepted = (F.col("is_flawless") | is_accepted()).alias("accepted")
        validated_df = parse_for_validation(stream_df).select("msg_timestamp", accepted)
        total = F.count("*")
        rejected = F.count_if(~F.col("accepted"))
        is_alarm = (total >= self._min_messages) & (
            100 * rejected > self._max_percent * total
        )
        rates_df = (
            validated_df.groupBy(F.window("msg_timestamp", "1 hour", "15 minutes"))
            .agg(
                total.alias("message_count"),
                rejected.alias("rejected_count"),
                (rejected / total).alias("reject_rate"),
                is_alarm.alias("is_alarm"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        return [
            self._each_batch(
                "reject_rate", rates_df, partial(upsert_aggregates, self._windows)
            )
        ]
