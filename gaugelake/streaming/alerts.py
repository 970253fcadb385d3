"""Materialized views over individual readings: alert recoveries and z-score outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.clock import HOUR, floor_div, utc_date
from gaugelake.functions.readings import is_alert, is_usable
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.operators.scans import GroupOrdering, agg_after
from gaugelake.schema import SERIES_KEY
from gaugelake.sources.tables import write_part, list_completed_parts
from gaugelake.streaming.live_view import MaterializedView, upsert_aggregates


class AlertRecoveries(MaterializedView):
    """Match each alert to the device's next OK reading, if one occurs within ``max_wait``.

    Alerts and OK readings can arrive out of order and arbitrarily late, so the event times of both
    are kept in streaming state, keyed by device and time slot (a bucket of width ``slot``). Each
    event time is stored only in its own slot. An alert is recorded as a *wait*: a lookup of the
    next OK in that slot. In each later slot within ``max_wait``, all alerts from the same slot
    share one wait, timestamped at the start of their slot. The state table stores each wait with
    its matching OK.

    A batch reads and updates only the slots affected by its readings. For devices that send
    hundreds of readings per second, choose a shorter slot before the first run.
    """

    _remembers_history = True

    def __init__(
        self, spark: SparkSession, path: str, max_wait: int = 6 * HOUR, slot: int = HOUR
    ):
        super().__init__(spark, path)
        if (self.root / "tables" / "alerts").exists():
            raise ValueError(
                f"{self.root} has an earlier layout; build the view on a new path"
            )
        self._max_wait = max_wait
        self._slot = slot
        self._waits = self._state_table(
            "waits",
            "device_id string, slot long, since long, next_ok long",
            key=["device_id", "slot", "since"],
        )

    def read(self) -> DataFrame:
        partition_cols = ["device_id", "alert_slot"]
        waits = self._waits.read().withColumn(
            "alert_slot", floor_div(F.col("since"), self._slot)
        )
        # Use the same parallelism as a batch. AQE would coalesce the partitions into larger sorts.
        waits = waits.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), *partition_cols
        )
        is_shared = F.col("slot") > F.col("alert_slot")
        later_slot_ok = F.min(F.when(is_shared, F.col("next_ok"))).over(
            Window.partitionBy(partition_cols)
        )
        alerts = waits.withColumn(
            "next_ok", F.coalesce("next_ok", later_slot_ok)
        ).filter(~is_shared)
        recovery_us = F.col("next_ok") - F.col("since")
        is_recovered = recovery_us <= self._max_wait
        return alerts.select(
            "device_id",
            F.timestamp_micros("since").alias("alert_time"),
            F.when(is_recovered, F.timestamp_micros("next_ok")).alias("recovered_at"),
            F.when(is_recovered, recovery_us).alias("recovery_us"),
        )

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        readings = parse_accepted_messages(stream).filter(
            F.col("status").isin("OK", "ALERT")
        )
        event_us = F.unix_micros("event_time")
        event_slot = floor_div(event_us, self._slot)
        last_slot = floor_div(
            event_us + F.when(is_alert(), self._max_wait).otherwise(0), self._slot
        )
        wait_start = F.when(F.col("slot") == event_slot, event_us).otherwise(
            event_slot * self._slot
        )
        slots = (
            readings.withColumn("slot", F.explode(F.sequence(event_slot, last_slot)))
            .groupBy("device_id", "slot")
            .agg(
                F.collect_set(F.when(is_alert(), wait_start)).alias("waits"),
                F.collect_set(F.when(~is_alert(), event_us)).alias("oks"),
            )
        )
        return [self._each_batch("alert_recoveries", slots, self._update)]

    def _update(self, slots: DataFrame, batch_id: int) -> None:
        upsert_aggregates(self._waits, self._recoveries(slots), batch_id)

    def _recoveries(self, slots: DataFrame) -> DataFrame:
        """Match each wait to the next OK in its slot, omitting shared waits with no match yet."""
        slot_start = F.col("slot") * self._slot
        has_alert_in_slot = F.array_max("waits") >= slot_start
        ok_times = F.when(has_alert_in_slot, F.col("oks")).otherwise(
            F.array(F.array_min("oks"))
        )
        should_emit = (F.size("waits") > 0) & (has_alert_in_slot | (F.size("oks") > 0))
        events = slots.filter(should_emit).select(
            "device_id",
            "slot",
            F.size("waits").alias("wait_count"),
            F.posexplode(F.concat("waits", ok_times)).alias("place", "micros"),
        )
        is_ok = F.col("place") >= F.col("wait_count")
        next_ok = agg_after(F.min, F.when(is_ok, F.col("micros")))
        slot_ordering = GroupOrdering(["device_id", "slot"], "micros")
        waits = events.withColumn("next_ok", next_ok.within(slot_ordering)).filter(
            ~is_ok
        )
        return waits.select(
            "device_id", "slot", F.col("micros").alias("since"), "next_ok"
        )


class BaselineOutliers(MaterializedView):
    """Detect incoming readings more than ``max_z`` standard deviations from their series' baseline.

    Baselines are computed from ``history`` on the first run and never updated, so scores are
    stable across restarts and a drifting device cannot shift its own baseline.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        max_z: float = 3.0,
        min_history: int = 30,
    ):
        super().__init__(spark, path)
        self._history = history
        self._max_z = max_z
        self._min_history = min_history
        self._outliers = self._daily_table(
            "outliers",
            "msg_partition long, msg_offset long, device_id string, device_type string, "
            "event_time timestamp, value double, baseline_mean double, z_score double, "
            "sent_date date",
        )

    def read(self) -> DataFrame:
        return self._outliers.read().drop("sent_date")

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        if "baselines" not in list_completed_parts(self.root):
            write_part(self._baselines(), self.root, "baselines")
        baselines = self.spark.read.parquet(
            list_completed_parts(self.root)["baselines"]
        )
        z_score = F.try_divide(
            F.col("value") - F.col("baseline_mean"), "baseline_stddev"
        )
        outliers = (
            parse_accepted_messages(stream)
            .filter(is_usable())
            .join(baselines, SERIES_KEY)
            .withColumns({"z_score": z_score, "sent_date": utc_date("msg_timestamp")})
            .filter(F.abs("z_score") > self._max_z)
        )
        return [self._appending("baseline_outliers", outliers, self._outliers)]

    def _baselines(self) -> DataFrame:
        is_valid_baseline = (F.count("*") >= self._min_history) & (
            F.min("value") < F.max("value")
        )
        by_series = self._history.filter(is_usable()).groupBy(SERIES_KEY)
        baselines = by_series.agg(
            F.avg("value").alias("baseline_mean"),
            F.stddev_samp("value").alias("baseline_stddev"),
            is_valid_baseline.alias("is_telling"),
        )
        return baselines.filter("is_telling").drop("is_telling")
