"""Views of current device status. State is one row per device, regardless of message volume."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.clock import DAY, HOUR, micros_between
from gaugelake.functions.rules import is_accepted
from gaugelake.operators.parsing import parse_accepted_messages, parse_messages
from gaugelake.schema import MEASUREMENT_COLUMNS, MESSAGE_KEY
from gaugelake.streaming.live_view import MaterializedView, upsert_aggregates


class LatestReadings(MaterializedView):
    """The latest reading per device by event time, with ties going to the last message sent.

    Readings whose event time is more than ``max_lead`` after their message timestamp are ignored,
    since a single future-dated reading would mask all subsequent ones.
    """

    def __init__(self, spark: SparkSession, path: str, max_lead: int = DAY):
        super().__init__(spark, path)
        self._max_lead = max_lead
        self._latest = self._state_table(
            "latest_readings",
            "device_id string, device_type string, event_time timestamp, value double, "
            "unit string, status string, message_count long",
            key=["device_id"],
        )

    def read(self) -> DataFrame:
        return self._latest.read()

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        sortable_reading = F.struct(
            "event_time",
            "msg_timestamp",
            *MESSAGE_KEY,
            "device_type",
            *MEASUREMENT_COLUMNS
        )
        latest_readings = (
            parse_accepted_messages(stream)
            .filter(micros_between("msg_timestamp", "event_time") <= self._max_lead)
            .groupBy("device_id")
            .agg(
                F.max(sortable_reading).alias("newest"),
                F.count("*").alias("message_count"),
            )
            .select("device_id", "newest.*", "message_count")
        )
        upsert_batch = partial(upsert_aggregates, self._latest)
        return [self._each_batch("latest_readings", latest_readings, upsert_batch)]


class SilentDevices(MaterializedView):
    """Registered ``devices`` with no accepted message within the last ``max_silence``.

    Inactivity is measured against the latest message timestamp, including rejected messages, so a
    replay gives the same result as a live run and a topic-wide outage does not flag every device.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        devices: DataFrame,
        max_silence: int = 12 * HOUR,
    ):
        super().__init__(spark, path)
        self._devices = devices
        self._max_silence = max_silence
        self._heard = self._state_table(
            "last_heard", "device_id string, last_heard timestamp", key=["device_id"]
        )
        self._watch_list = self._state_table(
            "watch_list",
            "device_id string, device_type string, last_heard timestamp, silent_us long",
            key=["device_id"],
        )

    def read(self) -> DataFrame:
        return self._watch_list.read()

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        # Rejected messages get a null ID, so they advance the reference time but match no device.
        device_id = F.when(is_accepted(), F.col("device_id")).alias("device_id")
        max_timestamp = F.max("msg_timestamp").alias("last_heard")
        last_seen_df = parse_messages(stream).groupBy(device_id).agg(max_timestamp)
        return [self._each_batch("silent_devices", last_seen_df, self._update)]

    def _update(self, updates: DataFrame, batch_id: int) -> None:
        upsert_aggregates(self._heard, updates, batch_id)
        last_seen_df = self._heard.read()
        reference_time = last_seen_df.agg(F.max("last_heard")).scalar()
        activity_df = self._devices.join(last_seen_df, "device_id", "left").withColumn(
            "silent_us", micros_between("last_heard", reference_time)
        )
        is_silent = F.isnull("last_heard") | (F.col("silent_us") > self._max_silence)
        self._watch_list.reset(batch_id, activity_df.filter(is_silent))
