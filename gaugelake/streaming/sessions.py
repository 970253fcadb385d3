"""Sessionize device messages by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.clock import HOUR, micros_between, period_index
from gaugelake.functions.readings import is_alert
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.sources.workspace import cached
from gaugelake.streaming.live_view import MaterializedView


class DeviceSessions(MaterializedView):
    """One row per session: a device's consecutive accepted messages at most ``max_gap`` apart.

    The table includes open sessions. Later batches extend them, and a late message can merge two
    sessions. Spark's ``session_window`` only emits a session after the watermark has closed it.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap: int = 6 * HOUR):
        super().__init__(spark, path)
        self._max_gap = max_gap
        # Including the session end in the key enables predicate pushdown for open-session lookups.
        self._sessions = self._state_table(
            "sessions",
            "device_id string, session_start timestamp, last_sent timestamp, "
            "message_count long, alert_count long",
            key=["device_id", "last_sent"],
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        messages_df = parse_accepted_messages(stream_df).select(
            "device_id", "msg_timestamp", "status"
        )
        return [self._each_batch("device_sessions", messages_df, self._update)]

    def _update(self, messages_df: DataFrame, batch_id: int) -> None:
        with cached(self._fragments(messages_df)) as partial_sessions_df:
            min_start = partial_sessions_df.agg(
                F.min(F.unix_micros("session_start"))
            ).first()[0]
            if min_start is None:
                return
            open_sessions_df = (
                self._sessions.read(before=batch_id)
                .filter(
                    F.col("last_sent")
                    >= F.timestamp_micros(F.lit(min_start - self._max_gap))
                )
                .join(partial_sessions_df, "device_id", "semi")
            )
            merged_df = self._merged(partial_sessions_df.unionByName(open_sessions_df))
            self._sessions.upsert(batch_id, merged_df, removed=open_sessions_df)

    def _fragments(self, messages_df: DataFrame) -> DataFrame:
        """Pre-aggregate messages into one partial session per device and time bucket.

        Buckets are ``max_gap`` long, so a device's messages in one bucket always share a session.
        """
        period = period_index("msg_timestamp", self._max_gap).alias("period")
        partial_sessions_df = messages_df.groupBy("device_id", period).agg(
            F.min("msg_timestamp").alias("session_start"),
            F.max("msg_timestamp").alias("last_sent"),
            F.count("*").alias("message_count"),
            F.count_if(is_alert()).alias("alert_count"),
        )
        return partial_sessions_df.drop("period")

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("device_id").orderBy("session_start")
        prev_end = F.max("last_sent").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = micros_between(prev_end, "session_start") > self._max_gap
        return (
            sessions_df.withColumn("is_break", is_new_session)
            .withColumn("session", F.count_if("is_break").over(window_spec))
            .groupBy("device_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("last_sent").alias("last_sent"),
                F.sum("message_count").alias("message_count"),
                F.sum("alert_count").alias("alert_count"),
            )
        )
