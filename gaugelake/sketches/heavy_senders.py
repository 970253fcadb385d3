"""Heavy-hitter detection for a topic's devices, using memory independent of fleet size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.operators.columns import with_struct_fields
from gaugelake.operators.parsing import decode
from gaugelake.sources.workspace import cached
from gaugelake.streaming.live_view import MaterializedView


class HeavyHitters(MaterializedView):
    """Track devices that sent more than ``min_share`` of the messages with a device ID.

    Maintains a Misra-Gries summary of ``counters`` rows, merged with each batch as in Agarwal et
    al., "Mergeable Summaries" (2012). For ``n`` messages, counts are never overestimated and are
    underestimated by at most ``n / (counters + 1)``, regardless of arrival order. There are no
    false negatives, and any false positive is within that error bound of the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_share: float = 0.005,
        counters: int = 2_000,
    ):
        super().__init__(spark, path)
        if min_share * counters < 1:
            raise ValueError(f"{counters} counters cannot track a share of {min_share}")
        self._min_share = min_share
        self._counters = counters
        # The row with a null device_id stores the exact total message count.
        self.summary = self._state_table(
            "summary", "device_id string, messages long", key=["device_id"]
        )

    def read(self) -> DataFrame:
        summary_df = self.summary.read()
        total = summary_df.filter(F.isnull("device_id")).agg(F.sum("messages")).scalar()
        senders_df = summary_df.filter(F.isnotnull("device_id")).select(
            "device_id",
            F.col("messages").alias("estimated_messages"),
            total.alias("total_messages"),
        )
        share_threshold = self._min_share - 1 / (self._counters + 1)
        return senders_df.filter(
            F.col("estimated_messages") > share_threshold * F.col("total_messages")
        )

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        parsed_df = with_struct_fields(
            decode(stream), F.from_json("raw_json", "device_id string")
        )
        senders_df = parsed_df.filter(F.col("device_id") != "").select("device_id")
        return [self._each_batch("heavy_senders", senders_df, self._update)]

    def _update(self, senders_df: DataFrame, batch_id: int) -> None:
        device_and_total_keys = F.explode(F.array("device_id", F.lit(None)))
        combined_df = self.summary.read(before=batch_id).union(
            senders_df.select(device_and_total_keys, F.lit(1))
        )
        counts_df = combined_df.groupBy("device_id").agg(
            F.sum("messages").alias("messages")
        )
        # Take the total, the counters and the top evicted device, whose count is the decrement.
        max_rows = self._counters + 2
        with cached(
            counts_df.orderBy(F.desc("messages"), "device_id").limit(max_rows)
        ) as top_df:
            row_count, min_count = top_df.agg(F.count("*"), F.min("messages")).first()
            decrement = F.when(F.isnull("device_id"), 0).otherwise(
                min_count if row_count == max_rows else 0
            )
            decremented_df = top_df.withColumn(
                "messages", F.col("messages") - decrement
            )
            self.summary.reset(batch_id, decremented_df.filter(F.col("messages") > 0))
