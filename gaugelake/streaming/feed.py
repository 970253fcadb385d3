"""An unbounded feed of valid synthetic readings, published to a topic to load-test ingestion."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.clock import MILLISECOND
from gaugelake.functions.draws import seeded_randint
from gaugelake.functions.payloads import serialize_reading
from gaugelake.operators.generation import generate_readings
from gaugelake.operators.numbering import with_row_index
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.stream_logs import Checkpoint
from gaugelake.sources.topic import Topic
from gaugelake.sources.workspace import materialize
from gaugelake.streaming.runner import Schedule, run_queries

_ROWS_PER_CORE = 10_000_000


@dataclass(frozen=True)
class Feed:
    """A deterministic generator of synthetic readings.

    Reading ``n`` comes from a uniformly sampled device, ``n`` intervals after ``start``. It depends
    only on ``n``, the seed and the fleet, so batch sizes and restarts do not affect the output.
    If ``total`` is set, the feed ends after that many readings.
    """

    start: datetime
    rows_per_batch: int
    interval: int = MILLISECOND
    seed: int = 0
    total: int | None = None

    def stream(self, fleet: DataFrame) -> DataFrame:
        """Stream readings with a sequence ``number``, for a fleet from ``join_value_ranges``."""
        indexed_fleet = materialize(with_row_index(fleet.orderBy("device_id"), "place"))
        fleet_size = indexed_fleet.count()
        if not fleet_size:
            raise ValueError("the fleet has no device of a known type")
        rate_stream = (
            fleet.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", self.rows_per_batch)
            .load()
            .select(F.col("value").alias("number"))
        )
        if self.total is not None:
            rate_stream = rate_stream.filter(F.col("number") < self.total)
        assignments = rate_stream.withColumn(
            "place", seeded_randint(fleet_size, self.seed, "device", "number")
        )
        sampled_devices = assignments.join(indexed_fleet, "place")
        return generate_readings(
            sampled_devices, self.start, self.interval, self.seed, "number"
        )

    def publish(
        self, fleet: DataFrame, topic: Topic, checkpoint: str, schedule: Schedule
    ) -> None:
        """Publish one batch per trigger or, if ``total`` is set, all remaining readings at once.

        An existing checkpoint resumes with its original feed settings. Only ``total`` can change.
        """
        spark = fleet.sparkSession
        feed = self._as_first_started(spark, checkpoint)

        def run_feed(rows_per_batch: int, run_schedule: Schedule) -> None:
            readings = replace(feed, rows_per_batch=rows_per_batch).stream(fleet)
            writer = topic.stream_writer(readings, serialize_reading(), F.col("number"))
            named_writer = writer.option("checkpointLocation", checkpoint).queryName(
                "sensor_feed"
            )
            run_queries(spark, [named_writer], run_schedule)

        def get_published_count() -> int:
            checkpoint_log = Checkpoint(spark, checkpoint)
            batch_ids = checkpoint_log.committed_batches()
            return checkpoint_log.position(batch_ids[-1])["offset"] if batch_ids else 0

        if feed.total is None:
            run_feed(feed.rows_per_batch, schedule)
            return
        # The rate source is unbounded, so each run in drain mode reads exactly one batch.
        while (
            remaining := feed.total - get_published_count()
        ) > 0 and not schedule.stop.is_set():
            max_batch_size = _ROWS_PER_CORE * spark.sparkContext.defaultParallelism
            run_feed(min(remaining, max_batch_size), replace(schedule, drain=True))

    def _as_first_started(self, spark: SparkSession, checkpoint: str) -> "Feed":
        config_file = HadoopPath(spark, checkpoint) / "feed.json"
        if not config_file.exists():
            config_file.write_json(asdict(self) | {"start": self.start.isoformat()})
        saved_config = config_file.read_json()
        saved_config.update(
            start=datetime.fromisoformat(saved_config["start"]), total=self.total
        )
        return Feed(**saved_config)
