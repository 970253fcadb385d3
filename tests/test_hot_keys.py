"""Tests that joins split a hot key holding a third of the rows when auto-broadcast is disabled."""

from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, MINUTE, to_epoch_micros, utc_date
from gaugelake.functions.payloads import serialize_reading
from gaugelake.maintenance.status_history import StatusHistory
from gaugelake.maintenance.unregistered import remove_unregistered
from gaugelake.operators.slices import SLICE_ROWS_SETTING
from gaugelake.series.faults import reporting_gaps
from gaugelake.series.smoothing import decayed_average
from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.topic import FileTopic
from gaugelake.sources.workspace import materialize
from gaugelake.streaming.alerts import BaselineOutliers
from tests.support import START

NUM_READINGS = 90_000

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "128",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    SLICE_ROWS_SETTING: "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def readings(spark):
    session = spark.newSession()
    for setting in LARGE_INPUT_CONF.items():
        session.conf.set(*setting)
    row_id = F.col("id")
    event_time = F.timestamp_micros(
        to_epoch_micros(START) + row_id * MINUTE + F.floor(row_id / 12) * HOUR
    )
    df = session.range(NUM_READINGS, numPartitions=8).select(
        F.when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 997).cast("string"))
        .alias("device_id"),
        F.lit("co2").alias("device_type"),
        F.rand(0).alias("value"),
        F.lit("ppm").alias("unit"),
        F.lit("OK").alias("status"),
        event_time.alias("event_time"),
        utc_date(event_time).alias("event_date"),
    )
    return materialize(df)


def last_plan_has_skew_join(spark, mentioning: str = "") -> bool:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    newest_first = map(executions.apply, reversed(range(executions.size())))
    plans = (execution.physicalPlanDescription() for execution in newest_first)
    return "skew=true" in next(plan for plan in plans if mentioning in plan)


def get_shuffle_rows_per_task(spark, first_stage_id: int) -> Iterator[int]:
    """Yield the shuffle records read by each task from ``first_stage_id`` onward.

    Uses task metrics because Spark does not record the final plan of a micro-batch.
    """
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        tasks = context.statusStore().taskList(stage_id, 0, NUM_READINGS)
        for task in map(tasks.apply, range(tasks.size())):
            yield task.taskMetrics().get().shuffleReadMetrics().recordsRead()


@pytest.mark.parametrize("analysis", [reporting_gaps, decayed_average])
def test_series_analyses_use_skew_join(spark, readings, analysis):
    materialize(analysis(readings))
    assert last_plan_has_skew_join(spark)


def test_remove_unregistered_uses_skew_join(spark, readings, tmp_path):
    lake, quarantine = (
        PartitionedTable(
            readings.sparkSession,
            f"{tmp_path}/{name}",
            readings.schema,
            ["device_type"],
        )
        for name in ("lake", "quarantine")
    )
    lake.create(readings)
    registered_df = materialize(
        readings.select("device_id").distinct().filter("device_id != '1'")
    )
    assert remove_unregistered(
        lake, registered_df, quarantine
    ) and last_plan_has_skew_join(spark)


def test_status_history_merge_uses_skew_join(spark, readings, tmp_path):
    status = F.when(F.col("value") < 0.5, "OK").otherwise("ALERT")
    compressed_time = F.timestamp_millis(F.unix_seconds("event_time"))
    flapping_df = readings.withColumns(
        {"status": status, "event_time": compressed_time}
    )
    history = StatusHistory(readings.sparkSession, str(tmp_path))
    history.merge(flapping_df.filter("value < 0.99"))
    history.merge(flapping_df.filter("value >= 0.99"))
    assert last_plan_has_skew_join(spark, mentioning="exists(stretches")


def test_baseline_outliers_splits_hot_key_across_tasks(spark, readings, tmp_path):
    topic = FileTopic(f"{tmp_path}/topic")
    messages_df = readings.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        serialize_reading().alias("msg_value"),
        F.lit(START).alias("msg_timestamp"),
    )
    messages_df.write.parquet(topic.path)
    view = BaselineOutliers(
        readings.sparkSession, f"{tmp_path}/view", readings, max_z=1.5
    )
    first_stage_id = spark.sparkContext._jsc.sc().dagScheduler().nextStageId()
    assert not view.catch_up(topic.read_stream(readings.sparkSession)).isEmpty()
    assert max(get_shuffle_rows_per_task(spark, first_stage_id)) < NUM_READINGS / 10
