"""Streaming query health reports, built from polls of each query's latest progress."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import micros_between
from gaugelake.functions.readings import is_finite
from gaugelake.operators.percentiles import compute_exact_percentiles
from gaugelake.sources.workspace import materialize
from gaugelake.streaming.progress import (
    BATCH_LOG_FORMAT,
    NO_DURATION,
    NO_STATUS,
    WAITING_LOG_FORMAT,
)

_RUN_KEY = ["query_id", "run_id"]


def format_log_lines(polls: DataFrame) -> DataFrame:
    """Format each progress poll as the line the service logs for it."""
    rate = F.when(
        is_finite("input_rows_per_second"), F.col("input_rows_per_second") + 0.0
    )
    batch_line = F.format_string(
        BATCH_LOG_FORMAT,
        "query_name",
        "batch_id",
        F.coalesce("num_input_rows", F.lit(0)),
        F.coalesce(rate, F.lit(0.0)),
        F.coalesce(
            F.col("duration_ms.trigger_execution").cast("string"), F.lit(NO_DURATION)
        ),
    )
    waiting_line = F.format_string(
        WAITING_LOG_FORMAT, "query_name", F.coalesce("status_message", F.lit(NO_STATUS))
    )
    line = F.when(F.isnull("batch_id"), waiting_line).otherwise(batch_line)
    return polls.select("run_id", "polled_at", line.alias("line"))


def summarise_run_health(polls: DataFrame, trigger_ms: int = 30_000) -> DataFrame:
    """Summarise batches, input rows and durations per run, deduplicating polls of the same batch."""
    batches = materialize(
        polls.groupBy(*_RUN_KEY, "batch_id").agg(
            F.min("polled_at").alias("first_poll"),
            F.max("polled_at").alias("last_poll"),
            F.when(F.isnotnull("batch_id"), F.max("num_input_rows")).alias("rows"),
            F.when(
                F.isnotnull("batch_id"), F.max("duration_ms.trigger_execution")
            ).alias("ms"),
        )
    )
    runs = batches.groupBy(_RUN_KEY).agg(
        F.min("first_poll").alias("first_poll"),
        F.max("last_poll").alias("last_poll"),
        F.count("batch_id").alias("batch_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("input_rows"),
        F.count_if(F.col("ms") > trigger_ms).alias("overrun_count"),
    )
    percentiles = {"p95_duration_ms": 95, "max_duration_ms": 100}
    return runs.join(
        compute_exact_percentiles(batches, _RUN_KEY, "ms", percentiles),
        _RUN_KEY,
        "left",
    )


def summarise_restarts(polls: DataFrame) -> DataFrame:
    """Report each query restart's downtime and whether batches continued, reset or were replayed."""
    runs = polls.groupBy(_RUN_KEY).agg(
        F.min("polled_at").alias("restarted_at"),
        F.max("polled_at").alias("last_poll"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    # Only polled runs appear, so the size of each window partition is bounded by elapsed time.
    run_window = Window.partitionBy("query_id").orderBy("restarted_at", "run_id")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    runs_with_previous = runs.select(
        *_RUN_KEY,
        "restarted_at",
        micros_between(F.lag("last_poll").over(run_window), "restarted_at").alias(
            "downtime_us"
        ),
        F.last("last_batch", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_batch"),
        "first_batch",
    )
    first_batch = F.col("first_batch")
    previous_batch = F.col("previous_batch")
    restart_kind = (
        F.when(first_batch.isNull() | previous_batch.isNull(), "unknown")
        .when(first_batch > previous_batch, "continued")
        .when((first_batch == 0) & (previous_batch > 0), "reset")
        .otherwise("redone")
    )
    return runs_with_previous.filter(F.isnotnull("downtime_us")).withColumn(
        "kind", restart_kind
    )
