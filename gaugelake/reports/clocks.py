"""Device clock fault detection and event time correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import DAY, MINUTE, floor_div, micros_between
from gaugelake.operators.joins import materialize_lookup
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.operators.runs import RunSpec
from gaugelake.operators.slices import Slices
from gaugelake.schema import MESSAGE_KEY
from gaugelake.sources.workspace import materialize


def corrected_times(
    messages: DataFrame,
    jitter: int = MINUTE,
    min_messages: int = 10,
    max_delay: int = 365 * DAY,
) -> DataFrame:
    """Return accepted messages with clock errors, each with its ``fault`` and ``corrected_time``.

    A clock shift is detected when ``min_messages`` consecutive messages from a device, sent at
    least ``jitter`` apart on average, share a clock offset. A device can have several shifts. Only
    messages within ``jitter`` of a shift are labelled ``shifted``. Late readings vary in delay or
    arrive in a burst, so they are not mistaken for a shift. Any other message whose absolute offset
    exceeds ``max_delay`` is labelled ``reset`` and falls back to its send time.
    """
    offset = F.col("offset")
    clock_offsets = materialize(
        parse_accepted_messages(messages).select(
            *MESSAGE_KEY,
            "device_id",
            "event_time",
            F.unix_micros("msg_timestamp").alias("sent"),
            micros_between("msg_timestamp", "event_time").alias("offset"),
        )
    )
    candidates = clock_offsets.filter(F.abs(offset) > jitter).withColumn(
        "band", floor_div(offset, jitter)
    )
    shifts = materialize_lookup(
        _estimate_clock_shifts(clock_offsets, jitter, min_messages)
    )
    is_shifted = F.abs(offset - F.col("shift")) <= jitter
    clock_error = F.when(is_shifted, F.col("shift")).when(
        F.abs(offset) > max_delay, offset
    )
    faulty = candidates.join(shifts, ["device_id", "band"], "left").filter(
        clock_error.isNotNull()
    )
    return faulty.select(
        *MESSAGE_KEY,
        "device_id",
        "event_time",
        F.when(is_shifted, "shifted").otherwise("reset").alias("fault"),
        F.timestamp_micros(F.unix_micros("event_time") - clock_error).alias(
            "corrected_time"
        ),
    )


def _estimate_clock_shifts(
    clock_offsets: DataFrame, jitter: int, min_messages: int
) -> DataFrame:
    """Estimate each device's ``shift`` in or adjacent to each offset ``band`` of width ``jitter``.

    Runs are detected in two sets of bands, staggered by half a band, so a run split by a boundary
    in one set can be found in the other. A run's shift is its maximum offset, which comes from the
    least delayed message.
    """
    band_stagger = F.explode(F.lit([0, jitter // 2])).alias("lead")
    band = floor_div(F.col("offset") + F.col("lead"), jitter)
    banded = clock_offsets.select(
        "device_id", "sent", "offset", band_stagger
    ).withColumn("band", band)
    slices = Slices(banded, ["device_id", "lead"], "sent")
    points = slices.points(F.max("offset").alias("offset"), also_by=["band"])
    runs = RunSpec("band", min_points=min_messages, peaks=["offset"]).find(
        slices, points
    )
    meets_min_duration = F.col("end") - F.col("start") >= (min_messages - 1) * jitter
    shift_band = floor_div(F.col("offset"), jitter)
    shifted_runs = runs.filter(meets_min_duration & (F.abs("offset") > jitter))
    expanded_runs = shifted_runs.withColumn(
        "band", F.explode(F.sequence(shift_band - 1, shift_band + 1))
    )
    group_keys = ["device_id", "band"]
    return (
        slices.dealt(expanded_runs, by=group_keys)
        .groupBy(group_keys)
        .agg(F.max("offset").alias("shift"))
    )
