"""Spike detection using a rolling z-score per series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import moments
from gaugelake.functions.clock import DAY, floor_div
from gaugelake.operators.columns import with_computed_columns
from gaugelake.operators.scans import moments_after, moments_before
from gaugelake.operators.slices import Slices
from gaugelake.schema import SERIES_KEY
from gaugelake.series.instants import select_usable_values


def detect_rolling_spikes(
    readings: DataFrame, lookback: int = DAY, max_z: float = 4.0, min_history: int = 10
) -> DataFrame:
    """Return readings whose absolute z-score over the preceding ``lookback`` exceeds ``max_z``.

    A sliding window would re-aggregate its whole frame for every reading, which is quadratic for a
    high-frequency sensor. Instead, time is split into blocks of length ``lookback``. Each window is
    then a prefix of the reading's own block plus a suffix of the previous block, and both are
    cumulative aggregates.
    """
    slices = Slices(
        _replicate_to_next_block(select_usable_values(readings), lookback),
        [*SERIES_KEY, "block"],
        "place",
    )
    is_original = F.col("place") % 2 == 0
    value = F.col("value")
    scanned_df = slices.scan_other_positions(
        head=moments_before(F.when(is_original, value)),
        tail=moments_after(F.when(~is_original, value)),
    )
    window_moments = moments.merge_moments(F.col("head"), F.col("tail"))
    history = F.col("history")
    scored_df = with_computed_columns(
        scanned_df.filter(is_original), history=window_moments
    ).select(
        *SERIES_KEY,
        F.timestamp_micros(F.col("block") * lookback + F.shiftright("place", 1)).alias(
            "event_time"
        ),
        "value",
        history["size"].alias("history_count"),
        history["mean"].alias("history_mean"),
        moments.z_score(value, history).alias("z_score"),
    )
    return scored_df.filter(
        (F.col("history_count") >= min_history) & (F.abs("z_score") > max_z)
    )


def _replicate_to_next_block(df: DataFrame, block_length: int) -> DataFrame:
    """Emit each row in its own block at an even ``place``, and in the next at ``place + 1``."""
    shift = F.col("shift")
    return df.withColumn("shift", F.explode(F.lit([0, 1]))).select(
        *SERIES_KEY,
        (floor_div(F.col("micros"), block_length) + shift).alias("block"),
        (2 * F.pmod("micros", F.lit(block_length)) + shift).alias("place"),
        "value",
    )
