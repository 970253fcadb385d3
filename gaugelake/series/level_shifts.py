"""Detect sustained level shifts in a series, such as after relocation or recalibration."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_usable
from gaugelake.operators.percentiles import compute_exact_percentiles
from gaugelake.operators.tasks import dealt
from gaugelake.schema import SERIES_KEY
from gaugelake.series.instants import with_tolerance
from gaugelake.sources.workspace import materialize

_RELATIVE_TIE_TOLERANCE = 1e-9


def detect_level_segments(
    readings: DataFrame, device_types: DataFrame, min_days: int = 3
) -> DataFrame:
    """Segment each series where its daily level shifts by more than 10% of the nominal range.

    The daily level is the exact median, which is robust to spikes. Segmentation collects only this
    one value per calendar day, regardless of how many readings a series has.
    """
    values_df = readings.where(is_usable()).select(*SERIES_KEY, "event_date", "value")
    levels_df = materialize(
        compute_exact_percentiles(
            values_df, [*SERIES_KEY, "event_date"], "value", {"level": 50}
        )
    )
    sorted_days = F.sort_array(F.collect_list(F.struct("event_date", "level")))
    histories_df = (
        dealt(levels_df, SERIES_KEY, levels_df.count())
        .groupBy(SERIES_KEY)
        .agg(sorted_days.alias("days"))
    )

    @F.pandas_udf("array<int>")
    def segment_starts_udf(daily_levels: pd.Series, tolerances: pd.Series) -> pd.Series:
        return pd.Series(
            [
                np.unique(find_segment_starts(*series, min_days))
                for series in zip(daily_levels, tolerances)
            ]
        )

    segmented_df = with_tolerance(histories_df, device_types).withColumn(
        "starts", segment_starts_udf("days.level", "tolerance")
    )
    # Slice each history array within its row to avoid an extra shuffle by segment.
    ends = F.array_append(F.slice("starts", 2, F.size("starts")), F.size("days"))
    segments = F.zip_with(
        "starts", ends, lambda start, end: F.slice("days", start + 1, end - start)
    )
    level_sum = F.aggregate("part.level", F.lit(0.0), lambda acc, level: acc + level)
    return segmented_df.select(*SERIES_KEY, F.explode(segments).alias("part")).select(
        *SERIES_KEY,
        F.array_min("part.event_date").alias("first_day"),
        F.array_max("part.event_date").alias("last_day"),
        F.size("part").cast("long").alias("day_count"),
        (level_sum / F.size("part")).alias("mean_level"),
    )


def find_segment_starts(
    levels: np.ndarray, tolerance: float, min_days: int
) -> np.ndarray:
    """Return the start index of each level's segment, using binary segmentation."""
    starts = np.zeros(len(levels), dtype=np.int32)
    pending_ranges = [(0, len(levels))]
    while pending_ranges:
        start, end = pending_ranges.pop()
        segment = levels[start:end]
        if len(segment) < 2 * min_days or np.ptp(segment) <= tolerance:
            continue
        split = _find_best_split(segment, min_days)
        if abs(segment[:split].mean() - segment[split:].mean()) > tolerance:
            starts[start + split : end] = start + split
            pending_ranges += [(start, start + split), (start + split, end)]
    return starts


def _find_best_split(levels: np.ndarray, min_days: int) -> int:
    """Return the earliest split index that minimizes the within-segment sum of squares."""
    splits = np.arange(min_days, len(levels) - min_days + 1)
    cost = (
        _cumulative_squared_deviations(levels)[splits - 1]
        + _cumulative_squared_deviations(levels[::-1])[::-1][splits]
    )
    return int(splits[np.argmax(cost <= cost.min() * (1 + _RELATIVE_TIE_TOLERANCE))])


def _cumulative_squared_deviations(levels: np.ndarray) -> np.ndarray:
    shifted = levels - levels[0]
    counts = np.arange(1, len(levels) + 1)
    return np.maximum(np.cumsum(shifted**2) - np.cumsum(shifted) ** 2 / counts, 0.0)
