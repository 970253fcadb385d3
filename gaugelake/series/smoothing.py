"""Resampling and exponential smoothing of irregular time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, floor_div, floor_to_multiple
from gaugelake.functions.numbers import clamp
from gaugelake.operators.joins import materialize_lookup
from gaugelake.operators.scans import lag, up_to
from gaugelake.operators.slices import Slices
from gaugelake.schema import SERIES_KEY
from gaugelake.series.instants import select_usable_values

# Weights grow by a factor of 2**256 per epoch, well within the range of a double. Readings older
# than a full epoch have a relative weight below 1e-77 and cannot affect the result.
_HALF_LIVES_PER_EPOCH = 256
_EPOCH_KEY = [*SERIES_KEY, "epoch"]
# Values at least this large could overflow when weighted, so they are scaled and summed separately.
_LARGE_VALUE_SCALE = 2.0**512
_AGGREGATIONS = {
    "weight": F.sum,
    "plain": F.sum,
    "huge": F.sum,
    "low": F.min,
    "high": F.max,
}


def resample(
    readings: DataFrame, step: int = HOUR, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample each series every ``step``, interpolating linearly across gaps up to ``max_gap``.

    Readings with the same timestamp are averaged.
    """
    slices = Slices(select_usable_values(readings), SERIES_KEY, "micros")
    # Pair each point with its predecessor, then generate the grid timestamps on that line segment.
    segments_df = slices.scan(
        slices.points(F.avg("value").alias("end_value")),
        start=lag("micros"),
        start_value=lag("end_value"),
    )
    start, end, grid = map(F.col, ("start", "micros", "grid"))
    exclusive_start = F.when(end - start <= max_gap, start).otherwise(end - 1)
    grid_start = floor_to_multiple(exclusive_start, step) + step
    grid_end = floor_to_multiple(end, step)
    grid_times = F.when(
        grid_start <= grid_end, F.sequence(grid_start, grid_end, F.lit(step))
    )
    delta = (F.col("end_value") - F.col("start_value")) * (
        (grid - start) / (end - start)
    )
    value = F.when(grid == end, F.col("end_value")).otherwise(
        F.col("start_value") + delta
    )
    return segments_df.withColumn("grid", F.explode(grid_times)).select(
        *SERIES_KEY,
        F.timestamp_micros(grid).alias("grid_time"),
        value.alias("value"),
        (grid != end).alias("is_interpolated"),
    )


def decayed_average(readings: DataFrame, half_life: int = 6 * HOUR) -> DataFrame:
    """Compute the exponentially weighted moving average at each timestamp of a series.

    Weights halve every ``half_life``. Decaying old weights is equivalent to growing new ones, which
    makes the mean a ratio of cumulative sums. To avoid overflow, the weights reset in each epoch,
    and the previous epoch's totals are scaled down and added.
    """
    epoch_length = _HALF_LIVES_PER_EPOCH * half_life
    weight = F.pow(F.lit(2.0), F.pmod("micros", F.lit(epoch_length)) / half_life)
    values_df = select_usable_values(readings).withColumn(
        "epoch", floor_div(F.col("micros"), epoch_length)
    )
    value = F.col("value")
    needs_scaling = F.abs(value) >= _LARGE_VALUE_SCALE
    terms = {
        "weight": weight,
        "plain": F.when(needs_scaling, 0.0).otherwise(weight * value),
        "huge": F.when(needs_scaling, weight * (value / _LARGE_VALUE_SCALE)).otherwise(
            0.0
        ),
        "low": value,
        "high": value,
    }
    agg_exprs = [
        agg_func(terms[name]).alias(name) for name, agg_func in _AGGREGATIONS.items()
    ]

    slices = Slices(values_df, _EPOCH_KEY, "micros")
    cumulative_df = slices.scan(
        slices.points(*agg_exprs, F.count("*").alias("reading_count")),
        like=slices.rows.withColumns(terms),
        **{name: up_to(agg_func, name) for name, agg_func in _AGGREGATIONS.items()},
    )
    previous_totals_df = materialize_lookup(
        _get_previous_epoch_totals(values_df.groupBy(_EPOCH_KEY).agg(*agg_exprs))
    )

    def add_previous_total(name: str) -> Column:
        decayed_total = F.col("earlier")[name] * 0.5**_HALF_LIVES_PER_EPOCH
        return F.col(name) + F.coalesce(decayed_total, F.lit(0.0))

    unscaled, scaled = (
        add_previous_total(name) / add_previous_total("weight")
        for name in ("plain", "huge")
    )
    mean = unscaled + scaled * _LARGE_VALUE_SCALE
    min_value = F.least("low", "earlier.low")
    max_value = F.greatest("high", "earlier.high")
    return cumulative_df.join(previous_totals_df, _EPOCH_KEY, "left").select(
        *SERIES_KEY,
        F.timestamp_micros("micros").alias("event_time"),
        "reading_count",
        clamp(mean, min_value, max_value).alias("smoothed_value"),
    )


def _get_previous_epoch_totals(totals_df: DataFrame) -> DataFrame:
    """Return the immediately preceding epoch's totals for each epoch of a series that has one."""
    shifted_df = totals_df.select(
        *SERIES_KEY,
        (F.col("epoch") + 1).alias("epoch"),
        F.struct(*_AGGREGATIONS).alias("earlier"),
    )
    next_epoch = F.lead("epoch").over(Window.partitionBy(SERIES_KEY).orderBy("epoch"))
    flagged_df = shifted_df.withColumn("is_followed", next_epoch == F.col("epoch") + 1)
    return flagged_df.filter("is_followed").drop("is_followed")
