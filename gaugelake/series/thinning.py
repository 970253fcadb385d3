"""Deadband compression of time series for long-term storage."""

import math
from bisect import insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.columns import with_computed_columns
from gaugelake.operators.slices import Slices, is_in_split_group
from gaugelake.schema import SERIES_KEY
from gaugelake.series.instants import select_usable_values, with_tolerance

# Appending to an array copies it, so kept points are accumulated in chunks of this size.
_POINTS_PER_CHUNK = 256


def apply_deadband_filter(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Keep the points where a series has changed by more than 10% of its type's nominal range.

    Forward-filling the kept values reconstructs every value to within that tolerance. Whether a
    point is kept depends on the last kept point, which no window function can express, so each
    series is collected into an array and folded. The slices of a skewed series are folded in
    parallel once the first kept point of each is known. Resetting the filter in each slice would be
    simpler, but a series that oscillates within the deadband could then keep all its points.
    """
    slices = Slices(select_usable_values(readings), SERIES_KEY, "micros")

    def aggregate_points(df: DataFrame) -> DataFrame:
        return with_tolerance(
            slices.points(F.max("value").alias("value"), of=df), device_types
        )

    sliced_df = slices.rows
    if slices.is_cut:
        starts_df = _find_first_kept_per_slice(
            aggregate_points(sliced_df.filter(is_in_split_group())), slices.group
        )
        sliced_df = sliced_df.join(F.broadcast(starts_df), slices.group, "left")
        sliced_df = sliced_df.filter(
            ~is_in_split_group() | (F.col("micros") >= F.col("start"))
        )
    sorted_points = F.sort_array(F.collect_list(F.struct("micros", "value"))).alias(
        "points"
    )
    collected_df = (
        aggregate_points(sliced_df)
        .groupBy(*slices.group, "tolerance")
        .agg(sorted_points)
    )
    filtered_df = _filter_collected_points(collected_df)
    return filtered_df.select(
        *SERIES_KEY, F.timestamp_micros("micros").alias("event_time"), "value"
    )


def _filter_collected_points(collected_df: DataFrame) -> DataFrame:
    """Apply the deadband in two passes: find the last value kept before each chunk, then filter."""

    def should_keep(point: Column, last_kept: Column) -> Column:
        return last_kept.isNull() | (
            F.abs(point["value"] - last_kept) > F.col("tolerance")
        )

    def update_last_kept(last_kept: Column, point: Column) -> Column:
        return F.when(should_keep(point, last_kept), point["value"]).otherwise(
            last_kept
        )

    def append_final_value(acc: Column, chunk: Column) -> Column:
        return F.array_append(
            acc, F.aggregate(chunk, F.element_at(acc, -1), update_last_kept)
        )

    def append_if_kept(acc: Column, point: Column) -> Column:
        last_kept = F.coalesce(F.try_element_at(acc, F.lit(-1))["value"], "held")
        return F.when(
            should_keep(point, last_kept), F.array_append(acc, point)
        ).otherwise(acc)

    chunk_starts = F.sequence(F.lit(1), F.size("points"), F.lit(_POINTS_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("points", start, _POINTS_PER_CHUNK)
    )
    initial_values = F.aggregate(
        "stretch", F.array(F.lit(None).cast("double")), append_final_value
    )
    chunked_df = with_computed_columns(collected_df, stretch=chunks).withColumn(
        "held", initial_values
    )
    exploded_df = chunked_df.select(
        *SERIES_KEY, "tolerance", F.inline(F.arrays_zip("stretch", "held"))
    )
    empty_points = F.array().cast("array<struct<micros: long, value: double>>")
    return exploded_df.select(
        *SERIES_KEY, F.inline(F.aggregate("stretch", empty_points, append_if_kept))
    )


def _find_first_kept_per_slice(
    points: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the time of each slice's first kept point as ``start``, omitting slices with none.

    Whatever value is carried into a slice, the first point outside its deadband is a new running
    minimum or maximum of the slice. Each slice precomputes its final kept value for each of these
    few start candidates, so only the candidates need a sequential scan across slices.
    """
    padded_df = points.withColumns({"ending": F.lit(0.0), "end": F.col("micros")})
    candidates_df = _sort_within_groups(
        padded_df.groupBy(*group_cols).applyInArrow(
            _find_start_candidates, padded_df.schema
        ),
        SERIES_KEY,
    )
    selected_df = candidates_df.mapInArrow(
        _select_start_candidates, candidates_df.schema
    )
    return selected_df.select(*group_cols, F.col("micros").alias("start"))


def _sort_within_groups(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    is_first = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy("micros")) == 1
    )
    flagged_df = points.repartition(*group_cols).withColumn("is_first", is_first)
    return flagged_df.sortWithinPartitions(*group_cols, "micros")


def _select_start_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_kept, processed_until = 0.0, 0
    for batch in batches:
        selected_indexes = []
        candidates = _iter_batch_rows(batch, "micros", "ending", "end")
        for (
            index,
            is_first,
            value,
            tolerance,
            micros,
            final_value,
            slice_end,
        ) in candidates:
            if is_first or (
                micros > processed_until and abs(value - last_kept) > tolerance
            ):
                last_kept = final_value
                processed_until = slice_end
                selected_indexes.append(index)
        yield batch.take(pa.array(selected_indexes, pa.int64()))


def _find_start_candidates(points: pa.Table) -> pa.Table:
    """Return a slice's start candidates with their last kept value (``ending``) at its ``end``."""
    points = points.sort_by("micros")
    final_values = _compute_final_values(
        points["value"].to_numpy().tolist(), points["tolerance"][0].as_py()
    )
    return (
        points.drop_columns(["ending", "end"])
        .take(list(final_values))
        .append_column("ending", pa.array(final_values.values()))
        .append_column("end", pa.repeat(points["micros"][-1], len(final_values)))
    )


def _compute_final_values(values: list[float], tolerance: float) -> dict[int, float]:
    """Map each start candidate's index to the final kept value if filtering starts there."""
    # Sorted (last kept value, candidate indexes) pairs. States that keep the same point are merged.
    states: list[tuple[float, list[int]]] = []
    min_value, max_value = math.inf, -math.inf
    for index, value in enumerate(values):
        merged_candidates = []
        if not min_value <= value <= max_value:
            min_value = min(min_value, value)
            max_value = max(max_value, value)
            merged_candidates = [index]
        for side in (0, -1):
            while states and abs(value - states[side][0]) > tolerance:
                smaller, merged_candidates = sorted(
                    (merged_candidates, states.pop(side)[1]), key=len
                )
                merged_candidates += smaller
        if merged_candidates:
            insort(states, (value, merged_candidates))
    return {
        candidate: last_kept
        for last_kept, candidates in states
        for candidate in candidates
    }


def _iter_batch_rows(batch: pa.RecordBatch, *extra_cols: str) -> Iterator[tuple]:
    names = "is_first", "value", "tolerance", *extra_cols
    columns = [batch[name].to_numpy(zero_copy_only=False).tolist() for name in names]
    return zip(range(batch.num_rows), *columns)
