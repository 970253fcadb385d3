"""Find runs of consecutive points with the same value (gaps and islands) in groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.slices import Slices


@dataclass(frozen=True)
class RunSpec:
    """Definition of a run: points with the same non-null ``value``, at most ``max_gap`` apart.

    A run is reported if it has at least ``min_points`` points and its value satisfies the predicate
    ``only``. Each column in ``peaks`` is aggregated to its maximum over the run.
    """

    value: str
    max_gap: int | None = None
    min_points: int = 1
    only: Column | None = None
    peaks: Sequence[str] = ()

    def find(self, slices: Slices, points_df: DataFrame) -> DataFrame:
        """Return one row per run, with its ``start``, ``end`` and ``point_count``.

        ``next_start`` and ``next_value`` describe the point after the run, if any. Ties on position
        are broken by value. Runs are detected within each slice, and then only each slice's first
        and last runs are considered for merging across the group's slices.
        """
        position = F.col(slices.position)
        runs_df = points_df.withColumns(
            {"start": position, "end": position, "point_count": F.lit(1)}
        )
        runs_df = self._joined(slices.dealt(runs_df), slices.group)
        if slices.is_cut:
            merge_bucket = F.when(~_is_at_boundary(), F.col(slices.group[-1]))
            segments_df = runs_df.filter(_is_at_boundary() | self._is_reported())
            segments_df = segments_df.withColumn("meeting_place", merge_bucket)
            merge_keys = [*slices.keys, "meeting_place"]
            runs_df = self._joined(slices.dealt(segments_df, by=merge_keys), merge_keys)
        output_cols = [
            self.value,
            "start",
            "end",
            "point_count",
            *self.peaks,
            "next_start",
            "next_value",
        ]
        return runs_df.filter(self._is_reported()).select(*slices.keys, *output_cols)

    def _joined(self, segments_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Fill in missing lag and lead values, then merge adjacent segments of the same run."""
        window = Window.partitionBy(*group_keys).orderBy("start", self.value)
        neighbour_cols = {
            "previous_end": F.lag("end").over(window),
            "previous_value": F.lag(self.value).over(window),
            "next_start": F.lead("start").over(window),
            "next_value": F.lead(self.value).over(window),
        }
        if "next_start" in segments_df.columns:
            neighbour_cols = {
                name: F.coalesce(name, expr) for name, expr in neighbour_cols.items()
            }
        continues_run = self._may_be_reported() & F.col(self.value).eqNullSafe(
            F.col("previous_value")
        )
        if self.max_gap is not None:
            continues_run &= F.col("start") - F.col("previous_end") <= self.max_gap
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            segments_df.withColumns(neighbour_cols)
            .filter(_is_at_boundary() | self._may_be_reported())
            .withColumn("run", F.count_if(~continues_run).over(cumulative_window))
            .groupBy(*group_keys, "run", self.value)
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.sum("point_count").alias("point_count"),
                F.min_by("previous_end", "start").alias("previous_end"),
                F.min_by("previous_value", "start").alias("previous_value"),
                F.max_by("next_start", "end").alias("next_start"),
                F.max_by("next_value", "end").alias("next_value"),
                *[F.max(name).alias(name) for name in self.peaks],
            )
        )

    def _is_wanted(self) -> Column:
        return F.lit(True) if self.only is None else self.only

    def _is_reported(self) -> Column:
        return self._is_wanted() & (F.col("point_count") >= self.min_points)

    def _may_be_reported(self) -> Column:
        """Build a predicate that is false for prunable segments and constant within a run."""
        if self.min_points == 1:
            return self._is_wanted()
        value = F.col(self.value)
        is_repeated = (
            (F.col("point_count") > 1)
            | value.eqNullSafe(F.col("previous_value"))
            | value.eqNullSafe(F.col("next_value"))
        )
        return self._is_wanted() & is_repeated


def _is_at_boundary() -> Column:
    return F.isnull("previous_end") | F.isnull("next_start")
