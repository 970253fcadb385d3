"""Skew-resistant window computations over groups of any size.

A window sends each group to a single task, which fails when one device or one topic partition
holds a large share of the data. ``Slices`` splits such skewed groups into contiguous slices of
similar size, runs the window within each slice, and propagates a one-row summary between slices.
Results are identical to those of a plain window. Normal-sized groups are not split, and if no group
is skewed the plan is a plain window. The partition count scales with the row count, so neither a
skewed group nor a large number of normal groups produces an oversized task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.columns import with_computed_columns
from gaugelake.operators.scans import AggregateFunction, GroupOrdering, Scan
from gaugelake.operators.tasks import dealt, estimate_partition_count
from gaugelake.sources.workspace import cached

SLICE_ROWS_SETTING = "spark.gaugelake.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Bounds everything collected or broadcast here. Slices grow rather than exceed this limit, and a
# group outside the largest MAX_SPLIT_POINTS holds too small a share of the rows to need splitting.
MAX_SPLIT_POINTS = 16_384

_SAMPLES_PER_SLICE = 32
_SLICE_COLUMN = "slice"
_UNSPLIT = -1


class Slices:
    """Range slices of ``df``, grouped by non-null ``keys`` and ordered by a numeric ``position``.

    The constructor reads those columns to find split points, and each ``scan`` reads the skewed
    groups again, so materialize the input first if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], position: str):
        self.keys = list(keys)
        self.position = position
        self._row_count, self._cuts = _estimate_split_points(
            df.select(*keys, position), self.keys, position
        )
        self.is_cut = self._cuts is not None
        # The columns that identify a slice, and the input rows including those columns.
        self.group = [*self.keys, _SLICE_COLUMN] if self.is_cut else self.keys
        self.rows = self._labelled(df) if self.is_cut else df

    @property
    def row_count(self) -> float:
        """Approximate row count, estimated while sampling for split points."""
        return self._row_count

    def dealt(self, df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
        """Repartition a derived DataFrame as needed for a window over ``by`` (default ``group``).

        Spark skips the shuffle if the DataFrame is already partitioned that way.
        """
        return dealt(df, by or self.group, self._row_count)

    def points(
        self,
        *aggregates: Column,
        also_by: Sequence[str] = (),
        of: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate all rows, or the subset ``of``, to one row per slice and position.

        If a single position is skewed, its rows are pre-aggregated before the shuffle. Otherwise
        nearly every row has a distinct position, so the aggregation and scan share one shuffle.
        """
        df = self.rows if of is None else of
        group_cols = [*self.group, self.position, *also_by]

        def aggregate_by_position(subset_df: DataFrame) -> DataFrame:
            if not aggregates:
                return subset_df.select(group_cols).distinct()
            return subset_df.groupBy(group_cols).agg(*aggregates)

        if not estimate_partition_count(df.sparkSession, self._row_count):
            return aggregate_by_position(
                df if self._has_heavy_position else df.repartition(*self.group)
            )
        if not self._has_heavy_position:
            return aggregate_by_position(self.dealt(df))
        unskewed_df = aggregate_by_position(
            self.dealt(df.filter(~_is_skewed_position()))
        )
        return self.dealt(
            unskewed_df.unionByName(
                aggregate_by_position(df.filter(_is_skewed_position()))
            )
        )

    def folded(
        self,
        df: DataFrame,
        agg_func: AggregateFunction,
        exprs: Mapping[str, Column],
        also_by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate each expression over whole groups with ``F.sum``, ``F.min`` or ``F.max``.

        Takes the output of ``points`` or a scan. Each slice is aggregated within its partition,
        and only the partial aggregates are shuffled.
        """
        partials_df = df.groupBy(*self.group, *also_by).agg(
            *[agg_func(expr).alias(name) for name, expr in exprs.items()]
        )
        if not self.is_cut:
            return partials_df
        group_cols = [*self.keys, *also_by]
        final_aggs = [agg_func(name).alias(name) for name in exprs]
        return (
            self.dealt(partials_df, by=group_cols).groupBy(group_cols).agg(*final_aggs)
        )

    def scan(
        self, df: DataFrame, like: DataFrame | None = None, **scans: Scan
    ) -> DataFrame:
        """Add one column per scan to ``df``, which must contain the ``group`` columns.

        Slice summaries are computed from ``like`` if it is given. This saves a shuffle when the
        input to ``points`` yields the same summaries as its output.
        """
        within_slice = GroupOrdering(self.group, self.position)
        local_exprs = {name: scan.within(within_slice) for name, scan in scans.items()}
        scanned_df = self.dealt(df).withColumns(local_exprs)
        if not self.is_cut:
            return scanned_df
        combined_exprs = {
            name: scan.combined(F.col(name), F.col("carried")[name])
            for name, scan in scans.items()
        }
        with_carry_df = self._with_carried(
            scanned_df, df if like is None else like, scans
        )
        return with_carry_df.withColumns(combined_exprs).drop("carried")

    def scan_other_positions(self, **scans: Scan) -> DataFrame:
        """Return all rows with scans that exclude the current row's position.

        These scans need no pre-aggregation. A skewed position has its own slice with nothing to
        scan inside it, so its rows skip the shuffle entirely.
        """
        if not self._has_heavy_position:
            return self.scan(self.rows, **scans)
        is_skewed = _is_skewed_position()
        unskewed_df = self.scan(self.rows.filter(~is_skewed), like=self.rows, **scans)
        return unskewed_df.unionByName(
            self.scan_other_slices(**scans).filter(is_skewed)
        )

    def scan_other_slices(self, **scans: Scan) -> DataFrame:
        """Return all rows, unshuffled, with scans of other slices only (null in unsplit groups)."""
        if not self.is_cut:
            return self.rows.withColumns(dict.fromkeys(scans, F.lit(None)))
        return self._with_carried(self.rows, self.rows, scans).select(
            *self.rows.columns, "carried.*"
        )

    @property
    def _has_heavy_position(self) -> bool:
        return self.is_cut and self._cuts.has_heavy_position

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs. Ranges get even IDs; a repeated split point gets its own odd ID."""
        joined_df = df.join(F.broadcast(self._cuts.per_group), self.keys, "left")
        joined_df = joined_df.withColumn("passed", F.lit(0))
        # Binary search for the number of split points at or below the position, one step per bit.
        for bit in reversed(range(self._cuts.most.bit_length())):
            is_at_or_after_split = (
                f"get(cuts, passed + {2**bit - 1}) <= `{self.position}`"
            )
            joined_df = joined_df.withColumn(
                "passed", F.expr(f"passed + if({is_at_or_after_split}, {2**bit}, 0)")
            )
        is_skewed = f"get(cuts, passed - 2) = `{self.position}`"
        slice_id = F.expr(
            f"if(cuts is null, {_UNSPLIT}, 2 * passed - if({is_skewed}, 1, 0))"
        )
        return with_computed_columns(joined_df, **{_SLICE_COLUMN: slice_id}).drop(
            "cuts", "passed"
        )

    def _with_carried(
        self, df: DataFrame, summary_source_df: DataFrame, scans: dict[str, Scan]
    ) -> DataFrame:
        within_slice = GroupOrdering(self.group, self.position)
        across_slices = GroupOrdering(self.keys, _SLICE_COLUMN)
        summaries_df = (
            summary_source_df.filter(is_in_split_group())
            .groupBy(self.group)
            .agg(
                *[
                    scan.summary(within_slice).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        carry_exprs = [
            scan.across(name, across_slices).alias(name) for name, scan in scans.items()
        ]
        slice_carry_df = summaries_df.select(
            *self.group, F.struct(*carry_exprs).alias("carried")
        )
        return df.join(F.broadcast(slice_carry_df), self.group, "left")


def is_in_split_group() -> Column:
    """Check whether a row of ``Slices.rows`` is in a split group. Requires ``Slices.is_cut``."""
    return F.col(_SLICE_COLUMN) != _UNSPLIT


def get_rows_per_slice(df: DataFrame) -> int:
    """Return the target number of rows per slice from the DataFrame's session config."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _is_skewed_position() -> Column:
    return F.col(_SLICE_COLUMN) % 2 == 1


@dataclass(frozen=True)
class _SplitPoints:
    per_group: DataFrame
    most: int
    has_heavy_position: bool


def _estimate_split_points(
    df: DataFrame, keys: list[str], position: str
) -> tuple[float, _SplitPoints | None]:
    """Estimate the row count and the sorted split points of each skewed group, if any.

    As in range partitioning, split points come from a random sample and affect only load balance.
    They are collected here so that every plan branch and every retry sees the same values.
    """
    spark = df.sparkSession
    min_slice_rows = get_rows_per_slice(df)
    stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
    with cached(df.sample(stride / min_slice_rows, seed=0)) as sample_df:
        row_count = sample_df.count() * min_slice_rows / stride
        group_sizes_df = (
            sample_df.groupBy(keys).count().filter(F.col("count") >= 2 * stride)
        )
        skewed_groups = (
            group_sizes_df.orderBy(F.desc("count")).limit(MAX_SPLIT_POINTS).toArrow()
        )
        if not skewed_groups.num_rows:
            return row_count, None
        subsample_fraction = min(
            1.0,
            MAX_SPLIT_POINTS * stride / int(skewed_groups["count"].to_numpy().sum()),
        )
        skewed_sample_df = sample_df.join(
            F.broadcast(spark.createDataFrame(skewed_groups)), keys, "semi"
        )
        sorted_positions = F.sort_array(F.collect_list(position))
        split_positions = F.filter(
            sorted_positions, lambda _, index: (index + 1) % stride == 0
        )
        subsample_df = skewed_sample_df.sample(subsample_fraction, seed=1)
        split_table = (
            subsample_df.groupBy(keys).agg(split_positions.alias("cuts")).toArrow()
        )
    splits_per_group = split_table["cuts"].to_pylist()
    return row_count, _SplitPoints(
        per_group=spark.createDataFrame(split_table),
        most=max(map(len, splits_per_group), default=0),
        has_heavy_position=any(
            len(set(splits)) < len(splits) for splits in splits_per_group
        ),
    )
