"""Time ranges covered by a table. Each function collects one row per distinct day to the driver."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import DAY, period_index

_MAX_RANGES = 16
_MAX_GAP_DAYS = 366


def build_time_range_filter(df: DataFrame) -> Column:
    """Build a selective predicate that matches every ``event_time`` in ``df``.

    It consists of a few ranges, so predicate pushdown can skip whole Parquet files. The ranges are
    split at the widest gaps, so that one reading dated 1970 does not stretch a range over decades.
    """
    event_micros = F.unix_micros("event_time")
    grouped_by_day = df.filter(event_micros.isNotNull()).groupBy(
        period_index("event_time", DAY)
    )
    daily_ranges = sorted(
        row[1:]
        for row in grouped_by_day.agg(
            F.min(event_micros), F.max(event_micros)
        ).collect()
    )
    if not daily_ranges:
        return F.lit(False)
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(daily_ranges)
        if start - end > DAY
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    edges = sorted(
        [
            daily_ranges[0][0],
            *(edge for gap in widest_gaps for edge in gap),
            daily_ranges[-1][1],
        ]
    )
    bounds = [F.timestamp_micros(F.lit(edge)) for edge in edges]
    return reduce(or_, map(F.col("event_time").between, bounds[::2], bounds[1::2]))


def find_plausible_period(df: DataFrame, day: Column) -> tuple[int, int]:
    """Return the first and last ``day`` index, excluding outliers caused by clock errors.

    Clocks that were reset or set far ahead produce clusters of days more than a year away from the
    cluster with the most rows. Returns the empty period ``(0, -1)`` if there are no rows.
    """
    clusters: list[dict[int, int]] = []
    previous_day = None
    for day_index, count in sorted(
        df.filter(day.isNotNull()).groupBy(day).count().collect()
    ):
        if previous_day is None or day_index - previous_day > _MAX_GAP_DAYS:
            clusters.append({})
        clusters[-1][day_index], previous_day = count, day_index
    if not clusters:
        return 0, -1
    largest_cluster = max(clusters, key=lambda cluster: sum(cluster.values()))
    return min(largest_cluster), max(largest_cluster)
