"""Approximate daily percentiles of reading values, for setting alert thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_usable
from gaugelake.schema import LAKE_PARTITION_COLUMNS


def estimate_value_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of usable values per day and type, within ``1 / accuracy`` rank error."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        readings.filter(is_usable())
        .groupBy(LAKE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[
                estimates[index].alias(f"p{percentile:02d}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
