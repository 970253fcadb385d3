"""Topic-to-lake comparisons: row reconciliation and value distribution shift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_date
from gaugelake.functions.readings import is_usable
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.operators.scans import agg_over_group, up_to
from gaugelake.operators.slices import Slices
from gaugelake.schema import READING_COLUMNS
from gaugelake.sources.workspace import materialize


def reconcile(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Count matched and unmatched readings per lake partition. Duplicates match one to one."""
    counts = _count_by_source(
        _union_topic_and_lake(messages, readings), READING_COLUMNS
    )
    matched_count = F.least("in_topic", "in_lake")
    return counts.groupBy(
        utc_date("event_time").alias("event_date"), "device_type"
    ).agg(
        F.sum(matched_count).alias("matched_rows"),
        F.sum(F.col("in_topic") - matched_count).alias("topic_only_rows"),
        F.sum(F.col("in_lake") - matched_count).alias("lake_only_rows"),
    )


def compute_distribution_shift(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between topic and lake values per device type."""
    usable = _union_topic_and_lake(messages, readings).filter(is_usable())
    histogram = materialize(_count_by_source(usable, ["device_type", "value"]))
    slices = Slices(histogram, ["device_type"], "value")
    cumulative_counts = slices.scan(
        slices.rows,
        lake_so_far=up_to(F.sum, "in_lake"),
        topic_so_far=up_to(F.sum, "in_topic"),
        lake_count=agg_over_group(F.sum, "in_lake"),
        topic_count=agg_over_group(F.sum, "in_topic"),
    )
    lake_count = F.col("lake_count")
    topic_count = F.col("topic_count")
    cdf_gap = F.abs(
        F.col("lake_so_far") / lake_count - F.col("topic_so_far") / topic_count
    )
    return (
        cumulative_counts.filter((lake_count > 0) & (topic_count > 0))
        .groupBy("device_type", "lake_count", "topic_count")
        .agg(
            (F.sum(F.col("value") * F.col("in_lake")) / lake_count).alias("lake_mean"),
            (F.sum(F.col("value") * F.col("in_topic")) / topic_count).alias(
                "topic_mean"
            ),
            F.max(cdf_gap).alias("max_cdf_gap"),
        )
    )


def _union_topic_and_lake(messages: DataFrame, readings: DataFrame) -> DataFrame:
    incoming = parse_accepted_messages(messages).select(
        *READING_COLUMNS, F.lit(False).alias("is_stored")
    )
    return incoming.union(readings.select(*READING_COLUMNS, F.lit(True)))


def _count_by_source(df: DataFrame, group_keys: list[str]) -> DataFrame:
    return df.groupBy(group_keys).agg(
        F.count_if(~F.col("is_stored")).alias("in_topic"),
        F.count_if("is_stored").alias("in_lake"),
    )
