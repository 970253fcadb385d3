"""Detection of devices that alert in the same minutes, which suggests a shared site or cause."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import MINUTE, period_index
from gaugelake.functions.readings import is_alert
from gaugelake.operators.joins import skew_join
from gaugelake.operators.set_groups import group_similar_sets
from gaugelake.operators.set_similarity import find_similar_sets
from gaugelake.sources.workspace import materialize


def find_co_alerting_pairs(
    readings: DataFrame,
    min_similarity: Fraction = Fraction(3, 10),
    min_overlap: int = 3,
) -> DataFrame:
    """Find device pairs whose alert minutes meet the Jaccard similarity and overlap thresholds."""
    alert_sets = _build_alert_minute_sets(readings)
    patterns = _deduplicate_patterns(alert_sets, min_overlap)
    self_pairs = patterns.filter(F.col("weight") > 1).select("id", "id", "size", "size")
    pattern_pairs = find_similar_sets(patterns, min_similarity, min_overlap).union(
        self_pairs
    )
    pattern_devices = alert_sets.join(patterns, "pattern").select("id", "device_id")
    device_pairs = skew_join(
        pattern_pairs.join(pattern_devices.toDF("left", "one"), "left"),
        pattern_devices.toDF("right", "other"),
        keys=["right"],
        right_id="other",
    )
    is_canonical_pair = (F.col("left") != F.col("right")) | (
        F.col("one") < F.col("other")
    )
    return device_pairs.filter(is_canonical_pair).select(
        F.least("one", "other").alias("device_a"),
        F.greatest("one", "other").alias("device_b"),
        F.col("shared").alias("shared_minutes"),
        F.col("either").alias("either_minutes"),
        (F.col("shared") / F.col("either")).alias("similarity"),
    )


def find_co_alerting_groups(
    readings: DataFrame,
    min_similarity: Fraction = Fraction(1, 10),
    min_overlap: int = 3,
) -> DataFrame:
    """Assign each alerting device to its connected component in the graph of co-alerting pairs.

    The group ID is the smallest device ID in the component. Edges caused by an alert storm across
    much of the fleet are counted without being enumerated.
    """
    alert_sets = _build_alert_minute_sets(readings)
    components = group_similar_sets(
        _deduplicate_patterns(alert_sets, min_overlap), min_similarity, min_overlap
    )
    link_count = F.col("partners") + F.col("weight") - 1
    nodes = materialize(components.drop("tokens").withColumn("link_count", link_count))
    groups = nodes.groupBy("component").agg(
        F.min("first_device").alias("group_id"), F.sum("weight").alias("group_size")
    )
    assignments = alert_sets.join(
        nodes.join(materialize(groups), "component"), "pattern", "left"
    )
    return assignments.select(
        "device_id",
        F.coalesce("group_id", "device_id").alias("group_id"),
        "group_size",
        "link_count",
    ).fillna({"group_size": 1, "link_count": 0})


def _build_alert_minute_sets(readings: DataFrame) -> DataFrame:
    """Collect each device's distinct alert minutes as ``tokens``, with their digest as ``pattern``.

    The array size is bounded by the time span of the data, regardless of the reporting rate.
    """
    minute = period_index("event_time", MINUTE).alias("minute")
    alert_minutes = readings.filter(is_alert()).select("device_id", minute).distinct()
    tokens = F.sort_array(F.collect_list("minute")).alias("tokens")
    digest = F.unhex(F.sha2(F.col("tokens").cast("string"), 256))
    return materialize(
        alert_minutes.groupBy("device_id").agg(tokens).withColumn("pattern", digest)
    )


def _deduplicate_patterns(alert_sets: DataFrame, min_overlap: int) -> DataFrame:
    """Deduplicate sets of at least ``min_overlap`` minutes, with the device count as ``weight``."""
    with_size = alert_sets.withColumn("size", F.size("tokens").cast("long"))
    patterns = (
        with_size.filter(F.col("size") >= min_overlap)
        .groupBy("pattern", "size")
        .agg(
            F.any_value("tokens").alias("tokens"),
            F.count("*").alias("weight"),
            F.min("device_id").alias("first_device"),
        )
    )
    return materialize(patterns.withColumn("id", F.monotonically_increasing_id()))
