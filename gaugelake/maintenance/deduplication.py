"""Remove the duplicate readings that redelivered messages leave in a lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.schema import READING_KEY, LAKE_SCHEMA, extend_schema
from gaugelake.sources.folder_table import PartitionedTable, lake_table
from gaugelake.sources.workspace import materialize

_DEDUPLICATED_SCHEMA = extend_schema(LAKE_SCHEMA, StructType().add("copies", "long"))


def write_deduplicated(readings: DataFrame, path: str) -> PartitionedTable:
    """Write a new lake with one row per distinct reading and its occurrence count in ``copies``.

    Readers that use the standard lake schema do not see the extra column.
    """
    target = lake_table(readings.sparkSession, path, _DEDUPLICATED_SCHEMA)
    target.create(readings.groupBy(LAKE_SCHEMA.names).agg(F.count("*").alias("copies")))
    return target


def with_version_count(deduplicated: DataFrame) -> DataFrame:
    """Add ``versions``, the number of distinct readings that share the row's key.

    A count above one indicates a conflict. Only those rare keys are joined back, and partial
    aggregation handles the skew from a device whose clock is stuck on one timestamp.
    """
    version_counts = deduplicated.groupBy(READING_KEY).agg(
        F.count("*").alias("versions")
    )
    conflicts = materialize(version_counts.filter(F.col("versions") > 1))
    joined = deduplicated.join(conflicts, READING_KEY, "left")
    return joined.select(*deduplicated.columns, "versions").fillna(1, ["versions"])
