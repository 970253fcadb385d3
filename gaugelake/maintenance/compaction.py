"""Compact the small files produced by frequent appends."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.schema import LAKE_PARTITION_COLUMNS
from gaugelake.sources.folder_table import PartitionedTable

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite each partition whose average file size is less than half of ``target_bytes``.

    The threshold keeps a few late files from triggering a rewrite of a large partition. New files
    replace the old ones only after their row counts are verified. Returns each partition's
    ``files``, ``bytes`` and ``row_count`` before compaction, and its ``wanted_files``.
    """
    table.finish_pending_change()
    # One row per partition, collected to the driver because the underlying files are about to move.
    stats = _get_partition_stats(table, target_bytes).toArrow()
    to_compact = stats.filter(pc.greater(stats["files"], stats["wanted_files"]))
    if to_compact.num_rows:
        row_counts = dict(
            zip(to_compact["folder"].to_pylist(), to_compact["row_count"].to_pylist())
        )
        table.rewrite(row_counts, _repartition_by_output_file(table, to_compact))
    return table.spark.createDataFrame(stats)


def build_compaction_report(
    lake: PartitionedTable, stats_before: DataFrame
) -> DataFrame:
    """Return current statistics per partition, with file counts before and after compaction."""
    readings = lake.read().withColumn("file", F.col("_metadata.file_name"))
    per_file_and_device = readings.groupBy(
        *LAKE_PARTITION_COLUMNS, "file", "device_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    stats_after = per_file_and_device.groupBy(LAKE_PARTITION_COLUMNS).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count_distinct("file").alias("files_after"),
    )
    files_before = stats_before.select(
        *LAKE_PARTITION_COLUMNS, F.col("files").alias("files_before")
    )
    joined = stats_after.join(files_before, LAKE_PARTITION_COLUMNS)
    return joined.select(*stats_after.columns[:-1], "files_before", "files_after")


def _get_partition_stats(table: PartitionedTable, target_bytes: int) -> DataFrame:
    partition_columns = table.folder_columns
    file_stats = (
        table.read()
        .groupBy(*partition_columns, "_metadata.file_name", "_metadata.file_size")
        .count()
    )
    partition_stats = file_stats.groupBy(partition_columns).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("row_count"),
    )
    size_ratio = F.col("bytes") / target_bytes
    compacted_count = F.greatest(F.round(size_ratio).cast("long"), F.lit(1))
    target_count = F.when(F.col("files") > 2 * size_ratio, compacted_count).otherwise(
        F.col("files")
    )
    return partition_stats.select(
        table.folder(), "*", target_count.alias("wanted_files")
    )


def _repartition_by_output_file(
    table: PartitionedTable, partitions: pa.Table
) -> DataFrame:
    """Read the given partitions and repartition their rows into one task per output file.

    Rows are distributed by a hash of their source file and row index. This splits even a partition
    of identical rows and is deterministic across task retries.
    """
    target_counts = partitions["wanted_files"].to_numpy()
    task_offsets = partitions.append_column(
        "first_task", pa.array(target_counts.cumsum() - target_counts)
    )
    task_id = F.col("first_task") + F.pmod("place", "wanted_files")
    return (
        table.read()
        .filter(table.is_in(partitions["folder"].to_pylist()))
        .withColumn("place", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
        .join(
            F.broadcast(table.spark.createDataFrame(task_offsets)), table.folder_columns
        )
        .repartitionById(int(target_counts.sum()), task_id.cast("int"))
    )
