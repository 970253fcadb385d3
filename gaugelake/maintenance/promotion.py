"""Promote readings from the landing lake to a curated lake that maintenance jobs can modify."""

from pyspark.sql import DataFrame

from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.paths import HadoopPath
from gaugelake.streaming.runner import Schedule, run_queries


def promote(
    landing: PartitionedTable,
    curated: PartitionedTable,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Append to ``curated`` the rows ingested into ``landing`` since the last run.

    Spark reads a streaming sink through its file log, so compacting, merging or expiring files
    there would leave files unread or missing. Those jobs run on ``curated`` instead, without
    stopping ingestion. Several landing lakes can feed it, each with its own ``checkpoint``.
    """
    if not landing.root.exists():
        return
    # The checkpoint metadata holds the query ID, which has the same lifetime as the batch IDs.
    metadata_path = HadoopPath(landing.spark, checkpoint) / "metadata"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        curated.append(
            batch_df, f"promotion-{metadata_path.read_json()['id']}-{batch_id}"
        )

    writer = (
        landing.read_stream(files_per_batch)
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("promotion")
    )
    run_queries(landing.spark, [writer], Schedule(drain=True))
