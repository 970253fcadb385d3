"""Quarantine orphan files that failed micro-batches wrote to a streaming sink but never committed.

Spark reads such a table through its commit log and ignores these files. Readers that list the
directories instead double-count their rows, because the batch was retried.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import DAY, micros_between
from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.paths import escape_glob
from gaugelake.sources.staging import MAX_PARALLEL_MOVES
from gaugelake.sources.stream_logs import FileLog
from gaugelake.sources.workspace import materialize

_FILES_PER_BATCH = 10_000


def quarantine_orphan_files(
    table: PartitionedTable, quarantine: PartitionedTable, longest_batch: int = DAY
) -> int:
    """Move uncommitted data files to the matching ``quarantine`` partitions and return their count.

    The stream may be running. A file newer than the last commit could belong to the in-flight
    batch, so it is skipped until it is older than ``longest_batch``. Pass 0 if the stream is stopped.
    """
    log_dir = table.root / "_spark_metadata"
    if not log_dir.exists():
        raise ValueError(
            f"{table.root} has no log of commits, so no file is known to be an orphan"
        )
    if f"{quarantine.root.absolute_uri()}/".startswith(f"{table.root.absolute_uri()}/"):
        raise ValueError("the quarantine must lie outside the table")
    if not table.root.has("*=*"):
        return 0
    # List files before reading the log, so a batch that commits in between is seen as committed.
    listing = table.spark.read.format("binaryFile").load(
        f"{escape_glob(table.root.uri)}/*=*", recursiveFileLookup=True
    )
    commit_log = FileLog(log_dir)
    last_commit_ms = (
        commit_log.entries[max(commit_log.entries)].modified_ms()
        if commit_log.entries
        else 0
    )
    is_stale = (F.unix_millis("modificationTime") < last_commit_ms) | (
        micros_between("modificationTime", F.now()) >= longest_batch
    )
    relative_path = F.substring_index(
        "path", "/", -len(table.folder_columns) - 1
    ).alias("place")
    candidates = listing.filter(is_stale).select(relative_path)
    orphans = materialize(
        candidates.join(commit_log.files().select(relative_path), "place", "anti")
    )

    def quarantine_file(file: str) -> None:
        # If an interrupted move already copied the file, use a name that readers ignore.
        target = quarantine.root / file
        (table.root / file).move_to(target.draft() if target.exists() else target)

    files = (file for (file,) in orphans.toLocalIterator())
    with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
        while batch := list(islice(files, _FILES_PER_BATCH)):
            list(pool.map(quarantine_file, batch))
    return orphans.count()


def quarantine_orphans_and_report(
    table: PartitionedTable, quarantine: PartitionedTable, longest_batch: int = DAY
) -> DataFrame:
    """Quarantine orphans and report ``rows_before``, ``orphan_rows`` and ``rows_after`` per partition."""

    def count_by_partition(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(table.folder_columns).agg(F.count("*").alias(alias))

    counts_before = materialize(
        count_by_partition(table.read_all_files(), "rows_before")
    )
    quarantine_orphan_files(table, quarantine, longest_batch)
    return (
        counts_before.join(
            count_by_partition(quarantine.read(), "orphan_rows"),
            table.folder_columns,
            "left",
        )
        .join(
            count_by_partition(table.read_all_files(), "rows_after"),
            table.folder_columns,
            "left",
        )
        .fillna(0)
    )
