"""Hive-partitioned (``column=value``) Parquet tables: the lake and the dead-letter table."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from gaugelake.schema import (
    DEAD_LETTER_SCHEMA,
    DEAD_LETTER_PARTITION_COLUMNS,
    LAKE_SCHEMA,
    LAKE_PARTITION_COLUMNS,
)
from gaugelake.session import PARTITIONED_WRITE_CONF, session_defaults
from gaugelake.sources.paths import HadoopPath, escape_glob
from gaugelake.sources.staging import StagedChange, list_partition_dirs
from gaugelake.sources.tables import empty_table, build_file_stream_reader
from gaugelake.sources.workspace import materialize

WRITTEN = "written"

# The partition directory value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table with an explicit schema. To read by day, the first partition column must be a date.

    Supports a single writer: either one streaming query or one batch job at a time. A batch change
    is fully staged and recorded as pending before any partition is moved, so an interrupted job
    leaves either no change or one that the next writer completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_columns: Sequence[str],
    ):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self.schema = schema
        self.folder_columns = list(partition_columns)
        self._pending = self.root / "_changes" / "pending.json"

    def required(self) -> PartitionedTable:
        """Return this table, or raise if it is missing. Otherwise it would read as empty."""
        if not self.root.exists():
            raise FileNotFoundError(f"there is no table at {self.root}")
        return self

    def folder(self) -> Column:
        """The folder of a row, such as ``event_date=2026-03-23/device_type=co2``."""
        segments = [
            F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
            for c in self.folder_columns
        ]
        return F.concat_ws("/", *segments).alias("folder")

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate for rows in ``partitions``. It supports partition pruning."""
        return self.folder().isin(list(partitions))

    def folders_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition labels of ``df``: at most a few per calendar day."""
        partitions_df = df.select(self.folder_columns).distinct().select(self.folder())
        return sorted(partition for (partition,) in partitions_df.collect())

    def read(self) -> DataFrame:
        """Read all rows, treating a partially applied change as if it had completed."""
        df = self._scan(self.root)
        if not self._pending.exists():
            return df
        change = self._pending_changes()[-1]
        is_outdated = self.is_in(
            [
                _format_partition_label(partition)
                for partition in change.not_yet_set_aside()
            ]
        )
        return df.filter(~is_outdated).unionByName(self._scan(change.new_files))

    def read_all_files(self) -> DataFrame:
        """Read every data file in the partitions, including files a stream never committed."""
        if not self.root.has("*=*"):
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.uri)
        return self._as_declared(reader.parquet(f"{escape_glob(self.root.uri)}/*=*"))

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given ``yyyy-MM-dd`` days, without listing other partitions where possible."""
        date_column = self.folder_columns[0]
        if self._is_stream_output() or self._pending.exists():
            return self.read().filter(
                F.col(date_column).cast("string").isin(list(days))
            )
        return self._scan(self.root, [f"{date_column}={day}" for day in days])

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the date partitions for the days present in ``df``."""
        if not self.root.exists():
            return empty_table(self.spark, self.schema)
        days_df = df.select(F.col(self.folder_columns[0]).cast("string")).distinct()
        return self.read_days([day for (day,) in days_df.collect()])

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` of each partition, computed from the Parquet footers."""
        return (
            self.read()
            .groupBy(self.folder_columns)
            .agg(F.count("*").alias("row_count"))
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up newly appended files."""
        reader = build_file_stream_reader(self.spark, self.schema, files_per_batch)
        return self._as_declared(reader.parquet(self.root.uri))

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Fails if the path already exists."""
        self._write(self._grouped_by_folder(df), self.root)

    def is_written(self) -> bool:
        """Return whether the table has a committed micro-batch or any partition directory."""
        return self.root.has("_spark_metadata/[0-9]*") or self.root.has("*=*")

    def check_checkpoint(self, checkpoint: str) -> None:
        """Raise if the checkpoint cannot belong to the stream that writes this table.

        With a new checkpoint Spark would silently skip batch IDs the table has already committed,
        and with a new table it would omit everything before the checkpoint.
        """
        checkpoint_dir = HadoopPath(self.spark, checkpoint)
        is_written = self.is_written()
        if is_written and not checkpoint_dir.has("offsets/[0-9]*"):
            raise ValueError(
                f"{self.root} is already written, but checkpoint {checkpoint_dir} is new"
            )
        if not is_written and checkpoint_dir.has("commits/[0-9]*"):
            raise ValueError(
                f"checkpoint {checkpoint_dir} is in use, but {self.root} is new"
            )

    def stream_writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Build a writer that appends each micro-batch to the table exactly once.

        Query progress reports the row count as the ``WRITTEN`` metric. It is observed after the
        shuffle, since upstream tasks are rerun and would double-count if their executor is lost.
        """
        self.check_checkpoint(checkpoint)
        return (
            self._grouped_by_folder(df)
            .observe(WRITTEN, F.count("*").alias("rows"))
            .writeStream.format("parquet")
            .partitionBy(*self.folder_columns)
            .options(path=self.root.uri, checkpointLocation=checkpoint)
        )

    def has_change(self, change_id: str) -> bool:
        """Return whether an append with this ID has completed."""
        return self._receipt(change_id).exists()

    def append(
        self, df: DataFrame, change_id: str, hand_over: Sequence[TableWrite] = ()
    ) -> bool:
        """Append ``df`` idempotently. Return False if ``change_id`` was already committed.

        ``hand_over`` lists appends to other tables, applied first as part of the same commit. All
        writes take effect exactly once, wherever the job is interrupted.
        """
        self.finish_pending_change()
        if self.has_change(change_id):
            return False
        self._commit(
            change_id,
            [*_stage_writes(hand_over), self._stage(self._grouped_by_folder(df))],
        )
        return True

    def top_up(self, df: DataFrame) -> None:
        """Append the rows of ``df`` missing from the table, respecting duplicate counts."""
        self.finish_pending_change()
        if self.root.exists():
            existing_df = self.read().filter(self.is_in(self.folders_of(df)))
            df = materialize(df.select(self.schema.names).exceptAll(existing_df))
            if df.isEmpty():
                return
        self.append(df, new_change_id())

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame | None,
        hand_over: Sequence[TableWrite] = (),
    ) -> None:
        """Overwrite only the given ``partitions`` with ``df``, or drop them if ``df`` is None.

        Use ``hand_over``, as in ``append``, to move rows to another table in the same commit.
        """
        if partitions:
            rebalanced_df = None if df is None else self._grouped_by_folder(df)
            self._commit(
                new_change_id(),
                [*_stage_writes(hand_over), self._stage(rebalanced_df, partitions)],
            )

    def ledger(
        self, name: str, schema: StructType, partition_columns: Sequence[str]
    ) -> PartitionedTable:
        """Return a nested table, hidden from readers, where a job tracks what it has loaded."""
        return PartitionedTable(
            self.spark, (self.root / "_ledger" / name).uri, schema, partition_columns
        )

    def rewrite(self, expected_counts: dict[str, int], df: DataFrame) -> None:
        """Rewrite partitions with one file per task of ``df``, validating row counts first.

        ``expected_counts`` maps each partition to the number of rows its new files must contain.
        """
        change = self._stage(df, expected_counts)
        counts_df = self._scan(change.new_files).groupBy(self.folder_columns).count()
        actual_counts = dict(counts_df.select(self.folder(), "count").collect())
        if actual_counts != expected_counts:
            partition = min(
                name for name, _ in actual_counts.items() ^ expected_counts.items()
            )
            raise RuntimeError(
                f"the rewrite of {partition} changed its row count and was not applied"
            )
        self._commit(new_change_id(), [change])

    def finish_pending_change(self) -> None:
        """Complete any pending change, such as one left by an interrupted job."""
        if self._pending.exists():
            for change in self._pending_changes():
                change.apply()
            self._pending.move_to(self._receipt(self._pending.read_json()["id"]))

    def _stage(
        self, df: DataFrame | None, replaced_partitions: Collection[str] = ()
    ) -> StagedChange:
        if self._is_stream_output():
            raise ValueError(
                f"{self.root} is written by a streaming query, whose file log would hide any "
                "batch change; promote its rows to another table and change that"
            )
        if self._pending.exists():
            raise RuntimeError(
                f"{self.root} has a pending change that must be finished first"
            )
        labels = set(replaced_partitions)
        existing_dirs = (
            list_partition_dirs(self.root, self.folder_columns) if labels else []
        )
        outdated_dirs = [
            partition
            for partition in existing_dirs
            if _format_partition_label(partition) in labels
        ]
        change = StagedChange(
            self.root, self.folder_columns, uuid.uuid4().hex, outdated_dirs
        )
        if df is not None:
            self._write(df, change.new_files)
        return change

    def _commit(self, change_id: str, changes: Sequence[StagedChange]) -> None:
        self._pending.write_json(
            {"id": change_id, "changes": [c.to_json() for c in changes]}
        )
        self.finish_pending_change()

    def _pending_changes(self) -> list[StagedChange]:
        serialized_changes = self._pending.read_json()["changes"]
        return [
            StagedChange.from_json(self.spark, change) for change in serialized_changes
        ]

    def _receipt(self, change_id: str) -> HadoopPath:
        return self.root / "_changes" / "done" / f"{change_id}.json"

    def _is_stream_output(self) -> bool:
        return (self.root / "_spark_metadata").exists()

    def _grouped_by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns so that tasks don't each write a file to every partition.

        Unlike a repartition, a rebalance splits a skewed partition across tasks according to its
        size, but only under adaptive query execution. Several shuffle partitions per core let it
        even out the load.
        """
        projected_df = df.select(self.schema.names)
        conf = self.spark.conf
        if conf.get("spark.sql.adaptive.enabled").lower() != "true":
            return projected_df
        shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            shuffle_partitions, 4 * self.spark.sparkContext.defaultParallelism
        )
        return projected_df.hint("rebalance", num_partitions, *self.folder_columns)

    def _write(self, df: DataFrame, target: HadoopPath) -> None:
        with session_defaults(df.sparkSession, PARTITIONED_WRITE_CONF):
            writer = df.select(self.schema.names).write.partitionBy(self.folder_columns)
            writer.parquet(target.uri)

    def _scan(self, base: HadoopPath, partitions: Sequence[str] = ("",)) -> DataFrame:
        paths = [
            (base / partition).uri
            for partition in partitions
            if (base / partition).exists()
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", base.uri)
        return self._as_declared(reader.parquet(*paths))

    def _as_declared(self, df: DataFrame) -> DataFrame:
        string_columns = [
            c for c in self.folder_columns if self.schema[c].dataType == StringType()
        ]
        filled_df = df.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in string_columns}
        )
        return filled_df.select(self.schema.names)


TableWrite = tuple[PartitionedTable, DataFrame]


def new_change_id() -> str:
    """Generate a random ID for a change that needs no idempotency key."""
    return uuid.uuid4().hex


def lake_table(
    spark: SparkSession, path: str, schema: StructType = LAKE_SCHEMA
) -> PartitionedTable:
    """Return the table of readings, partitioned by ``event_date`` and ``device_type``."""
    return PartitionedTable(spark, path, schema, LAKE_PARTITION_COLUMNS)


def dead_letter_table(
    spark: SparkSession, path: str, schema: StructType = DEAD_LETTER_SCHEMA
) -> PartitionedTable:
    """Return the table of rejected payloads, partitioned by ``rejected_date``."""
    return PartitionedTable(spark, path, schema, DEAD_LETTER_PARTITION_COLUMNS)


def _stage_writes(hand_over: Sequence[TableWrite]) -> Iterator[StagedChange]:
    for table, df in hand_over:
        table.finish_pending_change()
        yield table._stage(table._grouped_by_folder(df))


def _format_partition_label(partition_dir: str) -> str:
    return unquote(partition_dir).replace(_HIVE_DEFAULT_PARTITION, "")
