"""Keyed Parquet state tables maintained by a stream, with one version per micro-batch."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.operators.tasks import BYTES_PER_ROW, dealt
from gaugelake.schema import extend_schema
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.tables import empty_table, write_part, list_completed_parts

_METADATA_SCHEMA = (
    StructType().add("table_version", "long").add("is_removed", "boolean")
)


class _Delta(NamedTuple):
    """A directory of changes for versions ``first`` to ``last``; a snapshot if ``first`` is 0."""

    first: int
    last: int
    uri: str


class StateTable:
    """A table with one row per key, updated by upserts.

    Each version is an immutable directory that becomes visible once complete, so replaying a batch
    after a restart is idempotent. It stores only the changed rows. The first version of each
    generation also compacts the previous generation, plus older deltas as long as they are not
    much larger. Readers therefore open few directories, and a long history is rarely rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        versions_per_generation: int = 32,
    ):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._versions_per_generation = versions_per_generation

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state just prior to version ``before``."""
        deltas = self._parts_in_force(before)
        if not deltas:
            return empty_table(self.spark, self.schema)
        changes_df = self._stored_entries(deltas)
        latest_df = (
            changes_df if len(deltas) == 1 else self._newest_per_key(changes_df, deltas)
        )
        return latest_df.filter(~F.col("is_removed")).select(self.schema.names)

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 for a new table."""
        return max((delta.last for delta in self._parts_in_force(None)), default=-1) + 1

    def outdated_folders(self) -> list[str]:
        """List directories that are safe to delete: no reader or replayed batch needs them."""
        retained = [
            *self._parts_in_force(None),
            *self._parts_in_force(self.next_version() - 1),
        ]
        deltas = (
            delta
            for generation_dir in self.root.glob("generation-*")
            for delta in _list_deltas(generation_dir)
        )
        return [
            delta.uri
            for delta in deltas
            if delta not in retained and delta.last < retained[0].last
        ]

    def upsert(
        self, version: int, df: DataFrame, removed: DataFrame | None = None
    ) -> bool:
        """Upsert ``df`` and delete the keys in ``removed`` that are not also in ``df``.

        Does nothing if the version already exists. Returns whether it was written.
        """
        deltas = self._parts_in_force(None)
        if deltas and version <= deltas[0].last:
            return False
        changes_df = self._entries(df, version, is_removed=False)
        if removed is not None:
            changes_df = changes_df.unionByName(
                self._entries(removed, version, is_removed=True)
            )
        if not deltas:
            self.reset(version, df)
        elif self._generation(deltas[0].last) == self._generation(version):
            self._publish(changes_df, version, version)
        else:
            to_compact = self._worth_taking_in(deltas)
            merged_df = self._newest_per_key(
                changes_df.unionByName(self._stored_entries(to_compact)), to_compact
            )
            should_retain = ~F.col("is_removed") | F.lit(to_compact != deltas)
            self._publish(
                merged_df.filter(should_retain), to_compact[-1].first, version
            )
        return True

    def reset(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot. Does nothing if the version already exists."""
        if version >= self.next_version():
            self._publish(self._entries(df, version, is_removed=False), 0, version)

    def _entries(self, df: DataFrame, version: int, is_removed: bool) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema],
            F.lit(version).cast("long").alias("table_version"),
            F.lit(is_removed).alias("is_removed"),
        )

    def _newest_per_key(
        self, changes_df: DataFrame, deltas: Sequence[_Delta]
    ) -> DataFrame:
        total_bytes = sum(
            HadoopPath(self.spark, delta.uri).usage()[1] for delta in deltas
        )
        changes_df = dealt(changes_df, self.key, total_bytes / BYTES_PER_ROW)
        # A key has at most two records per version in a generation, so window partitions are small.
        latest_first = Window.partitionBy(self.key).orderBy(
            F.desc("table_version"), "is_removed"
        )
        ranked_df = changes_df.withColumn(
            "entry_age", F.row_number().over(latest_first)
        )
        return ranked_df.filter(F.col("entry_age") == 1).drop("entry_age")

    def _stored_entries(self, deltas: Sequence[_Delta]) -> DataFrame:
        reader = self.spark.read.schema(extend_schema(self.schema, _METADATA_SCHEMA))
        return reader.parquet(*(delta.uri for delta in deltas))

    def _worth_taking_in(self, deltas: list[_Delta]) -> list[_Delta]:
        total_bytes = 0
        for index, delta in enumerate(deltas):
            _, size_bytes = HadoopPath(self.spark, delta.uri).usage()
            is_single_version = 0 < delta.first == delta.last
            if index and not is_single_version and size_bytes > 2 * total_bytes:
                return deltas[:index]
            total_bytes += size_bytes
        return deltas

    def _publish(self, changes_df: DataFrame, first: int, last: int) -> None:
        write_part(
            changes_df, self.root / self._generation(last), f"{last:012d}-{first}"
        )

    def _generation(self, version: int) -> str:
        return f"generation-{version // self._versions_per_generation:010d}"

    def _parts_in_force(self, before: int | None) -> list[_Delta]:
        """List active deltas from newest back to the snapshot, skipping any already compacted."""
        deltas = []
        for generation_dir in reversed(self.root.glob("generation-*")):
            if before is not None and generation_dir.name > self._generation(before):
                continue
            for delta in reversed(_list_deltas(generation_dir)):
                if before is None or delta.last < before:
                    deltas.append(delta)
                    if not (before := delta.first):
                        return deltas
        if deltas:
            raise FileNotFoundError(
                f"{self.root} lacks the version that its changes build on"
            )
        return deltas


def _list_deltas(generation_dir: HadoopPath) -> list[_Delta]:
    parsed_parts = (
        (name.split("-"), uri)
        for name, uri in list_completed_parts(generation_dir).items()
    )
    return [_Delta(int(first), int(last), uri) for (last, first), uri in parsed_parts]
