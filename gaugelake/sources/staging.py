"""Move staged files into a table's partitions in idempotent steps.

No step relies on atomic directory renames, since object stores move files one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gaugelake.sources.paths import HadoopPath

# Moves are I/O-bound: most of the time is spent waiting on storage requests.
MAX_PARALLEL_MOVES = 16


@dataclass(frozen=True)
class StagedChange:
    """Staged files for the table at ``root``, and the partitions that they replace.

    Nothing is deleted. Outdated partitions move to ``_retired/<attempt>``, which readers ignore.
    Nothing else is stored under ``_retired``, so it can be cleared at any time to reclaim space.
    """

    root: HadoopPath
    folder_columns: list[str]
    attempt: str
    outdated: list[str]

    @classmethod
    def from_json(cls, spark: SparkSession, data: dict) -> StagedChange:
        """Deserialize a change from the output of ``to_json``."""
        return cls(**{**data, "root": HadoopPath(spark, data["root"])})

    def to_json(self) -> dict:
        """Serialize everything that another run needs to complete the change."""
        return {**vars(self), "root": self.root.absolute_uri()}

    @property
    def new_files(self) -> HadoopPath:
        """The staging directory, which has the same partition layout as the table."""
        return self.root / "_changes" / self.attempt / "new"

    @property
    def previous_files(self) -> HadoopPath:
        """The archive directory for outdated partitions."""
        return self.root / "_retired" / self.attempt

    def not_yet_set_aside(self) -> list[str]:
        """Return the outdated partitions, or an empty list once all have been archived."""
        return [] if self._all_set_aside.exists() else self.outdated

    def apply(self) -> None:
        """Archive outdated partitions and move staged files in, skipping completed moves."""
        if self.not_yet_set_aside():
            _move_partitions(self.outdated, self.root, self.previous_files)
            self._all_set_aside.write_json(self.outdated)
        _move_partitions(
            list_partition_dirs(self.new_files, self.folder_columns),
            self.new_files,
            self.root,
        )

    @property
    def _all_set_aside(self) -> HadoopPath:
        return self.root / "_changes" / self.attempt / "set_aside.json"


def list_partition_dirs(
    base: HadoopPath, partition_columns: Sequence[str]
) -> list[str]:
    """List the ``column=value`` directories relative to ``base``, without unescaping them."""
    paths = base.glob("/".join(f"{column}=*" for column in partition_columns))
    return ["/".join(path.uri.split("/")[-len(partition_columns) :]) for path in paths]


def _move_partitions(
    partitions: Sequence[str], source_root: HadoopPath, target_root: HadoopPath
) -> None:
    def move_partition(partition: str) -> None:
        source = source_root / partition
        target = target_root / partition
        if not target.exists():
            source.move_to(target)
            return
        for file in source.glob("*"):
            # If an interrupted move already copied the file, use a name that readers ignore.
            target_file = target / file.name
            file.move_to(target_file.draft() if target_file.exists() else target_file)

    with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
        list(pool.map(move_partition, partitions))
