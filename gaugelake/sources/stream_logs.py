"""Read Structured Streaming metadata: checkpoints and file source and sink logs."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.sources.paths import HadoopPath, escape_glob
from gaugelake.sources.tables import empty_table


class Checkpoint:
    """The checkpoint of a single-source streaming query."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = HadoopPath(spark, path)

    def query_id(self) -> str:
        """Return the query ID, which persists across restarts."""
        return (self.root / "metadata").read_json()["id"]

    def committed_batches(self) -> list[int]:
        """Return the batch IDs still retained in the commit log, oldest first."""
        return sorted(int(file.name) for file in self.root.glob("commits/[0-9]*"))

    def position(self, batch_id: int) -> Any:
        """Return the end offset of a batch, in the source's own JSON format."""
        return json.loads(self._plan(batch_id)[2])

    def times_ms(self, batch_id: int) -> tuple[int, int]:
        """Return the planning and commit times of a completed batch, in epoch milliseconds."""
        planned_ms = json.loads(self._plan(batch_id)[1])["batchTimestampMs"]
        return planned_ms, (self.root / f"commits/{batch_id}").modified_ms()

    def _plan(self, batch_id: int) -> list[bytes]:
        """Read the lines of a batch's offset log entry: version, metadata and source offset."""
        return (self.root / f"offsets/{batch_id}").read_bytes().splitlines()


class FileLog:
    """A metadata log whose numbered entries list the files that a stream has written or read.

    Spark periodically writes a ``.compact`` entry, which also includes all earlier entries' files.
    """

    def __init__(self, log_dir: HadoopPath):
        self._folder, self._spark = log_dir, log_dir.spark
        self.entries = {
            int(e.name.removesuffix(".compact")): e for e in log_dir.glob("[0-9]*")
        }

    def files(self, end_id: int | None = None) -> DataFrame:
        """Return the ``path`` of each logged file, through entry ``end_id`` if given."""
        log_paths = []
        for entry_id in range(
            max(self.entries, default=-1) if end_id is None else end_id, -1, -1
        ):
            if entry_id not in self.entries:
                raise FileNotFoundError(f"{self._folder} lacks its entry {entry_id}")
            log_paths.append(escape_glob(self.entries[entry_id].uri).replace(",", "?"))
            if log_paths[-1].endswith(".compact"):
                break
        if not log_paths:
            return empty_table(self._spark, StructType().add("path", "string"))
        # The DataFrame reader ignores files in a sink's metadata log, even given explicit paths.
        lines_rdd = self._spark.sparkContext.textFile(",".join(log_paths))
        uri = F.get_json_object("value", "$.path")
        path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))).alias("path")
        return self._spark.createDataFrame(lines_rdd, "string").select(path).dropna()

    def row_count(self, start_id: int, end_id: int) -> int:
        """Count rows in the files of entries ``(start_id, end_id]``, using the Parquet footers."""
        new_files_df = self.files(end_id).join(self.files(start_id), "path", "anti")
        paths = [escape_glob(path) for (path,) in new_files_df.collect()]
        return self._spark.read.parquet(*paths).count() if paths else 0
