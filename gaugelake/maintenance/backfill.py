"""Backfill exported JSON Lines files using the ingest validation rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.functions.clock import utc_date
from gaugelake.functions.payloads import decode_payload
from gaugelake.functions.rules import is_accepted
from gaugelake.operators import parsing
from gaugelake.sources.folder_table import PartitionedTable, new_change_id
from gaugelake.sources.paths import escape_glob
from gaugelake.sources.workspace import materialize, release

_LOADED_FILES_SCHEMA = "path string, bytes long, modified timestamp, loaded_on date"
_FILES_PER_LOAD = 10_000
_MAX_FILES_LISTED = 20


def backfill(
    export: str,
    lake: PartitionedTable,
    dead_letters: PartitionedTable,
    clock: Column | None = None,
) -> None:
    """Load the files in the ``export`` directory that have not been loaded yet.

    Each non-blank line is a payload and is written to exactly one of the two tables. Files are
    tracked by path rather than content, so duplicate lines are kept. A file whose size or
    modification time has changed since it was loaded cannot be loaded incrementally. Such files are
    listed in a ``ValueError``, raised after the new files have been loaded.
    """
    lake.finish_pending_change()
    ledger = lake.ledger(
        "backfilled", StructType.fromDDL(_LOADED_FILES_SCHEMA), ["loaded_on"]
    )
    listing = lake.spark.read.format("binaryFile").load(
        export, recursiveFileLookup=True
    )
    source_files = listing.select("path", "length", "modificationTime").toDF(
        "path", "bytes", "modified"
    )
    loaded_files = ledger.read().select(
        "path", F.struct("bytes", "modified").alias("as_loaded")
    )
    files = materialize(source_files.join(loaded_files, "path", "left"))

    new_files = files.filter(F.isnull("as_loaded")).withColumn(
        "loaded_on", utc_date(F.now())
    )
    num_batches = -(-new_files.count() // _FILES_PER_LOAD)
    for batch_index in range(num_batches):
        batch_files = new_files.filter(
            F.pmod(F.xxhash64("path"), F.lit(num_batches)) == batch_index
        )
        parsed = _parse_and_materialize(
            lake.spark, [path for (path,) in batch_files.select("path").collect()]
        )
        rejected = parsing.dead_letters(parsed, clock)
        side_outputs = [(dead_letters, rejected), (ledger, batch_files)]
        lake.append(parsing.filter_accepted(parsed), new_change_id(), side_outputs)
        release(parsed)

    changed_files = files.filter(
        F.struct("bytes", "modified") != F.col("as_loaded")
    ).orderBy("path")
    if changed_paths := [file.path for file in changed_files.take(_MAX_FILES_LISTED)]:
        raise ValueError(
            f"{changed_files.count()} file(s) changed after they were loaded; move them away and export "
            f"their new lines under new names: {', '.join(changed_paths)}"
        )


def read_loaded_rows(
    lake: PartitionedTable, dead_letters: PartitionedTable
) -> DataFrame:
    """Union both tables. Each row has a reading or a ``raw_json``, plus its ``destination``."""
    readings = lake.read().select(F.lit("lake").alias("destination"), "*")
    rejected = dead_letters.read().select(
        F.lit("dead_letter").alias("destination"), "raw_json"
    )
    return readings.unionByName(rejected, allowMissingColumns=True)


def _parse_and_materialize(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parse the files and materialize the rows for both outputs. Only rejects keep ``raw_json``."""
    lines = spark.read.text([escape_glob(path) for path in paths])
    payloads = lines.filter(F.trim("value") != "").select(
        decode_payload(F.col("value"))
    )
    parsed = parsing.parse_payloads(payloads.toDF("raw_json")).drop("timestamp")
    return materialize(
        parsed.withColumn("raw_json", F.when(~is_accepted(), F.col("raw_json")))
    )
