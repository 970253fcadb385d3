"""Read and write unpartitioned Parquet tables, stored in a data directory as ``<name>.parquet``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugelake.schema import TABLE_SCHEMAS
from gaugelake.session import TABLE_WRITE_CONF, session_defaults
from gaugelake.sources.paths import HadoopPath

# The first value is Spark's default minimum file split size. Parsing or serializing JSON is so much
# slower than reading that the second, smaller size already justifies a task.
_BYTES_PER_READ_TASK = 4 * 2**20
_BYTES_PER_JSON_TASK = 64 * 2**10

_BATCH_BYTES_PER_CORE = 2**30
_COMPLETION_MARKER = "_whole.json"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that caps micro-batch size, so a restart redoes at most one bounded batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read from ``path``, if JSON processing would leave most cores idle.

    Large inputs are never shuffled, since they already have a partition for every core.
    """
    num_files, size_bytes = HadoopPath(df.sparkSession, path).usage()
    target_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_JSON_TASK,
    )
    read_tasks = max(1, num_files + size_bytes // _BYTES_PER_READ_TASK)
    return df.repartition(target_tasks) if target_tasks > 2 * read_tasks else df


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and read it back. Fails if the path already exists."""
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_part(df: DataFrame, parent: HadoopPath, name: str) -> None:
    """Write ``df`` to a new directory under ``parent``, then add a completion marker."""
    attempt_dir = parent / f"{name}.{uuid.uuid4().hex}"
    _write(df, attempt_dir.uri)
    (attempt_dir / _COMPLETION_MARKER).write_json(name)


def list_completed_parts(parent: HadoopPath) -> dict[str, str]:
    """Map the name of each part completed by ``write_part`` to its directory, sorted by name."""
    part_dirs = [marker.parent for marker in parent.glob(f"*/{_COMPLETION_MARKER}")]
    return {part_dir.name.partition(".")[0]: part_dir.uri for part_dir in part_dirs}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def _write(df: DataFrame, path: str) -> None:
    with session_defaults(df.sparkSession, TABLE_WRITE_CONF):
        df.write.parquet(path)
