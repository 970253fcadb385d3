"""Load a data directory's tables in the forms used by the running pipeline."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.sources.folder_table import PartitionedTable, lake_table
from gaugelake.sources.tables import read_table, repartition_small_input, table_path
from gaugelake.sources.topic import FileTopic
from gaugelake.sources.workspace import new_scratch_path


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with enough partitions to parse or serialize its JSON on all cores."""
    return repartition_small_input(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def read_messages_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``sensor_messages``, partitioned for jobs that parse every payload."""
    return read_repartitioned_table(spark, data_dir, "sensor_messages")


def read_dead_letters_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``dead_letters``, partitioned for jobs that parse every payload."""
    return read_repartitioned_table(spark, data_dir, "dead_letters")


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``sensor_messages`` in place as a stream, starting from the earliest offsets."""
    return FileTopic(table_path(data_dir, "sensor_messages")).read_stream(spark)


def create_lake_copy(
    spark: SparkSession, data_dir: str, table_name: str = "lake_readings"
) -> PartitionedTable:
    """Create a writable scratch copy of a readings table, partitioned by date and device type."""
    lake = lake_table(spark, new_scratch_path(spark, "lake"))
    lake.create(read_table(spark, data_dir, table_name))
    return lake
