"""Generate valid, deterministic synthetic readings for load tests and demos."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.clock import MINUTE, to_epoch_micros
from gaugelake.functions.draws import seeded_randint
from gaugelake.functions.readings import severity_to_status
from gaugelake.operators.joins import join_type_attributes
from gaugelake.schema import DEVICE_TYPES, STATUSES, UNITS

# Nominal range (inclusive) and reported decimal places for each device type.
_NOMINAL_VALUES = {
    "temperature": (18, 30, 2),
    "humidity": (40, 70, 2),
    "vibration": (0, 1, 3),
    "co2": (400, 1200, 0),
    "sound": (30, 90, 0),
}

_READINGS_PER_CHUNK = 10_000


def build_default_device_types(spark: SparkSession) -> DataFrame:
    """Build a ``device_types`` table of the five default types, for deployments without one."""
    type_structs = [
        F.struct(
            F.lit(name).alias("device_type"),
            F.lit(UNITS[name]).alias("unit"),
            F.lit(float(low)).alias("low_value"),
            F.lit(float(high)).alias("high_value"),
            F.lit(decimal_places).alias("decimal_places"),
        )
        for name, (low, high, decimal_places) in _NOMINAL_VALUES.items()
    ]
    return spark.range(1).select(F.inline(F.array(type_structs)))


def generate_devices(spark: SparkSession, count: int = len(DEVICE_TYPES)) -> DataFrame:
    """Generate a ``devices`` table (``sensor_001``, ``sensor_002``, ...) with round-robin types."""
    type_index = (F.col("id") % len(DEVICE_TYPES)).cast("int")
    return spark.range(count).select(
        F.format_string("sensor_%03d", F.col("id") + 1).alias("device_id"),
        F.get(F.lit(list(DEVICE_TYPES)), type_index).alias("device_type"),
    )


def join_value_ranges(devices: DataFrame, device_types: DataFrame) -> DataFrame:
    """Join each device to its type's unit and value range, dropping devices of unknown types.

    Valid values are ``step_count`` consecutive integers starting at ``first_step``, divided by
    ``steps_per_unit``.
    """
    steps_per_unit = F.pow(F.lit(10), "decimal_places")
    # Round first so that a bound such as 0.07 * 100 = 7.000000000000001 stays in range.
    first_step = F.ceil(F.round(F.col("low_value") * steps_per_unit, 6))
    last_step = F.floor(F.round(F.col("high_value") * steps_per_unit, 6))
    return join_type_attributes(
        devices.select("device_id", "device_type"),
        device_types,
        "unit",
        steps_per_unit.alias("steps_per_unit"),
        first_step.alias("first_step"),
        (last_step - first_step + 1).alias("step_count"),
    )


def generate_readings(
    slots: DataFrame,
    start: datetime,
    interval: int,
    seed: int,
    *passthrough_columns: str,
) -> DataFrame:
    """Generate one reading per slot, a ``join_value_ranges`` row with a sequence ``number``.

    The event time is ``number`` intervals after ``start``. Value and status are sampled uniformly
    and independently.
    """

    def sample_int(upper_bound: Column | int, salt: str) -> Column:
        return seeded_randint(upper_bound, seed, salt, "device_id", "number")

    step = F.col("first_step") + sample_int(F.col("step_count"), "value")
    return slots.select(
        *passthrough_columns,
        "device_id",
        F.timestamp_micros(F.col("number") * interval + to_epoch_micros(start)).alias(
            "event_time"
        ),
        "device_type",
        (step / F.col("steps_per_unit")).alias("value"),
        "unit",
        severity_to_status(sample_int(len(STATUSES), "status").cast("int")).alias(
            "status"
        ),
    )


def fleet_readings(
    devices: DataFrame,
    device_types: DataFrame,
    per_device: int,
    start: datetime,
    interval: int = MINUTE,
    seed: int = 0,
) -> DataFrame:
    """Generate ``per_device`` evenly spaced readings for every device of a known type."""
    if per_device < 1:
        raise ValueError("per_device must be at least 1")
    last_index = F.lit(per_device - 1).cast("long")
    # Repartition chunks before exploding them so that even a small fleet uses the whole cluster.
    chunks = (
        join_value_ranges(devices, device_types)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_READINGS_PER_CHUNK))),
        )
        .repartition(
            devices.sparkSession.sparkContext.defaultParallelism, "device_id", "first"
        )
    )
    indices = F.sequence(
        "first", F.least(F.col("first") + (_READINGS_PER_CHUNK - 1), last_index)
    )
    return generate_readings(
        chunks.withColumn("number", F.explode(indices)), start, interval, seed
    )
