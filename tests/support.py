"""Test helpers for building small inputs and comparing tables."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path
from time import monotonic, sleep

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugelake.plans.catalog import Job, with_shared_ctes
from gaugelake.schema import (
    DEAD_LETTER_SCHEMA,
    DEAD_LETTER_REASON,
    LAKE_SCHEMA,
    MESSAGE_SCHEMA,
    UNITS,
)

START = datetime(2026, 3, 10, tzinfo=timezone.utc)
ABSENT = object()

DEVICE_TYPES = [
    ("temperature", "°C", 18.0, 30.0, 2),
    ("humidity", "%", 40.0, 70.0, 2),
    ("vibration", "g", 0.0, 1.0, 3),
    ("co2", "ppm", 400.0, 1200.0, 0),
    ("sound", "dB", 30.0, 90.0, 0),
]

_RELATIVE_TOLERANCE = 1e-8
_ABSOLUTE_TOLERANCE = 1e-9


def at(**elapsed: float) -> datetime:
    """Return a timestamp offset from ``START``, e.g. ``at(hours=2)``."""
    return START + timedelta(**elapsed)


def payload(time: datetime = START, **changes) -> str:
    """Build a JSON payload from valid defaults.

    ``changes`` overrides or adds fields. Fields set to ``ABSENT`` are omitted.
    """
    fields = {
        "device_id": "a",
        "device_type": "co2",
        "timestamp": time.isoformat(),
        "value": 500,
        "unit": "ppm",
        "status": "OK",
    } | changes
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def message(
    body: str | bytes | None, offset: int, partition: int = 0, sent: datetime = START
):
    value = body.encode() if isinstance(body, str) else body
    return offset, partition, "iot_sensors", None, value, sent, 0


def reading(
    device: str = "a",
    time: datetime = START,
    value: float = 500.0,
    status: str = "OK",
    device_type: str = "co2",
    unit: str | None = None,
):
    unit = UNITS.get(device_type, "?") if unit is None else unit
    return device, device_type, float(value), unit, status, time, time.date()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def publish_messages(topic: Path | str, rows: Iterable[Sequence]) -> None:
    """Atomically add one Parquet file of ``message`` rows to a topic directory."""
    topic_dir = Path(topic)
    filename = f"{uuid.uuid4().hex}.parquet"
    topic_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, MESSAGE_SCHEMA), topic_dir / f"_{filename}")
    (topic_dir / f"_{filename}").rename(topic_dir / filename)


def delete_last_commit(checkpoint: Path | str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the batch's output is written."""
    commit = max(
        Path(checkpoint).glob("commits/[0-9]*"), key=lambda file: int(file.name)
    )
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
    commit.unlink()


def wait_until(condition: Callable[[], bool]) -> None:
    """Poll until another thread or process satisfies ``condition``, with a two-minute timeout."""
    deadline = monotonic() + 120
    while not condition():
        assert monotonic() < deadline
        sleep(0.05)


def messages(spark: SparkSession, payloads: Iterable[str | bytes | None]) -> DataFrame:
    """Create a DataFrame of messages from one topic partition, with offsets starting at 0."""
    return create_df(
        spark,
        [message(body, offset) for offset, body in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def create_readings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, LAKE_SCHEMA)


def create_dead_letters_df(
    spark: SparkSession, payloads: Iterable[str | None], time: datetime = START
) -> DataFrame:
    rows = [(body, time, DEAD_LETTER_REASON, time.date()) for body in payloads]
    return create_df(spark, rows, DEAD_LETTER_SCHEMA)


def devices(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "device_id string, device_type string")


def device_types(
    spark: SparkSession, rows: Iterable[Sequence] = DEVICE_TYPES
) -> DataFrame:
    columns = "device_type string, unit string, low_value double, high_value double"
    return create_df(spark, rows, f"{columns}, decimal_places int")


def collect_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_column(df: DataFrame, name: str, order_by: str = "msg_offset") -> list:
    """Collect one column's values, sorted by the ``order_by`` column."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        (
            collect_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(rows, key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_sql_with_shared_views(query: str, data_dir: Path) -> pd.DataFrame:
    """Run a query that may reference the shared CTEs, such as ``usable``."""
    return run_sql(with_shared_ctes(query), data_dir).to_pandas()


def collect_job_result(job: Job, spark: SparkSession, data_dir: Path) -> pd.DataFrame:
    """Run a job and return its result as a pandas DataFrame, with timestamps in UTC."""
    return job(spark, str(data_dir)).toArrow().to_pandas()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, got, wanted in zip(
        actual.schema.names, _to_sorted_columns(actual), _to_sorted_columns(expected)
    ):
        if pa.types.is_floating(got.type):
            assert got.is_null() == wanted.is_null(), name
            np.testing.assert_allclose(
                got, wanted, _RELATIVE_TOLERANCE, _ABSOLUTE_TOLERANCE, err_msg=name
            )
        else:
            assert got == wanted, name


def list_data_files(root: Path | str) -> dict[str, int]:
    """Map each Parquet file in a table's partition directories to its modification time."""
    files = Path(str(root)).glob("*=*/**/*.parquet")
    return {str(file.relative_to(str(root))): file.stat().st_mtime_ns for file in files}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the Spark stages run inside the ``with`` block.

    On exit, the yielded counter holds ``inputBytes``, ``inputRecords`` and ``shuffleWriteRecords``.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_sc.dagScheduler().nextStageId()):
        if not spark.sparkContext.statusTracker().getStageInfo(stage_id):
            continue
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            inputBytes=stage.inputBytes(),
            shuffleWriteRecords=stage.shuffleWriteRecords(),
        )
        metrics.update(inputRecords=stage.inputRecords())


def _to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _to_sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    """Sort the table and return its columns.

    Sorts by non-float columns first so that floating-point error cannot reorder rows.
    """
    non_float = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(non_float + rounded)}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(order).columns


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        if math.isnan(got):
            return math.isnan(wanted)
        return math.isclose(
            got, wanted, rel_tol=_RELATIVE_TOLERANCE, abs_tol=_ABSOLUTE_TOLERANCE
        )
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-numeric values first so floating-point error cannot reorder rows."""
    numeric_mask = [
        isinstance(value, int | float) and not isinstance(value, bool) for value in row
    ]
    non_numeric = [
        str(value) for value, is_numeric in zip(row, numeric_mask) if not is_numeric
    ]
    numbers = [value for value, is_numeric in zip(row, numeric_mask) if is_numeric]
    return non_numeric, [
        (1, 0) if math.isnan(value) else (0, round(value, 6)) for value in numbers
    ]
