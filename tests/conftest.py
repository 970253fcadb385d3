import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugelake.operators.slices import SLICE_ROWS_SETTING
from gaugelake.session import session_defaults
from gaugelake.sources.paths import HadoopPath
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.shuffle.partitions", "8")
        # Half-hour UTC offset with a DST change in March: results must not depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the slice size so that even small groups are treated as skewed and split."""
    with session_defaults(spark, {SLICE_ROWS_SETTING: "4"}):
        yield


@pytest.fixture(params=["whole groups", "cut groups"])
def any_slicing(request) -> None:
    """Run a test once with groups intact and once with groups split into many slices."""
    if request.param == "cut groups":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def is_stopped(monkeypatch) -> Callable[[Callable[[], object], int], bool]:
    """Return a runner that injects a failure into a job after a given number of file moves.

    The runner returns whether the job was interrupted.
    """
    original_move_to = HadoopPath.move_to

    def run(job: Callable[[], object], max_moves: int) -> bool:
        move_counter = itertools.count()

        def move_or_fail(path: HadoopPath, target: HadoopPath) -> None:
            if next(move_counter) >= max_moves:
                raise InterruptedError
            original_move_to(path, target)

        with monkeypatch.context() as patch:
            patch.setattr(HadoopPath, "move_to", move_or_fail)
            try:
                job()
            except InterruptedError:
                return True
        return False

    return run


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    return write_tables(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root) -> Path:
    """Run a test on the sample tables, and on the edge-case tables with skewed groups split."""
    if request.param == "sample":
        return data_root / "sf0.01"
    request.getfixturevalue("tiny_slices")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), empty=True)
