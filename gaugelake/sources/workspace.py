"""Room for intermediate results, in the shared folder named by ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gaugelake.session import session_defaults
from gaugelake.sources.paths import ScratchFolder, HadoopPath
from gaugelake.sources.tables import write_and_reload

# Let AQE coalesce cached results. Otherwise even a tiny one runs a task per shuffle partition.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_LOCAL_FOLDER_SETTING = "spark.gaugelake.localScratchDir"

log = logging.getLogger(__name__)

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for the tables written by a single job run."""
    scratch_dir = _get_scratch_root(spark) / f"{label}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", label, scratch_dir)
    return scratch_dir.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics: as the lookup side of a join, the result is broadcast only if it is
    under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise Spark uses a shuffle join, where
    adaptive query execution (AQE) can split skewed partitions.
    """
    scratch_dir = ScratchFolder(_get_scratch_root(rows.sparkSession))
    materialized_df = write_and_reload(rows, (scratch_dir / "rows").uri)
    _scratch_folders[materialized_df] = scratch_dir
    return materialized_df


def get_materialized_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``materialize``."""
    return _scratch_folders[materialized_df].usage()[1]


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read afterwards."""
    for df in materialized_dfs:
        _scratch_folders.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed."""
    with session_defaults(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> HadoopPath:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = spark.conf.get(_LOCAL_FOLDER_SETTING, None) or tempfile.mkdtemp(
            prefix="gaugelake-"
        )
        spark.conf.set(_LOCAL_FOLDER_SETTING, root)
    return HadoopPath(spark, root) / "gaugelake"
