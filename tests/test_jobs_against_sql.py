"""Tests that jobs with reference SQL match it exactly and use scalable physical plans."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from gaugelake.operators.slices import SLICE_ROWS_SETTING
from gaugelake.plans import catalog
from tests.support import assert_matches_sql, get_physical_plan

JOBS = catalog.get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if catalog.has_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not catalog.has_sql(name)]
UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, as each leaves most cores idle on small tables."""
    data_dirs = {
        "sample": data_root / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def run_and_compare(job_name: str, dataset: str) -> DataFrame:
        session = spark.newSession()
        if dataset == "awkward":
            session.conf.set(SLICE_ROWS_SETTING, "4")
        result_df = JOBS[job_name](session, str(data_dirs[dataset]))
        assert_matches_sql(result_df, catalog.get_sql(job_name), data_dirs[dataset])
        return result_df

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_and_compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_sql_and_avoids_unscalable_operators(comparisons, name, tables):
    plan_tokens = get_physical_plan(comparisons[name, tables].result()).split()
    assert plan_tokens and UNSCALABLE_OPERATORS.isdisjoint(plan_tokens)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_handle_empty_tables(spark, empty_dir, name):
    one_row_per_query = name == "ingest_progress_table"
    assert len(JOBS[name](spark, str(empty_dir)).collect()) == (
        2 if one_row_per_query else 0
    )


@pytest.mark.parametrize(
    "name, part_of_scan",
    [
        (
            "topic_offset_gaps",
            "<msg_offset:bigint,msg_partition:bigint,msg_timestamp:timestamp>",
        ),
        (
            "fleet_audit",
            "struct<device_id:string,device_type:string,event_time:timestamp>",
        ),
        ("progress_log_lines", "duration_ms:struct<trigger_execution:bigint>"),
        ("device_drift_trend", "GreaterThanOrEqual(event_time,"),
        ("lake_partition_read", "PartitionFilters: [(coalesce(device_type"),
    ],
)
def test_column_pruning_and_predicate_pushdown(spark, awkward_dir, name, part_of_scan):
    assert part_of_scan in get_physical_plan(JOBS[name](spark, str(awkward_dir)))
