"""Tests that each job with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from rxloom.catalog import JOBS
from rxloom.definitions import find_definition_files
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    executed_plan,
    write_tables,
)

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in find_definition_files()]

# Plan nodes that cross join, serialize rows to Python, or shuffle a table into one partition.
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "Python",
    "Exchange SinglePartition",
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return write_tables(tmp_dir, files=3, **EdgeCaseTables(seed=2).tables())
    return write_tables(tmp_dir)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir) -> dict[str, Future]:
    """Run each selected job, capturing its rows and the physical plans of its result and writes."""
    plans: ContextVar[list[str]] = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        plans.get([]).append(executed_plan(writer._df))
        original_write(writer, *args, **options)

    def run_job(name: str):
        plans.set([])
        result_df = JOBS[name](spark, data_dir)
        return result_df.toArrow(), "".join([executed_plan(result_df), *plans.get()])

    items = (item for item in request.session.items if "runs" in item.fixturenames)
    selected_jobs = {item.callspec.params["job"] for item in items}
    # Run the jobs concurrently to save time, starting with the slow streaming jobs.
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        return {
            name: pool.submit(run_job, name)
            for name in reversed(JOBS)
            if name in selected_jobs
        }


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition(job, runs, data_dir):
    rows, _ = runs[job].result()
    assert_same_rows(rows, run_sql_definition(job, data_dir))


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITIONS)
def test_job_has_no_unscalable_plan_nodes(job, runs):
    _, plan = runs[job].result()
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]
