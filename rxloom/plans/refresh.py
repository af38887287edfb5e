"""Resumable warehouse refresh that runs all full loads from a single entry point."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.parallel import run_in_parallel
from rxloom.plans.calendars.jobs import business_calendar
from rxloom.plans.charts.jobs import ring_chart_points
from rxloom.plans.inventory.jobs import inventory_report
from rxloom.plans.patients.jobs import referral_attributes, therapy_stints
from rxloom.plans.sales.jobs import sales_fact_load
from rxloom.plans.sales.reload import MONTH_COLUMN
from rxloom.plans.trade.current import build_restated_history_sql
from rxloom.plans.trade.jobs import restated_history
from rxloom.session import bounded_tasks
from rxloom.settings import AS_OF
from rxloom.sources.files import SharedPath
from rxloom.sources.named import ensure_database, register_table, register_view
from rxloom.sources.schemas import SCHEMAS
from rxloom.sources.tables import (
    CATALOG_PREFIX,
    Source,
    get_catalog_name,
    read_table,
    read_tables,
)
from rxloom.sources.warehouse import Warehouse


class Load(NamedTuple):
    """A job that rebuilds one table from source tables only, so loads can run in any order."""

    job: Callable[..., DataFrame]
    table: str
    inputs: Sequence[str]
    takes_as_of: bool = False


_SALES_INPUTS = """
    staged_sales pack_feed indication_feed weekly_feed outlet_xref org_edges entity_master lookups
""".split()

# Start the longest-running load first so that the others overlap with it.
LOADS = {
    load.job.__name__: load
    for load in (
        Load(sales_fact_load, "sales_fact", _SALES_INPUTS),
        Load(
            restated_history, "restated_history", ["trade_history", "trade_overrides"]
        ),
        Load(
            inventory_report, "inventory_report", ["site_inventory"], takes_as_of=True
        ),
        Load(
            referral_attributes,
            "referral_attributes",
            ["status_log", "lookups"],
            takes_as_of=True,
        ),
        Load(therapy_stints, "therapy_stints", ["status_log"], takes_as_of=True),
        Load(ring_chart_points, "ring_chart_points", ["staged_sales"]),
        Load(business_calendar, "business_calendar", ["lookups"]),
    )
}


def warehouse_refresh(
    spark: SparkSession,
    data_dir: Source,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    as_of: date = AS_OF,
    jobs: Sequence[str] = tuple(LOADS),
    resume: bool = True,
) -> DataFrame:
    """Validate the inputs, run the selected loads, and return each one's published row count.

    If the last refresh of this output folder had the same arguments and didn't finish, only its
    unfinished loads are run; pass ``resume=False`` if the inputs have changed since. A failed load
    doesn't stop the others, and its error is raised at the end.

    If ``database`` is set, each table is registered there under its job name. The loads then write
    to a new ``releases/<number>`` folder, and the catalog entries are repointed once all loads
    finish, so readers never see a partial table. If the inputs are catalog tables,
    ``restated_history`` is registered as a view over them.
    """
    if not jobs or not set(jobs) <= set(LOADS):
        raise ValueError(f"choose jobs from {list(LOADS)}, not {list(jobs)}")
    loads = {name: load for name, load in LOADS.items() if name in jobs}
    warehouse = Warehouse(spark, output_dir)

    with warehouse.logged_run("warehouse_refresh", as_of), bounded_tasks(spark):
        inputs = sorted({table for load in loads.values() for table in load.inputs})
        run_in_parallel(
            spark, *(partial(read_table, spark, data_dir, table) for table in inputs)
        )
        run_args = {"data_dir": str(data_dir), "as_of": str(as_of), "jobs": list(loads)}
        checkpoint_dir = _get_checkpoint_folder(
            warehouse, run_args | {"database": database}, resume
        )
        release_dir = warehouse.root / f"releases/{checkpoint_dir.name()}"
        target = Warehouse(spark, str(release_dir)) if database else warehouse
        run_load = partial(_run_unless_done, target, checkpoint_dir, data_dir, as_of)
        run_in_parallel(spark, *(partial(run_load, load) for load in loads.values()))
        if database:
            ensure_database(database, warehouse.root)
            _register_in_catalog(target, data_dir, database, list(loads))
            _remove_superseded(warehouse.root / "releases", release_dir)
        (checkpoint_dir / "finished.json").create_json(True)

    row_counts = (
        target.table(load.table)
        .read()
        .selectExpr(
            f"'{name}' AS job_name", "'succeeded' AS status", "count(*) AS row_count"
        )
        for name, load in loads.items()
    )
    return reduce(DataFrame.union, row_counts)


def catalog_publish(
    spark: SparkSession,
    data_dir: Source,
    *,
    output_dir: str | None = None,
    database: str = "rxloom_reporting",
    source_database: str = "rxloom_sources",
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the six main tables and the restatement view to the catalog, and profile them.

    The loads read catalog tables, so tables in a data folder are first registered as is in
    ``source_database``. The result has one row per published column, with its non-null count.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("catalog_publish", as_of):
        if not get_catalog_name(data_dir, "trade_history"):
            ensure_database(source_database, warehouse.root)
            for name in SCHEMAS:
                path = SharedPath(spark, f"{data_dir}/{name}.parquet")
                register_table(f"{source_database}.{name}", path)
            data_dir = CATALOG_PREFIX + source_database
        table_jobs = [name for name in LOADS if name != "restated_history"]
        job_kwargs = {
            "output_dir": str(warehouse.root),
            "as_of": as_of,
            "resume": False,
        }
        read_tables(spark, data_dir, *LOADS["restated_history"].inputs)
        warehouse_refresh(
            spark, data_dir, database=database, jobs=table_jobs, **job_kwargs
        )
        _register_in_catalog(warehouse, data_dir, database, ["restated_history"])
    return reduce(
        DataFrame.union, (_profile_columns(spark, database, name) for name in LOADS)
    )


def _register_in_catalog(
    warehouse: Warehouse, source: Source, database: str, jobs: list[str]
) -> None:
    for name in jobs:
        inputs = [get_catalog_name(source, table) for table in LOADS[name].inputs]
        if name == "restated_history" and all(inputs):
            register_view(
                warehouse.spark,
                f"{database}.{name}",
                build_restated_history_sql(*inputs),
            )
        else:
            table = warehouse.table(LOADS[name].table)
            register_table(
                f"{database}.{name}", table.path, table.read().drop(MONTH_COLUMN).schema
            )


def _remove_superseded(releases_dir: SharedPath, current_release: SharedPath) -> None:
    """Remove the tables superseded by ``current_release``, but only if this process wrote them."""
    tables = current_release.names()
    for old_release in set(releases_dir.names()) - {current_release.name()}:
        for table in tables:
            (releases_dir / f"{old_release}/{table}").remove_if_own()


def _profile_columns(spark: SparkSession, database: str, name: str) -> DataFrame:
    df = spark.table(f"{database}.{name}")
    is_view = spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
    column_names, data_types = (F.lit(list(values)) for values in zip(*df.dtypes))
    count_exprs = ", ".join(f"count(`{column}`)" for column in df.columns)
    counts = df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS filled")
    return counts.select("row_count", F.posexplode("filled")).select(
        F.lit(name).alias("object_name"),
        F.lit("view" if is_view else "table").alias("object_type"),
        F.get(column_names, "pos").alias("column_name"),
        (F.col("pos") + 1).alias("column_position"),
        F.get(data_types, "pos").alias("data_type"),
        "row_count",
        F.col("col").alias("filled_rows"),
    )


def _get_checkpoint_folder(
    warehouse: Warehouse, run_args: dict, resume: bool
) -> SharedPath:
    """Return the checkpoint folder of the refresh to resume, or create a new one."""
    refreshes_dir = warehouse.root / "refreshes"
    latest_run = max(map(int, refreshes_dir.names()), default=0)
    latest_dir = refreshes_dir / f"{latest_run:08d}"
    markers = latest_dir.names()
    is_incomplete = "arguments.json" in markers and "finished.json" not in markers
    if (
        resume
        and is_incomplete
        and (latest_dir / "arguments.json").read_json() == run_args
    ):
        return latest_dir
    checkpoint_dir = refreshes_dir / f"{latest_run + 1:08d}"
    (checkpoint_dir / "arguments.json").create_json(run_args)
    return checkpoint_dir


def _run_unless_done(
    warehouse: Warehouse,
    progress: SharedPath,
    data_dir: Source,
    as_of: date,
    load: Load,
) -> None:
    def get_marker_path() -> SharedPath:
        # Include the version so that a table overwritten since the last attempt is reloaded.
        return progress / f"{load.table}-{warehouse.table(load.table).version()}.json"

    if not get_marker_path().exists():
        job_kwargs = {"as_of": as_of} if load.takes_as_of else {}
        load.job(
            warehouse.spark, data_dir, output_dir=str(warehouse.root), **job_kwargs
        )
        get_marker_path().create_json(True)
