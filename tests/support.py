"""Test helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tillbook import Shop
from tillbook.definitions import get_definition_sql
from tillbook.session import summary_frame
from tillbook.sources import schemas

TABLES = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDERS,
    "lines": schemas.LINES,
    "staging": schemas.CUSTOMER_STAGING,
    "feed": schemas.ORDER_FEED,
    "uploads": schemas.ITEM_UPLOADS,
    "price_log": schemas.PRICE_LOG,
}

# Disable auto-broadcast and partition coalescing so small tables are planned like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_raw_df(spark, table, rows):
    return summary_frame(spark, rows, table.raw_schema())


def make_shop(spark, **rows) -> Shop:
    """Build a Shop from raw rows keyed by table name. Omitted tables are empty."""
    rows_by_table = {TABLES[name]: table_rows for name, table_rows in rows.items()}
    return Shop(lambda table: make_raw_df(spark, table, rows_by_table.get(table, [])))


def write_shop(spark, folder, **rows) -> str:
    """Write the raw tables from `make_shop` to `folder` as Parquet and return the path."""
    Path(folder).mkdir(exist_ok=True)
    shop = make_shop(spark, **rows)
    for table in TABLES.values():
        pq.write_table(shop.raw(table).toArrow(), f"{folder}/{table.name}.parquet")
    return str(folder)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(df), key=_sort_key)


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def files_in(folder) -> dict[str, int]:
    """Map each file path under `folder` to its modification time in nanoseconds."""
    paths = Path(str(folder).removeprefix("file:")).rglob("*")
    return {str(path): path.stat().st_mtime_ns for path in paths if path.is_file()}


def list_scratch_tables(spark) -> set[str]:
    """Return the names of the intermediate tables in the checkpoint directory."""
    return {
        path.name for path in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_input_rows(spark, action) -> int:
    """Run `action` and count the rows its stages read from files and caches."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, action))


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and count the shuffle records its stages write."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, action)
    )


def get_stage_metrics(spark, action) -> list:
    """Run `action` and return the Spark metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def connect_duckdb(folder):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_definition(result_df, query_name, folder):
    """Assert that the result's columns, types and rows match the query's SQL definition."""
    actual = result_df.toArrow()
    expected = (
        connect_duckdb(folder).sql(get_definition_sql(query_name)).to_arrow_table()
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    return [(value is not None, value) for value in row]
