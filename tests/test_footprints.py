"""Tests for shuffle volume, write volume and per-task data size. All rows are synthetic."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from tests.awkward_shop import write_edge_case_tables
from tests.support import (
    assert_matches_definition,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    get_stage_metrics,
    write_shop,
)
from tillbook.catalog import discover_queries
from tillbook.models import recommendations
from tillbook.operators import centrality, cooccurrence, spreading
from tillbook.operators.spreading import lookup_join_with_hot_keys
from tillbook.session import settings

QUERIES = discover_queries()
BYTES_PER_TASK = "tillbook.operators.spreading.BYTES_PER_TASK"
LINE_COUNT = 6000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def bags(spark, tmp_path_factory):
    """Write a skewed dataset with a few orders and one product on 90% of the lines."""
    return write_shop(
        spark,
        tmp_path_factory.mktemp("bags"),
        customers=[(1, "Ann Lee", None, "Oslo", None)],
        products=[(0, "Bag", "bags", 0.1), (1, "Pen", "office", 1.0)],
        orders=[(n, 1, "2024-01-01", "Completed") for n in range(6)],
        lines=[
            (n, n // 1000, 0 if n % 10 else n // 10, 1, 1.0) for n in range(LINE_COUNT)
        ],
    )


@pytest.fixture(scope="module")
def walk_ins(spark, tmp_path_factory):
    """Write a skewed dataset of single-line orders, about 90% of them from one customer."""
    ids = range(LINE_COUNT)
    return write_shop(
        spark,
        tmp_path_factory.mktemp("walk_ins"),
        customers=[(n, "Ann Lee", None, "Oslo", "2023-12-01") for n in range(7)],
        products=[(1, "Pen", "office", 1.0)],
        orders=[(n, 0 if n % 10 else n % 7, "2024-01-01", "Completed") for n in ids],
        lines=[(n, n, 1, 1, 1.0) for n in ids],
    )


@pytest.fixture
def outgrown(spark, walk_ins, monkeypatch):
    """Yield `walk_ins`, configured to need more tasks than there are shuffle partitions."""
    monkeypatch.setattr(
        BYTES_PER_TASK, (Path(walk_ins) / "shop_orders.parquet").stat().st_size - 1
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield walk_ins


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write a dataset with one order per customer, each for a distinct amount."""
    ids = range(LINE_COUNT)
    return write_shop(
        spark,
        tmp_path_factory.mktemp("crowd"),
        customers=[(n, "Ann Lee", None, "Oslo", "2023-12-01") for n in ids],
        orders=[(n, n, f"2025-12-{31 - n % 20}", "Completed") for n in ids],
        lines=[(n, n, 1, 1, n + 1.0) for n in ids],
    )


@pytest.fixture
def crowded(spark, crowd, monkeypatch):
    """Yield `crowd`, configured so its customers exceed the shuffle partitions' capacity."""
    monkeypatch.setattr(
        BYTES_PER_TASK, (Path(crowd) / "shop_orders.parquet").stat().st_size // 8
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield crowd


def simulate_large_input(monkeypatch, folder):
    lines_path = Path(folder) / "shop_order_items.parquet"
    monkeypatch.setattr(BYTES_PER_TASK, lines_path.stat().st_size // 2)


def record_calls(monkeypatch, module, name) -> list[tuple]:
    """Patch a function with a spy and return the list that records each call's arguments."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def make_checked_action(spark, query_name, folder):
    return lambda: assert_matches_definition(
        QUERIES[query_name](spark, folder), query_name, folder
    )


def assert_preserves_parallelism(spark, action):
    task_counts = [
        stage.numTasks()
        for stage in get_stage_metrics(spark, action)
        if stage.shuffleReadRecords()
    ]
    assert max(task_counts) >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def assert_task_size_bounded(spark, action):
    rows_per_task = (
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in get_stage_metrics(spark, action)
    )
    assert max(rows_per_task) < LINE_COUNT / 3


def get_compression_codecs(folder) -> set[str]:
    footers = map(
        pq.read_metadata, Path(folder.removeprefix("file:")).rglob("part-*.parquet")
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_purchase_spells_avoid_per_customer_python_calls(spark, awkward, monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)
    make_checked_action(spark, "stream_purchase_spells", awkward)()


def test_recommendations_materialize_only_top_k_and_are_independent_of_task_size(
    spark, small_tables, monkeypatch
):
    materialize_calls = record_calls(monkeypatch, recommendations, "materialize")
    expected = collect_sorted_rows(
        QUERIES["product_recommendations"](spark, small_tables)
    )
    assert expected and "place" in materialize_calls[-1][0].columns
    monkeypatch.setattr(recommendations, "OWNED_PER_TASK", 8)
    assert (
        collect_sorted_rows(QUERIES["product_recommendations"](spark, small_tables))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [[], [1, 3]])
def test_hot_key_lookup_join_matches_regular_join(spark, hot, how):
    df = spark.sql("SELECT * FROM VALUES 1, 1, 2, 3, 4, NULL AS rows(key)")
    lookup_df = spark.sql(
        "SELECT key, 'x' AS text FROM VALUES 1, 1, 2, 2, 5, NULL AS known(key)"
    )
    result_df = lookup_join_with_hot_keys(hot, df, lookup_df, "key", how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_sales_cube_does_not_shuffle_hot_product_lines(
    spark, bags, awkward, monkeypatch
):
    simulate_large_input(monkeypatch, bags)
    assert (
        count_shuffled_rows(spark, make_checked_action(spark, "sales_cube", bags))
        < LINE_COUNT / 2
    )
    simulate_large_input(monkeypatch, awkward)
    make_checked_action(spark, "sales_cube", awkward)()


def test_hot_product_price_history_is_broadcast(spark, awkward, monkeypatch):
    simulate_large_input(monkeypatch, awkward)
    monkeypatch.setattr("tillbook.operators.spreading.HOT_SHARE", 0.05)
    audit_df = QUERIES["dq_price_as_of_order"](spark, awkward)
    assert "BroadcastHashJoin [product_id" in get_executed_plan(audit_df)
    assert_matches_definition(audit_df, "dq_price_as_of_order", awkward)


def test_edges_are_partitioned_in_one_shuffle(spark):
    baskets = cooccurrence.split_baskets(
        spark.range(40).selectExpr("0 AS basket", "id AS item")
    )
    edges = centrality._partition_edges(baskets, centrality._degrees(baskets))
    assert 40 * 39 <= count_shuffled_rows(spark, edges.collect) < 1.5 * 40 * 39


@pytest.mark.parametrize("most_blocks, broadcast", [(100, True), (2, False)])
def test_bitmap_semi_join_matches_left_semi_join(
    spark, tmp_path, monkeypatch, most_blocks, broadcast
):
    ids = [None, -(2**63), 2**63 - 1, 2**40, *range(-4200, 4200)]
    lookup_ids = [*ids[:3], *ids[5::3], *ids[5::7], -4096, -1, 0, 63, 64, 4095]
    pq.write_table(pa.table({"key": ids * 2}), tmp_path / "rows.parquet")
    pq.write_table(pa.table({"key": lookup_ids}), tmp_path / "known.parquet")
    df, lookup_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("rows", "known")
    )
    monkeypatch.setattr(BYTES_PER_TASK, (tmp_path / "rows.parquet").stat().st_size // 2)
    monkeypatch.setattr(spreading, "MAX_ID_BLOCKS", most_blocks)
    result_df = spreading.bitmap_semi_join(df, lookup_df, "key")
    assert ("getbit" in get_executed_plan(result_df)) == broadcast
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left_semi")
    )
