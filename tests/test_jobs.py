"""Tests for job output after reruns, interruptions and invalid input."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import make_edge_case_rows
from tests.example_shop import ROWS
from tests.support import files_in, make_shop, collect_sorted_rows, write_shop
from tillbook import open_shop
from tillbook.plans import queries, suites, tuning
from tillbook.sources.layouts import stored_bucket_count, read_by_key
from tillbook.sources.schemas import ORDERS


def read_stored_tables(store):
    return {
        name: collect_sorted_rows(store.read(name)) for name in store.latest().names
    }


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "shop_orders.csv").write_text(
        "customer_id,order_id,order_date,status\n1,2,,\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        open_shop(spark, str(tmp_path), "csv").orders.collect()


@pytest.mark.parametrize("copies", [0, 2], ids=["empty", "repeated_and_null"])
def test_shared_tables_do_not_change_suite_results(spark, monkeypatch, copies):
    def run_suites():
        suite = [
            *suites.analytics_suite(shop),
            *suites.quality_suite(shop, date(2023, 3, 1)),
        ]
        return {query.name: collect_sorted_rows(query.result()) for query in suite}

    edge_case_rows = {
        name: [*rows, (None,) * len(rows[0])] * copies for name, rows in ROWS.items()
    }
    shop = make_shop(spark, **edge_case_rows)
    shared_results = run_suites()
    monkeypatch.setattr(suites._Shared, "get", lambda _: None)
    assert shared_results == run_suites()


def test_layout_is_reused_until_source_changes(spark, store, tmp_path):
    def get_period_spend():
        period = date(2023, 1, 1), date(2023, 1, 31)
        return collect_sorted_rows(
            queries.period_spend_tuned_layout(spark, raw_dir, store.path, *period)
        )

    raw_dir = write_shop(spark, tmp_path / "raw tables", **ROWS)
    assert get_period_spend() == [(1, 3, 19.99)]
    layout_files = files_in(store.path)
    assert (
        get_period_spend() == [(1, 3, 19.99)] and files_in(store.path) == layout_files
    )

    write_shop(spark, raw_dir, orders=ROWS["orders"], lines=ROWS["lines"][:1])
    assert get_period_spend() == [(1, 1, 20.0)]


def test_layouts_preserve_all_rows_and_isolate_hot_keys(spark, store):
    shop = make_shop(spark, **make_edge_case_rows())
    names = tuning.ORDERS_BY_DATE, tuning.ORDERS_BY_ID, tuning.LINES_BY_ORDER
    version = tuning.build_layouts(shop, store, *names, buckets=8)
    for name in names[:2]:
        assert collect_sorted_rows(
            version.read(name).select(*ORDERS.columns)
        ) == collect_sorted_rows(shop.orders)

    for table in spark.catalog.listTables(pattern="tillbook_*"):
        spark.sql(f"DROP TABLE {table.name}")
    bucketed_df, overflow_df = read_by_key(version, tuning.LINES_BY_ORDER).parts
    assert collect_sorted_rows(bucketed_df.union(overflow_df)) == collect_sorted_rows(
        shop.lines.drop("price_cents")
    )
    assert collect_sorted_rows(overflow_df.select("order_id").distinct()) == [
        (None,),
        (9,),
    ]


def test_order_and_line_bucket_counts_scale_with_line_count(
    spark, store, tmp_path, monkeypatch
):
    def build_and_count_buckets(**options):
        names = tuning.ORDERS_BY_ID, tuning.LINES_BY_ORDER
        version = tuning.build_layouts(
            open_shop(spark, raw_dir), store, *names, **options
        )
        return {stored_bucket_count(version, name) for name in names}

    monkeypatch.setattr("tillbook.sources.layouts.ROWS_PER_BUCKET", 10)
    raw_dir = write_shop(spark, tmp_path / "raw", **ROWS)
    (initial_buckets,) = build_and_count_buckets()
    write_shop(
        spark,
        raw_dir,
        **{**ROWS, "lines": [(n, n, 1, 1, 1.0) for n in range(initial_buckets * 20)]},
    )
    assert build_and_count_buckets() == {
        2 * initial_buckets
    } and build_and_count_buckets(buckets=3) == {3}
