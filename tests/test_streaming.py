"""Tests for streaming job output after each micro-batch and for crash recovery."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.example_shop import ROWS
from tests.support import (
    make_shop,
    make_raw_df,
    collect_sorted_rows,
    count_input_rows,
    get_stage_metrics,
    write_shop,
)
from tillbook.session import settings
from tillbook.sources.schemas import CUSTOMERS, LINES, ORDER_FEED, ORDERS
from tillbook.sources.store import Draft
from tillbook.streaming import queries, sales

BASE_TIME = datetime(2026, 1, 1)


@pytest.fixture
def deliver(spark, example, store, tmp_path):
    """Return a helper that writes an input file, runs a streaming job and collects its output."""
    for table in (CUSTOMERS, LINES, ORDERS, ORDER_FEED):
        (tmp_path / table.name).mkdir()

    def write_batch_and_run(job, table, *rows):
        path = tmp_path / table.name / f"{uuid4()}.parquet"
        pq.write_table(make_raw_df(spark, table, rows).toArrow(), path)
        return collect_sorted_rows(job(spark, example, store.path, str(tmp_path)))

    return write_batch_and_run


def timestamp_at_hour(hour):
    return BASE_TIME + timedelta(hours=hour)


def change(change_id, order_id, status, at, day="2026-01-01", is_deleted=None, delay=0):
    return (
        change_id,
        order_id,
        1,
        day,
        status,
        is_deleted,
        timestamp_at_hour(at),
        timestamp_at_hour(at + delay),
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_interrupted_batch_is_counted_exactly_once(deliver, monkeypatch, published):
    job = queries.stream_monthly_revenue
    original_commit = Draft._commit

    def failing_commit(draft):
        if published:
            original_commit(draft)
        raise ConnectionError

    assert deliver(job, LINES, (1, 100, 10, 1, 1.0)) == [("2023-01", 1, 1.0)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "_commit", failing_commit)
        deliver(job, LINES, (2, 100, 10, 1, 20.0))
    assert deliver(job, LINES, (3, 100, 10, 1, 300.0)) == [("2023-01", 3, 321.0)]


def test_replay_into_same_store_is_idempotent(spark, example, store):
    expected = [("2023-01", 2, 120.0), ("2023-02", 2, 160.0), ("2023-04", 2, 40.0)]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                queries.stream_monthly_revenue(spark, example, store.path)
            )
            == expected
        )
        assert store.latest().number == 3


def test_lines_are_buffered_until_their_order_arrives(deliver, store):
    job, (early_line, late_line, unmatched_line) = (
        queries.stream_sales_fact,
        ROWS["lines"][:3],
    )
    assert deliver(job, LINES, early_line, unmatched_line) == []
    assert [row[0] for row in deliver(job, ORDERS, ROWS["orders"][0])] == [1]
    assert [row[0] for row in deliver(job, LINES, late_line)] == [1, 2]
    assert [
        row[0]
        for row in collect_sorted_rows(
            sales.read_unmatched_lines(store.latest(), sales.SALES_FACT)
        )
    ] == [3]


def test_alerts_are_raised_once_across_restarts(deliver):
    job = queries.stream_line_quality_alerts
    assert deliver(job, LINES, (1, 100, 10, 1, 10.01)) == []
    assert len(deliver(job, LINES, (2, None, 10, -1, 10.02))) == 2
    assert [row[:2] for row in deliver(job, LINES, (3, 100, None, 0, None))] == [
        (2, "DQ5_NEGATIVE_QUANTITY"),
        (2, "DQ6_PRICE_MISMATCH"),
        (3, "DQ4_ORPHANED_ORDERITEM_PRODUCT"),
    ]


def test_late_arriving_lower_id_becomes_canonical_customer(deliver):
    def register_customers(*ids):
        rows = [(customer_id, None, "", None, None) for customer_id in ids]
        duplicates = deliver(queries.stream_duplicate_registrations, CUSTOMERS, *rows)
        return [row[:2] for row in duplicates]

    assert register_customers(5, 7) == [(7, 5)]
    assert register_customers(6) == [(6, 5), (7, 5)]
    assert register_customers(2) == [(5, 2), (6, 2), (7, 2)]


def test_late_order_merges_two_purchase_sessions(deliver):
    def place_orders(*days):
        rows = [(day.toordinal(), 1, day.isoformat(), "Completed") for day in days]
        return deliver(queries.stream_purchase_spells, ORDERS, *rows)

    first, middle, last = (date(2024, 1, 1) + timedelta(days) for days in (0, 30, 60))
    assert place_orders(first, last) == [(1, first, first, 1), (1, last, last, 1)]
    assert place_orders(middle) == [(1, first, last, 3)]


def test_status_board_applies_updates_and_ignores_stale_changes(deliver):
    def apply_changes(*changes):
        return deliver(queries.stream_order_status_board, ORDER_FEED, *changes)

    inserts = change(1, 1, "Pending", at=0), change(2, 2, "Pending", at=0)
    assert apply_changes(*inserts) == [("2026-01", "Pending", 2)]
    update = change(3, 1, None, at=5, day="soon")
    delete = change(4, 2, None, 5, is_deleted=True)
    assert apply_changes(update, delete) == [(None, None, 1)]
    assert apply_changes(*inserts, change(5, 2, "Completed", at=4)) == [(None, None, 1)]


def test_feed_health_deduplicates_redelivered_changes(deliver):
    late = change(1, None, None, at=6, delay=2)
    on_time = change(2, 1, None, at=6, delay=1)
    deliver(queries.stream_feed_health, ORDER_FEED, late)
    health = deliver(queries.stream_feed_health, ORDER_FEED, late, late, on_time)
    assert health == [(timestamp_at_hour(start), 4, 2, 1) for start in (-12, -6, 0, 6)]


def test_overdue_alerts_use_feed_time_and_can_be_retracted(deliver):
    def apply_changes(*changes):
        return deliver(queries.stream_pending_overdue, ORDER_FEED, *changes)

    assert (
        apply_changes(change(1, 1, "Pending", at=10), change(2, 1, "Completed", at=5))
        == []
    )
    assert apply_changes(change(3, 2, None, at=58)) == []
    assert apply_changes(change(4, 2, None, at=59)) == [
        (1, timestamp_at_hour(10), None)
    ]
    assert apply_changes(change(5, 1, "Pending", at=0)) == []


def test_jobs_sharing_a_store_each_consume_all_changes(deliver):
    deliver(
        queries.stream_order_status_board, ORDER_FEED, change(1, 1, "Pending", at=0)
    )
    overdue = deliver(
        queries.stream_pending_overdue, ORDER_FEED, change(2, 2, None, at=49)
    )
    assert overdue == [(1, timestamp_at_hour(0), None)]


def test_orphan_lines_are_reported_until_their_order_arrives(deliver):
    job = queries.stream_orphan_lines
    early_line = (1, 7, None, None, 0.125)
    null_key_line = (2, None, 3, 1, 1.0)
    assert deliver(job, LINES, early_line, null_key_line) == [
        (1, 7, None, None, 0.13),
        null_key_line,
    ]
    assert deliver(job, ORDERS, (7, None, "never", None)) == [null_key_line]
    assert deliver(job, LINES, (3, 7, 3, 1, 1.0)) == [null_key_line]


def test_live_stream_resumes_from_backfill_state(spark, example, store, deliver):
    jobs = (
        partial(queries.stream_monthly_revenue, until=date(2023, 1, 31)),
        queries.stream_duplicate_registrations,
    )
    assert [
        len(collect_sorted_rows(job(spark, example, store.path))) for job in jobs
    ] == [1, 1]
    assert deliver(jobs[0], LINES, (11, 100, 10, 1, 5.0)) == [("2023-01", 3, 125.0)]
    duplicates = deliver(
        jobs[1], CUSTOMERS, (5, "ann lee", "ann@example.com", None, None)
    )
    assert [row[:2] for row in duplicates] == [(2, 1), (5, 1)]


@pytest.mark.parametrize(
    "job, past, table",
    [
        (queries.stream_order_status_board, ORDER_FEED, ORDER_FEED),
        (queries.stream_pending_overdue, ORDER_FEED, ORDER_FEED),
        (queries.stream_orphan_lines, ORDERS, LINES),
        (queries.stream_duplicate_registrations, CUSTOMERS, CUSTOMERS),
    ],
)
def test_small_batch_with_late_row_avoids_full_state_scan(
    spark, deliver, job, past, table
):
    num_rows = 100_000
    row_factories = {
        ORDER_FEED.name: lambda n, batch: change(
            batch * num_rows + n, n, "Pending", at=100 * batch
        ),
        ORDERS.name: lambda n, batch: (n, 1, "2024-01-01", "Completed"),
        LINES.name: lambda n, batch: (batch * num_rows + n, n, 10, 1, 1.0),
        CUSTOMERS.name: lambda n, batch: (
            batch * num_rows + n,
            f"name {n // 2}",
            "",
            None,
            None,
        ),
    }
    with settings(spark, {"parquet.page.row.count.limit": "500"}):
        deliver(job, past, *(row_factories[past.name](n, 0) for n in range(num_rows)))
        deliver(job, table, row_factories[table.name](num_rows - 1, 1))

    def run_and_check_input_rows(*args):
        assert 0 < count_input_rows(spark, lambda: job(*args)) < num_rows / 5
        return spark.range(0)

    deliver(
        run_and_check_input_rows,
        table,
        *(row_factories[table.name](n, 2) for n in (3, num_rows - 2, num_rows - 1)),
    )


@pytest.mark.parametrize(
    "job, result_rows",
    [(queries.stream_monthly_revenue, 1), (queries.stream_sales_fact, 2)],
)
def test_small_batch_avoids_full_scan_of_lookup_tables(
    spark, deliver, tmp_path, job, result_rows
):
    num_rows = 50_000
    orders = [(n, n, "2024-01-01", "Completed") for n in range(num_rows)]
    customers = [(n, "name", None, None, None) for n in range(num_rows)]
    products = [(n, "name", None, 1.0) for n in range(num_rows)]
    data_dir = tmp_path / "shop"
    shop_path = write_shop(
        spark, data_dir, customers=customers, products=products, orders=orders
    )
    for path in data_dir.iterdir():
        pq.write_table(pq.read_table(path), path, row_group_size=500)

    def run_on_large_shop(spark, _, *dirs):
        return job(spark, shop_path, *dirs)

    def run_and_check_input_rows(*args):
        results = []
        assert (
            0
            < count_input_rows(spark, lambda: results.append(run_on_large_shop(*args)))
            < num_rows / 5
        )
        return results[0]

    if job is queries.stream_sales_fact:
        with settings(spark, {"parquet.page.row.count.limit": "500"}):
            deliver(run_on_large_shop, ORDERS, *orders)
    assert (
        len(
            deliver(
                run_and_check_input_rows,
                LINES,
                *((n, n, n, 1, 1.0) for n in (3, num_rows - 1)),
            )
        )
        == result_rows
    )


def test_late_lines_with_sparse_keys_scan_stored_orders_once(spark, deliver):
    job = queries.stream_sales_fact
    num_orders = 20_000
    deliver(
        job, ORDERS, *((n, 1, "2024-01-01", "Completed") for n in range(num_orders))
    )
    late_lines = [(n, n, 10, 1, 1.0) for n in range(0, num_orders, 50)]
    fact_rows = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = get_stage_metrics(
            spark, lambda: fact_rows.extend(deliver(job, LINES, *late_lines))
        )
    assert [row[0] for row in fact_rows] == [line[0] for line in late_lines]
    assert sum(stage.inputRecords() for stage in stages) < 1.5 * num_orders
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * num_orders


def test_sales_fact_joins_duplicate_keys_but_not_null_keys(deliver):
    job = queries.stream_sales_fact
    order = (7, 1, "never", None)
    early_line = (1, 7, 10, None, 1.0)
    assert deliver(job, LINES, early_line, early_line, (2, None, 10, 1, 1.0)) == []
    fact_rows = deliver(
        job, ORDERS, order, order, (None, 1, None, None), (8, None, None, None)
    )
    assert fact_rows == [(1, 7, None, None, 1, "oslo", 10, "office", None, None)] * 4
    late_lines = (
        (3, 7, 10, 1, 1.0),
        (4, None, 10, 1, 1.0),
        (5, 8, 10, 1, 1.0),
        (6, 7, None, 1, 1.0),
    )
    assert [row[0] for row in deliver(job, LINES, *late_lines)] == [1, 1, 1, 1, 3, 3]
    assert len(deliver(job, LINES)) == 6


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_sales_fact_writes_each_line_exactly_once_after_crash(
    deliver, monkeypatch, published
):
    job = queries.stream_sales_fact
    original_commit = Draft._commit

    def failing_commit(draft):
        if published:
            original_commit(draft)
        raise ConnectionError

    deliver(job, LINES, ROWS["lines"][0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "_commit", failing_commit)
        deliver(job, ORDERS, ROWS["orders"][0])
    assert [row[0] for row in deliver(job, LINES, ROWS["lines"][1])] == [1, 2]


def test_sales_fact_leaves_no_line_shuffle_data_on_disk(spark, deliver):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    job = queries.stream_sales_fact
    num_lines = 20_000
    files_before = list_shuffle_files()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deliver(job, ORDERS, ROWS["orders"][0])
        assert (
            len(deliver(job, LINES, *((n, 100, 10, 1, 1.0) for n in range(num_lines))))
            == num_lines
        )
    assert (
        sum(
            file.stat().st_size
            for file in list_shuffle_files() - files_before
            if file.exists()
        )
        < num_lines
    )


def test_orphan_lines_state_holds_only_order_ids_and_unmatched_lines(
    deliver, store, monkeypatch
):
    job = queries.stream_orphan_lines
    original_cached = sales._cached
    cached_row_counts = []
    monkeypatch.setattr(
        sales,
        "_cached",
        lambda df: cached_row_counts.append(df.count()) or original_cached(df),
    )
    deliver(job, ORDERS, ROWS["orders"][0])
    assert [row[0] for row in deliver(job, LINES, *ROWS["lines"][:3])] == [3]
    assert cached_row_counts == [0, 1]
    assert store.read(f"{sales.ORPHAN_LINES}_orders").columns == ["order_id"]
    assert store.read(f"{sales.ORPHAN_LINES}_early").columns == list(LINES.columns)


def test_orphan_lines_include_duplicates_and_null_order_ids(deliver):
    job = queries.stream_orphan_lines
    early_line = (1, 7, 10, 1, 1.0)
    null_key_line = (2, None, 10, 1, 1.0)
    all_null_line = (None,) * 5
    assert deliver(job, ORDERS) == []
    assert deliver(job, LINES, early_line, early_line, null_key_line) == [
        early_line,
        early_line,
        null_key_line,
    ]
    order = (7, None, None, None)
    assert deliver(job, ORDERS, order, order, (None,) * 4) == [null_key_line]
    assert deliver(job, LINES, early_line, all_null_line) == [
        all_null_line,
        null_key_line,
    ]


def test_orphan_lines_job_resumes_from_state_with_extra_columns(spark, deliver, store):
    shop = make_shop(spark, orders=ROWS["orders"][:1], lines=ROWS["lines"][2:4])
    with store.publish() as draft:
        draft.append(f"{sales.ORPHAN_LINES}_orders", shop.orders)
        draft.append(f"{sales.ORPHAN_LINES}_early", shop.lines)
    job = queries.stream_orphan_lines
    assert [row[0] for row in deliver(job, LINES, ROWS["lines"][0])] == [3, 4]
    assert deliver(job, ORDERS, ROWS["orders"][1]) == [ROWS["lines"][3]]
