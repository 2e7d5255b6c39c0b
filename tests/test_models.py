"""Tests for model quality on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.awkward_shop import make_edge_case_rows
from tests.support import connect_duckdb, make_shop, collect_sorted_rows, write_shop
from tillbook import open_shop
from tillbook.conventions import TRAINING_CUTOFF
from tillbook.definitions import with_common_tables
from tillbook.models import queries, training
from tillbook.models.categories import predict_categories
from tillbook.models.forecast import forecast_category_revenue
from tillbook.models.order_loss import predict_order_losses
from tillbook.models.recommendations import CONFIDENCE_SMOOTHING, recommend_products
from tillbook.models.repeat_purchase import predict_repeat_purchases
from tillbook.models.segments import train_segment_model
from tillbook.session import summary_frame

TRAIN_FILTER = "order_date <= DATE '2025-09-30'"
HOLDOUT_FILTER = "month BETWEEN '2025-10' AND '2025-12'"


@pytest.fixture(scope="module", params=["awkward", "empty"])
def odd_tables(request, spark, tmp_path_factory):
    rows = make_edge_case_rows() if request.param == "awkward" else {}
    return write_shop(spark, tmp_path_factory.mktemp("shop"), **rows)


@pytest.fixture
def shop(spark, small_tables):
    return open_shop(spark, small_tables)


def run_reference_sql(data_dir, sql):
    return sorted(connect_duckdb(data_dir).sql(with_common_tables(sql)).fetchall())


def quality(store):
    return store.latest().notes[training.QUALITY]


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def test_months_after_handles_month_ends():
    assert training.months_after(date(2025, 9, 30), 3) == date(2025, 12, 31)
    assert training.months_after(date(2024, 5, 30), -3) == date(2024, 2, 29)
    assert training.months_after(date(2025, 1, 15), -3) == date(2024, 10, 15)


def run_and_check_repeat_purchases(spark, data_dir, store):
    predictions = collect_sorted_rows(
        queries.repeat_purchase_model(spark, data_dir, store.path)
    )
    reference_sql = f"""SELECT customer_id, count(*) FILTER ({TRAIN_FILTER}) AS past, bool_or({HOLDOUT_FILTER})::INT
                 FROM headers JOIN customers USING (customer_id)
                 WHERE status = 'Completed' GROUP BY ALL HAVING past > 0"""
    assert [row[:3] for row in predictions] == run_reference_sql(
        data_dir, reference_sql
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    return predictions


def test_repeat_purchase_model_meets_quality_thresholds(spark, medium_tables, store):
    *_, labels, probabilities = zip(
        *run_and_check_repeat_purchases(spark, medium_tables, store)
    )
    auc = area_under_roc(labels, probabilities)
    assert auc >= 0.8
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.1)
    assert quality(store)["area_under_roc"] == pytest.approx(auc, rel=0.01)
    saved_model = LogisticRegressionModel.load(training.model_path(store.latest()))
    assert saved_model.numFeatures == len(store.latest().notes["features"])


def test_repeat_purchase_model_handles_edge_cases(spark, odd_tables, store):
    run_and_check_repeat_purchases(spark, odd_tables, store)


def test_holdout_orders_do_not_leak_into_repeat_purchase_model(shop, store):
    def predict_probabilities(orders_df):
        predictions_df = predict_repeat_purchases(store, shop.customers, orders_df)
        return dict(predictions_df.select("customer_id", "probability").collect())

    assert predict_probabilities(shop.orders.where(TRAIN_FILTER)) == pytest.approx(
        predict_probabilities(shop.orders)
    )


def run_and_check_order_losses(spark, data_dir, store):
    predictions = collect_sorted_rows(
        queries.order_loss_risk(spark, data_dir, store.path)
    )
    reference_sql = f"""SELECT order_id, (status <> 'Completed')::INT FROM headers
                  WHERE status IN ('Completed', 'Cancelled', 'Refunded') AND {HOLDOUT_FILTER}"""
    assert [row[:2] for row in predictions] == run_reference_sql(
        data_dir, reference_sql
    )
    assert all(0 <= row[2] <= 1 for row in predictions)
    return predictions


def test_order_loss_model_meets_quality_thresholds(spark, medium_tables, store):
    _, labels, risks = zip(*run_and_check_order_losses(spark, medium_tables, store))
    assert area_under_roc(labels, risks) >= 0.65
    assert np.mean(risks) == pytest.approx(np.mean(labels), abs=0.05)


def test_order_loss_model_handles_edge_cases(spark, odd_tables, store):
    run_and_check_order_losses(spark, odd_tables, store)


def test_holdout_labels_do_not_leak_into_order_loss_model(shop, store):
    def predict_risks(orders_df):
        predictions_df = predict_order_losses(
            store, shop.customers, orders_df, shop.lines
        )
        return dict(predictions_df.select("order_id", "risk").collect())

    relabeled_status = F.expr(
        f"if({TRAIN_FILTER} OR status != 'Completed', status, 'Refunded')"
    )
    relabeled_df = shop.orders.dropna(subset="status").withColumn(
        "status", relabeled_status
    )
    assert predict_risks(relabeled_df) == pytest.approx(predict_risks(shop.orders))


@pytest.mark.parametrize("days", [[3], [3, 3, 3], [3, 80]])
def test_fewer_distinct_customers_than_segments(spark, store, days):
    schema = "recency_days int, frequency long, monetary double"
    segments_df = train_segment_model(
        store, summary_frame(spark, [(n, 1, -9.0) for n in days], schema)
    )
    assert segments_df.count() == len(days)
    assert segments_df.select("segment").distinct().count() == len(set(days))


def test_category_model_meets_accuracy_threshold(spark, medium_tables, store):
    predictions = collect_sorted_rows(
        queries.product_category_model(spark, medium_tables, store.path)
    )
    reference_sql = """SELECT product_id, nullif(category_key, '') FROM products
               WHERE trim(product_name, ' ') <> ''"""
    assert [row[:2] for row in predictions] == run_reference_sql(
        medium_tables, reference_sql
    )
    assert {row[2] for row in predictions} <= {row[1] for row in predictions} - {None}
    accuracy = np.mean(
        [label == predicted for _, label, predicted in predictions if label]
    )
    assert accuracy >= 0.55 and quality(store)["accuracy"] == pytest.approx(accuracy)


def test_product_label_does_not_leak_into_its_own_prediction(spark):
    other_products = [
        (1, "red pen", "A"),
        (2, " RED cup", "b "),
        (3, "cup", "b"),
        (4, "?!", "a"),
    ]

    def predict_with_label(own_label):
        rows = [(*row, None) for row in [(0, "Pen", own_label), *other_products]]
        products_df = make_shop(spark, products=rows).products
        return [row[2] for row in collect_sorted_rows(predict_categories(products_df))]

    assert {predict_with_label(label)[0] for label in ("a", "b", "unique", None)} == {
        "a"
    }
    assert None not in predict_with_label(None)


def run_and_check_recommendations(spark, data_dir, store):
    """Validate recommendations and return hit counts for the model and a best-seller baseline."""
    purchases_sql = """SELECT DISTINCT customer_id, product_id FROM bought
                   JOIN customers USING (customer_id) JOIN products USING (product_id) WHERE """
    train_pairs = set(run_reference_sql(data_dir, purchases_sql + TRAIN_FILTER))
    holdout_pairs = set(run_reference_sql(data_dir, purchases_sql + HOLDOUT_FILTER))
    buyer_counts = Counter(product for _, product in train_pairs)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir, store.path)
    ):
        recommendations[customer].append(entry)

    hits = baseline_hits = 0
    for customer in {customer for customer, _ in train_pairs}:
        eligible = [
            product
            for product in best_sellers
            if (customer, product) not in train_pairs
        ]
        ranks, products, scores = [*zip(*recommendations.pop(customer, []))] or (
            (),
            (),
            (),
        )
        assert list(ranks) == [*range(1, len(eligible[:10]) + 1)]
        assert len(set(products) & set(eligible)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        hits += any((customer, product) in holdout_pairs for product in products)
        baseline_hits += any(
            (customer, product) in holdout_pairs for product in eligible[:10]
        )
    assert not recommendations and quality(store) == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
    return hits, baseline_hits


def test_recommendations_beat_best_seller_baseline(spark, medium_tables, store):
    hits, baseline_hits = run_and_check_recommendations(spark, medium_tables, store)
    assert hits > 1.2 * baseline_hits


def test_recommendations_handle_edge_cases(spark, odd_tables, store):
    run_and_check_recommendations(spark, odd_tables, store)


def test_holdout_orders_do_not_leak_into_recommendations(shop, store):
    def get_recommendations(orders_df):
        return collect_sorted_rows(
            recommend_products(
                store, shop.customers, shop.products, orders_df, shop.lines
            )
        )

    assert get_recommendations(shop.orders.where(TRAIN_FILTER)) == get_recommendations(
        shop.orders
    )


@pytest.mark.parametrize("staples", [12, 70], ids=["ordinary_baskets", "bulk_baskets"])
def test_recommends_long_tail_products_that_cooccur_only_in_large_baskets(
    spark, store, staples
):
    ink, nib = 101, 102
    baskets = [(1, [*range(staples)])] * 2 + [(1, [*range(staples), ink, nib])] * 3
    baskets += [(2, [ink]), (2, [*range(staples)])]
    order_items = [
        (order, item) for order, (_, items) in enumerate(baskets) for item in items
    ]
    shop = make_shop(
        spark,
        customers=[(customer, "name", None, None, None) for customer in (1, 2)],
        products=[(item, "name", None, 1.0) for item in (*range(staples), ink, nib)],
        orders=[
            (n, customer, "2025-01-15", "Completed")
            for n, (customer, _) in enumerate(baskets)
        ],
        lines=[(n, order, item, 1, 1.0) for n, (order, item) in enumerate(order_items)],
    )
    # The nib appears in 3 of the 4 baskets with ink, and in 3 of the 6 baskets with each staple.
    expected_score = 3 / (4 + CONFIDENCE_SMOOTHING) + staples * 3 / (
        6 + CONFIDENCE_SMOOTHING
    )
    assert collect_sorted_rows(recommend_products(store, *shop.database)) == [
        (2, 1, nib, pytest.approx(expected_score))
    ]


def run_and_check_forecasts(spark, data_dir, store):
    forecasts = collect_sorted_rows(
        queries.category_revenue_forecast(spark, data_dir, store.path)
    )
    reference_sql = f"""SELECT category_key, coming,
                         coalesce(sum(amount) FILTER (month = coming), 0)::DOUBLE,
                         coalesce(sum(amount) FILTER (month = '2025-09'), 0)::DOUBLE
                  FROM sales JOIN products USING (product_id),
                       (VALUES ('2025-10'), ('2025-11'), ('2025-12')) months(coming)
                  WHERE category_key NOTNULL GROUP BY ALL HAVING bool_or({TRAIN_FILTER})"""
    assert [row[:4] for row in forecasts] == run_reference_sql(data_dir, reference_sql)
    assert all(0 <= row[4] < float("inf") for row in forecasts)
    return forecasts


def test_forecasts_beat_last_month_baseline(spark, medium_tables, store):
    rows = run_and_check_forecasts(spark, medium_tables, store)
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    errors = [np.abs(predicted - actual).sum() for predicted in (forecast, baseline)]
    assert errors[0] < errors[1] and list(quality(store).values()) == pytest.approx(
        [*errors, 0]
    )


def test_forecasts_handle_edge_cases(spark, odd_tables, store):
    run_and_check_forecasts(spark, odd_tables, store)


def test_holdout_sales_do_not_leak_into_forecasts(shop, store):
    def get_forecasts(orders_df):
        forecast_df = forecast_category_revenue(
            store, shop.products, orders_df, shop.lines, TRAINING_CUTOFF
        )
        return collect_sorted_rows(forecast_df.drop("actual"))

    assert get_forecasts(shop.orders.where(TRAIN_FILTER)) == get_forecasts(shop.orders)


def test_month_without_sales_does_not_affect_seasonality_of_other_months(spark, store):
    monthly_sales = {
        "2024-08": 10,
        "2024-09": 10,
        "2024-10": 20,
        "2024-12": 40,
        "2025-09": 60,
    }
    shop = make_shop(
        spark,
        products=[(1, "Pen", "office", 1.0)],
        orders=[
            (n, 1, f"{month}-15", "Completed") for n, month in enumerate(monthly_sales)
        ],
        lines=[(n, n, 1, units, 1.0) for n, units in enumerate(monthly_sales.values())],
    )
    forecast_df = forecast_category_revenue(
        store, shop.products, shop.orders, shop.lines
    )
    assert [row[-1] for row in collect_sorted_rows(forecast_df)] == [20, 10, 40]
    assert quality(store)["months_without_season"] == 1
