"""Test models against six synthetic orders, with expected values calculated by hand from the metric definitions."""

from datetime import date

import pytest

from tallyhouse.analytics.jobs import kpi_scorecard
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.raw import RAW_SCHEMAS
from tests.support import at, collect_tuples, write_tables

JANUARY = date(2017, 1, 1)
FEBRUARY = date(2017, 2, 1)
APRIL = date(2017, 4, 1)

CUSTOMERS = [
    ("ann", "person", "1", " Rio", "rj "),
    ("bob", "person", "1", "rio", "RJ"),
    ("cy", "other"),
]
# (order ID, customer ID, status, purchase date, delivery date, estimated delivery date)
ORDERS = [
    ("a", "ann", "delivered", "2017-01-10", "2017-01-15 23:00", "2017-01-15"),
    ("b", "bob", "delivered", "2017-01-10", "2017-01-20", "2017-01-18"),
    ("c", "ann", "shipped", "2017-04-03", None, None),
    ("d", "ann", "canceled", "2016-12-01", None, None),
    ("e", "cy", "delivered", "2017-02-01", None, "2017-02-09"),
    ("f", "nobody", "delivered", "2017-01-10", None, None),
]
ORDER_ITEMS = [
    ("a", 1, "pan", "s1", None, 40.0, 10.0),
    ("a", 2, "pan", "s2", None, 45.0, 5.0),
    ("b", 1, "pan", "s1", None, 30.0, 10.0),
    ("c", 1, "pan", "s1", None, 50.0, 10.0),
    ("e", 1, "gone", "s1", None, 99.0, None),
]
PAYMENTS = [
    ("a", 1, "Voucher ", 1, 20.0),
    ("a", 2, "boleto", 3, 80.01),
    ("b", 1, "boleto", 1, 40.02),
]
REVIEWS = [("r1", "a", 5, None, "bom"), ("r2", "a", 2), ("r3", "b", 3, None, "")]


def write_example_tables(raw_dir, customers=CUSTOMERS):
    orders = [
        (
            order_id,
            customer_id,
            status,
            at(purchased_at),
            None,
            None,
            delivered_at and at(delivered_at),
            eta and at(eta),
        )
        for order_id, customer_id, status, purchased_at, delivered_at, eta in ORDERS
    ]
    tables = {
        "customers_raw": customers,
        "orders_raw": orders,
        "order_items_raw": ORDER_ITEMS,
        "order_payments_raw": PAYMENTS,
        "order_reviews_raw": REVIEWS,
        "products_raw": [("pan", "casa")],
    }
    records_by_table = {
        name: [dict(zip(RAW_SCHEMAS[name].names, row)) for row in rows]
        for name, rows in tables.items()
    }
    return write_tables(raw_dir, **records_by_table)


@pytest.fixture(scope="module")
def figures(spark, tmp_path_factory):
    warehouse = Warehouse(
        spark, write_example_tables(tmp_path_factory.mktemp("worked"))
    ).build("fact_orders", "mart_sales_daily")
    return lambda model, columns: sorted(
        collect_tuples(warehouse.frame(model).select(columns.split())), key=str
    )


def test_fact_orders_metrics(figures):
    assert figures(
        "fact_orders",
        "order_id total_products total_sellers total_price total_order_value",
    ) == [
        ("a", 1, 2, 85, 100),
        ("b", 1, 1, 30, 40),
        ("c", 1, 1, 50, 60),
        ("d", 0, 0, 0, 0),
        ("e", 1, 1, 99, 0),
    ]
    assert figures(
        "fact_orders",
        "order_id payment_types max_installments has_payment_mismatch review_sentiment",
    ) == [
        ("a", "boleto, voucher", 3, False, "positive"),
        ("b", "boleto", 1, True, "neutral"),
        ("c", None, 1, True, None),
        ("d", None, 1, False, None),
        ("e", None, 1, False, None),
    ]
    assert figures(
        "fact_orders",
        "order_id delivery_days is_on_time_delivery has_data_quality_issue",
    ) == [
        ("a", 5, True, False),
        ("b", 10, False, False),
        ("c", None, False, False),
        ("d", None, False, False),
        ("e", None, False, True),
    ]


def test_sales_marts_aggregate_orders_at_line_item_grain(figures):
    assert figures(
        "mart_sales_daily",
        "order_date product_tier total_orders total_revenue avg_order_value",
    ) == [
        (date(2017, 1, 10), "low_volume", 2, 240, 80),
        (date(2017, 2, 1), None, 1, 0, 0),
        (date(2017, 4, 3), "low_volume", 1, 60, 60),
    ]
    assert figures(
        "mart_sales_monthly",
        "month_date avg_daily_revenue delivery_rate_pct mom_revenue_growth_pct",
    ) == [
        (JANUARY, 240 / 31, 150, None),
        (FEBRUARY, 0, 0, None),
        (APRIL, 2, 0, -75),
    ]


def test_cohort_mart_metrics(figures):
    assert figures(
        "mart_customer_cohorts",
        "cohort_month cohort_size customer_ltv first_month_revenue loyal_pct",
    ) == [
        (JANUARY, 2, 100, 140, 100),
        (FEBRUARY, 1, 0, 0, 0),
    ]
    monthly_columns = "cohort_month months_since_cohort retention_rate_pct mom_retention_pct cumulative_revenue"
    assert figures("mart_customer_retention", monthly_columns) == [
        (JANUARY, 0, 100, None, 140),
        (JANUARY, 3, 50, 50, 200),
        (FEBRUARY, 0, 100, None, 0),
    ]
    quarterly_columns = "cohort_quarter_label quarters_since_cohort retention_rate_pct avg_first_order_value ltv_to_date"
    assert figures("mart_customer_retention_quarterly", quarterly_columns) == [
        ("2017-Q1", 0, 100, 50, 70),
        ("2017-Q1", 1, 50, 50, 100),
    ]


@pytest.mark.parametrize("known_columns, top_states", [(5, 100), (2, 0)])
def test_kpi_scorecard_with_and_without_customer_states(
    spark, tmp_path, known_columns, top_states
):
    scorecard_df = kpi_scorecard(
        spark,
        write_example_tables(
            tmp_path, [customer[:known_columns] for customer in CUSTOMERS]
        ),
    )
    assert dict(scorecard_df.select("kpi", "current_value").collect()) == pytest.approx(
        {
            "repeat_customer_rate": 50,
            "avg_order_value": 140 / 3,
            "customer_ltv": 70,
            "top3_state_share": top_states,
            "avg_review_score": 3.25,
            "on_time_pct": 100 / 3,
        }
    )
