"""Test that sketch-based reports match the exact results within their stated error bounds."""

import math

import pytest

from tallyhouse.analytics import jobs
from tests.support import data_dir, rows, query_reference_rows


@pytest.fixture(params=["odd", "sf0.1"])
def raw_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def test_active_customers_are_within_five_percent(spark, raw_dir):
    def index_by_group(records):
        return {
            (row["level"], row["month_date"], row["customer_state"]): row
            for row in records
        }

    estimates = index_by_group(rows(jobs.approx_active_customers(spark, raw_dir)))
    exact = index_by_group(query_reference_rows("exact_active_customers", raw_dir))
    assert estimates.keys() == exact.keys()
    for group, exact_row in exact.items():
        assert estimates[group]["orders"] == exact_row["orders"]
        assert estimates[group]["approx_customers"] == pytest.approx(
            exact_row["customers"], rel=0.05, abs=2
        )


def test_delivery_percentiles_are_within_one_percent_rank_error(spark, raw_dir):
    estimates = {
        row["customer_state"]: row
        for row in rows(jobs.delivery_days_percentiles(spark, raw_dir))
    }
    exact = {
        row["customer_state"]: row["days"]
        for row in query_reference_rows("sorted_delivery_durations", raw_dir)
    }
    assert estimates.keys() == exact.keys()
    for state, days in exact.items():
        count = len(days)
        assert estimates[state]["orders"] == count
        for column, quantile in {
            "p50_days": 0.5,
            "p90_days": 0.9,
            "p99_days": 0.99,
        }.items():
            lower_bound = days[max(math.floor((quantile - 0.01) * count), 1) - 1]
            upper_bound = days[min(math.ceil((quantile + 0.01) * count) + 1, count) - 1]
            assert lower_bound <= estimates[state][column] <= upper_bound
