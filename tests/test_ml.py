"""Test that each model beats its baseline on held-out data, avoids data leakage, and handles dirty or empty input."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.ml import forecast as forecasting
from tallyhouse.ml import jobs
from tallyhouse.operators.frames import literal_frame
from tallyhouse.sources.scratch import materialize
from tests.support import at, data_dir, read_tables, run_sql, write_tables

PURCHASES_SQL = """
    select customer_id, product_id, min(order_purchase_timestamp) < '2018-07-20' as is_history
    from order_items_raw join orders_raw using (order_id)
    join customers_raw using (customer_id) join products_raw using (product_id)
    where order_status not in ('canceled', 'unavailable') and order_purchase_timestamp notnull
    group by all
"""


@pytest.fixture
def train(spark, tmp_path):
    """Run a job on the sample data and return its predictions and the first row of its saved quality report."""

    def run(job, scale="sf0.01"):
        predictions = job(spark, data_dir(scale), str(tmp_path)).toArrow().to_pandas()
        (report_path,) = tmp_path.glob(f"models/{job.__name__}/*/quality")
        return predictions, pq.read_table(report_path).to_pylist()[0]

    return run


@pytest.fixture
def retrain(spark, tmp_path):
    """Run a job on modified sample data. Pass overrides as `table=(timestamp column, start date, update function)`."""

    def run(job, **overrides):
        tables = read_tables(data_dir("sf0.01"))
        for table, (column, start_date, get_updates) in overrides.items():
            for row in tables[table]:
                if row[column] and row[column] >= at(start_date):
                    row.update(get_updates(row))
        return (
            job(spark, write_tables(tmp_path / "altered", **tables))
            .toArrow()
            .to_pandas()
        )

    return run


def as_dict(df, key, value):
    return df.set_index(key)[value].to_dict()


def roc_auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_churn(train, retrain):
    predictions, report = train(jobs.churn_model)
    expected = run_sql(
        """
        select customer_id, date '2018-07-19' - max(day) filter (day <= '2018-07-19') as idle,
               count(*) filter (day between '2018-07-20' and '2018-10-17') = 0 as churned
        from (select *, order_purchase_timestamp::date as day from orders_raw) join customers_raw using (customer_id)
        group by all having idle notnull
        """,
        data_dir("sf0.01"),
    ).to_pandas()
    assert sorted(predictions.iloc[:, :3].values.tolist()) == sorted(
        expected.values.tolist()
    )
    auc = roc_auc(predictions.churn_probability, predictions.churned)
    assert auc >= roc_auc(predictions.days_since_last_order, predictions.churned) - 0.02
    assert report["model"] == pytest.approx(auc, abs=0.005)
    assert predictions.churn_probability.between(0, 1).all()
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.05
    )

    retrained = retrain(
        jobs.churn_model,
        orders_raw=(
            "order_purchase_timestamp",
            "2018-07-20",
            lambda _: {"customer_id": None},
        ),
        order_reviews_raw=(
            "review_answer_timestamp",
            "2018-07-20",
            lambda _: {"review_score": 1},
        ),
    )
    assert retrained.churned.all()
    probabilities = as_dict(predictions, "customer_id", "churn_probability")
    assert as_dict(retrained, "customer_id", "churn_probability") == pytest.approx(
        probabilities, abs=1e-9
    )


def test_sentiment(spark, train, retrain, tmp_path):
    predictions, report = train(jobs.review_sentiment_model)
    accuracy = (predictions.review_sentiment == predictions.predicted_sentiment).mean()
    baseline_accuracy = predictions.review_sentiment.value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + 0.1
    assert (report["model"], report["baseline"]) == pytest.approx(
        (accuracy, baseline_accuracy)
    )

    def invert_score_and_uppercase_message(review):
        score = review["review_score"]
        message = review["review_comment_message"]
        return {
            "review_score": score and 6 - score,
            "review_comment_message": message and message.upper(),
        }

    override = (
        "review_creation_date",
        "2018-06-01",
        invert_score_and_uppercase_message,
    )
    retrained = retrain(jobs.review_sentiment_model, order_reviews_raw=override)
    columns = ["review_id", "order_id", "predicted_sentiment"]
    assert sorted(retrained[columns].values.tolist()) == sorted(
        predictions[columns].values.tolist()
    )

    model = PipelineModel.load(str(next(tmp_path.glob("models/*/*/model"))))
    messages = literal_frame(
        spark, [("Adorei 😍",), ("quero o estorno",)], "review_comment_message string"
    )
    assert [row.predicted_sentiment for row in model.transform(messages).collect()] == [
        "positive",
        "negative",
    ]


def test_forecast(train, retrain):
    forecast, report = train(jobs.daily_orders_forecast)
    counts = (
        run_sql(
            """
        select upper(customer_state[:2]) as state, order_purchase_timestamp::date as day, count(*) as orders
        from orders_raw join customers_raw using (customer_id) where order_status <> 'canceled' group by all
        """,
            data_dir("sf0.01"),
        )
        .to_pandas()
        .dropna()
    )
    orders = Counter(as_dict(counts, ["state", "day"], "orders"))
    start = at("2018-09-19").date()
    assert sorted(forecast.iloc[:, :4].values.tolist()) == [
        [
            state,
            start + timedelta(n),
            orders[state, start + timedelta(n)],
            orders[state, start + timedelta(n % 7 - 7)],
        ]
        for state in sorted(set(counts.state[counts.day < start]))
        for n in range(28)
    ]
    estimates = (forecast.forecast_orders, forecast.baseline_orders)
    errors = [
        ((estimate - forecast.actual_orders) ** 2).sum() for estimate in estimates
    ]
    assert errors[0] < errors[1] and (forecast.forecast_orders >= 0).all()
    assert [report["model"], report["baseline"]] == pytest.approx(errors)

    override = (
        "order_purchase_timestamp",
        "2018-09-19",
        lambda _: {"order_status": "canceled"},
    )
    retrained = retrain(jobs.daily_orders_forecast, orders_raw=override)
    key = ["customer_state", "order_date"]
    assert as_dict(retrained, key, "forecast_orders") == pytest.approx(
        as_dict(forecast, key, "forecast_orders"), abs=1e-9
    )


def test_delivery_time(train, retrain):
    predictions, report = train(jobs.delivery_days_model)
    orders = run_sql(
        """
        select order_id, date_sub('day', order_purchase_timestamp, order_delivered_customer_date) as days,
               order_delivered_customer_date < '2018-06-01' as past, order_purchase_timestamp >= '2018-06-01' as future
        from orders_raw join customers_raw using (customer_id) where days between 0 and 365
        """,
        data_dir("sf0.01"),
    ).to_pandas()
    assert as_dict(predictions, "order_id", "delivery_days") == as_dict(
        orders[orders.future], "order_id", "days"
    )
    estimates = (predictions.predicted_days, orders.days[orders.past].median())
    errors = [
        (estimate - predictions.delivery_days).abs().mean() for estimate in estimates
    ]
    assert errors[0] <= 0.92 * errors[1]
    assert [report["model"], report["baseline"]] == pytest.approx(errors)

    def mask_outcome(order):
        return {
            "order_status": None,
            "order_delivered_customer_date": order["order_purchase_timestamp"],
        }

    retrained = retrain(
        jobs.delivery_days_model,
        orders_raw=("order_purchase_timestamp", "2018-06-01", mask_outcome),
    )
    joined = predictions.merge(retrained, on="order_id")
    assert len(joined) == len(predictions) and np.allclose(
        joined.predicted_days_x, joined.predicted_days_y, rtol=0, atol=1e-9
    )


def test_recommendations(train, retrain):
    recs, report = train(jobs.product_recommendations)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for purchase in run_sql(PURCHASES_SQL, data_dir("sf0.01")).to_pylist():
        (history if purchase["is_history"] else holdout)[purchase["customer_id"]].add(
            purchase["product_id"]
        )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = recs.groupby("customer_id").product_id.agg(set).to_dict()
    assert recommended.keys() == history.keys()
    assert recs["rank"].value_counts().to_dict() == dict.fromkeys(
        range(1, 6), len(history)
    )
    assert all(
        len((recommended[customer] & buyer_counts.keys()) - history[customer]) == 5
        for customer in history
    )
    hits = sum(bool(recommended[customer] & holdout[customer]) for customer in history)
    baseline_hits = sum(
        bool(
            holdout[customer].intersection(
                [product for product in best_sellers if product not in products][:5]
            )
        )
        for customer, products in history.items()
    )
    assert (report["model"], report["baseline"]) == (
        hits,
        baseline_hits,
    ) and hits > baseline_hits

    override = (
        "order_purchase_timestamp",
        "2018-07-20",
        lambda _: {"order_status": "canceled"},
    )
    retrained = retrain(jobs.product_recommendations, orders_raw=override)
    assert sorted(retrained.values.tolist()) == sorted(recs.values.tolist())


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, tmp_path
):
    history = {"reseller": range(38), "loner": [38], "other": [39]}
    order_fields = {
        "order_status": "shipped",
        "order_purchase_timestamp": at("2018-01-01"),
    }
    raw_dir = write_tables(
        tmp_path,
        customers_raw=[{"customer_id": name} for name in history],
        products_raw=[{"product_id": str(number)} for number in range(41)],
        orders_raw=[
            {"order_id": name, "customer_id": name, **order_fields} for name in history
        ],
        order_items_raw=[
            {"order_id": name, "product_id": str(number)}
            for name in history
            for number in history[name]
        ],
    )
    recs = jobs.product_recommendations(spark, raw_dir)
    assert dict(recs.groupBy("customer_id").count().collect()) == {
        "reseller": 2,
        "loner": 5,
        "other": 5,
    }


def test_short_history_candidates_are_filtered_before_materialization(
    spark, tmp_path, monkeypatch
):
    rng = Random(2)
    products = [f"p{number}" for number in range(25)]
    history = {
        f"c{number}": rng.sample(products, 1 + number % 20) for number in range(60)
    }
    order_fields = {
        "order_status": "shipped",
        "order_purchase_timestamp": at("2018-01-01"),
    }
    order_lines = [
        {"order_id": name, "product_id": product}
        for name in history
        for product in history[name]
    ]
    raw_dir = write_tables(
        tmp_path,
        customers_raw=[{"customer_id": name} for name in history],
        products_raw=[{"product_id": product} for product in products],
        orders_raw=[
            {"order_id": name, "customer_id": name, **order_fields} for name in history
        ],
        order_items_raw=order_lines,
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("tallyhouse.ml.recommendations.materialize", materialize_spy)
    recs = sorted(jobs.product_recommendations(spark, raw_dir).collect())
    assert max(df.count() for df in materialized_dfs) <= 2 * len(order_lines)
    monkeypatch.setattr("tallyhouse.ml.recommendations.SHORT_HISTORY", 0)
    assert sorted(jobs.product_recommendations(spark, raw_dir).collect()) == recs


def test_recommendations_match_brute_force_including_long_histories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.ml.recommendations.PLACES_PER_BLOCK", 3)
    rng = Random(1)
    products = [f"p{number:02}" for number in range(30)]
    history = {f"c{number}": rng.sample(products, 4) for number in range(80)} | {
        "reseller": rng.sample(products, 25)
    }
    order_fields = {
        "order_status": "shipped",
        "order_purchase_timestamp": at("2018-01-01"),
    }
    raw_dir = write_tables(
        tmp_path,
        customers_raw=[{"customer_id": name} for name in history],
        products_raw=[{"product_id": product} for product in products],
        orders_raw=[
            {"order_id": name, "customer_id": name, **order_fields} for name in history
        ],
        order_items_raw=[
            {"order_id": name, "order_item_id": position, "product_id": product}
            for name in history
            for position, product in enumerate(history[name])
        ],
    )
    edge_weights = defaultdict(Counter)
    for purchases in history.values():
        for src, dst in [*pairwise(purchases), *pairwise(reversed(purchases))]:
            edge_weights[src][dst] += round(1e6 / len(purchases) ** 0.5)

    def get_top_two(purchased):
        def score(product):
            return max(
                edge_weights[item][product] / (edge_weights[item].total() + 1e6)
                for item in purchased
            )

        return sorted(
            set(products) - set(purchased),
            key=lambda product: (-score(product), product),
        )[:2]

    recs = (
        jobs.product_recommendations(spark, raw_dir, count=2)
        .orderBy("customer_id", "rank")
        .collect()
    )
    assert [row.product_id for row in recs] == [
        rec for name in sorted(history) for rec in get_top_two(history[name])
    ]


def test_clusters(train, tmp_path):
    assigned, report = train(jobs.customer_clusters)
    points = np.column_stack(
        [
            assigned.recency_days,
            np.log1p(assigned.frequency),
            np.log1p(assigned.monetary.clip(0)),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[assigned.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_variance = (
        distances[np.arange(len(points)), assigned.cluster_id].sum() / (points**2).sum()
    )
    assert (
        unexplained_variance <= 0.4
        and (distances.argmin(axis=1) == assigned.cluster_id).mean() >= 0.95
    )
    assert report["model"] / report["baseline"] == pytest.approx(
        unexplained_variance, abs=0.01
    )
    saved_centroids = pq.read_table(
        next(tmp_path.glob("models/*/*/centres"))
    ).to_pandas()
    assert (
        as_dict(saved_centroids, "cluster_id", "customers")
        == assigned.cluster_id.value_counts().to_dict()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.churn_model,
        jobs.review_sentiment_model,
        jobs.daily_orders_forecast,
        jobs.delivery_days_model,
        jobs.product_recommendations,
        jobs.customer_clusters,
    ],
)
def test_models_handle_dirty_and_empty_input(spark, odd_dir, tmp_path, job):
    predictions = job(spark, odd_dir)
    assert predictions.dropna().count() == predictions.count() > 0
    empty_predictions = job(spark, write_tables(tmp_path))
    assert (
        empty_predictions.isEmpty() and empty_predictions.dtypes == predictions.dtypes
    )


def test_models_fall_back_on_insufficient_training_data(spark, tmp_path):
    def make_order(order_id, day):
        times = {
            "order_purchase_timestamp": at(day),
            "order_delivered_customer_date": at(day) + timedelta(days=4),
        }
        return {
            "order_id": order_id,
            "customer_id": "c",
            "order_status": "delivered",
            **times,
        }

    raw_dir = write_tables(
        tmp_path,
        customers_raw=[{"customer_id": "c"}],
        orders_raw=[
            make_order("early", "2018-01-01"),
            make_order("late", "2018-07-01"),
        ],
        order_reviews_raw=[
            {
                "review_score": 1,
                "review_comment_message": " ",
                "review_creation_date": at("2018-07-01"),
            }
        ],
    )
    assert (
        jobs.review_sentiment_model(spark, raw_dir).first().predicted_sentiment
        == "positive"
    )
    assert 0 <= jobs.churn_model(spark, raw_dir).first().churn_probability <= 1
    assert jobs.delivery_days_model(
        spark, raw_dir
    ).first().predicted_days == pytest.approx(4)
    assert jobs.customer_clusters(spark, raw_dir).first().cluster_id == 0


@pytest.mark.parametrize(
    "job", [jobs.churn_model, jobs.delivery_days_model, jobs.customer_clusters]
)
def test_models_score_on_session_with_observed_metrics(spark, odd_dir, job):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert job(session, odd_dir).collect()


def test_forecast_fits_weekly_seasonality_per_high_volume_state(spark):
    """One state orders only on weekdays and the other only on weekends, so shared seasonality cannot fit both."""
    day = "date_add(date '2018-01-01', int(id % 28))"
    fact = spark.range(28 * 50_000).selectExpr(
        f"{day} as order_purchase_date",
        f"if(weekday({day}) < 5, 'a', 'b') as customer_id",
        "'shipped' as order_status",
    )
    customers = literal_frame(
        spark, [("a", "SP"), ("b", "RJ")], "customer_id string, customer_state string"
    )
    rows = forecasting.fit(
        fact, customers, at("2018-01-21").date(), horizon_days=7
    ).predictions.collect()
    assert len(rows) == 14
    assert [row.forecast_orders for row in rows] == pytest.approx(
        [row.actual_orders for row in rows], abs=2_500
    )
