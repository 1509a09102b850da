"""Logistic regression for churn: the probability that a customer places no order within a horizon after the cutoff.

Labels aren't available yet at the cutoff, so the model is trained on a snapshot taken one horizon earlier.
Order statuses are excluded to avoid data leakage: the tables store only the final status, which may postdate the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import start_of_day
from tallyhouse.ml.fitted import Fitted, Quality, constant_model
from tallyhouse.operators.frames import alias_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

FEATURES = [
    "days_since_last_order",
    "log_idle_days",
    "log_tenure_days",
    "log_orders",
    "late_share",
    "unhappy_share",
]


def build_customer_snapshot(
    fact: DataFrame, reviews: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time `FEATURES` and the `churned` label for each customer with an order by the end of `as_of`."""
    end_of_day = start_of_day(as_of + timedelta(days=1))
    answered_reviews = reviews.where(F.col("review_answer_timestamp") < end_of_day)
    review_scores = answered_reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("known_score")
    )

    order_age_days = F.datediff(F.lit(as_of), "order_purchase_date").cast("long")
    is_historical = order_age_days >= 0
    order_count = F.count_if(is_historical)
    recency_days = F.min(F.when(is_historical, order_age_days))
    is_late = (F.col("order_delivered_customer_date") < end_of_day) & (
        F.col("delivery_delay_days") > 0
    )
    return (
        fact.where(order_age_days >= -horizon_days)
        .join(review_scores, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                days_since_last_order=recency_days,
                churned=F.bool_and(is_historical),
                log_idle_days=F.log1p(recency_days),
                log_tenure_days=F.log1p(F.max(order_age_days)),
                log_orders=F.log(order_count),
                late_share=F.try_divide(
                    F.count_if(is_historical & is_late), order_count
                ),
                unhappy_share=F.try_divide(
                    F.count_if(is_historical & (F.col("known_score") <= 2)), order_count
                ),
            )
        )
        .dropna(subset="days_since_last_order")
        .withColumn("label", F.col("churned").cast("double"))
    )


def fit(fact: DataFrame, reviews: DataFrame, cutoff: date, horizon_days: int) -> Fitted:
    """Train the model and score customers who had ordered by `cutoff`. Predict 0.5 if there is no training data."""
    train_df, test_df = run_concurrently(
        fact.sparkSession,
        lambda as_of: materialize(
            build_customer_snapshot(fact, reviews, as_of, horizon_days)
        ),
        [cutoff - timedelta(days=horizon_days), cutoff],
    )
    churn_rate = train_df.agg(F.avg("label")).first()[0]
    if churn_rate in (None, 0.0, 1.0):
        model = constant_model(
            f"double({0.5 if churn_rate is None else churn_rate})", "churn_probability"
        )
        scored_df = model.transform(test_df)
    else:
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.003),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        scored_df = test_df.withColumn(
            "churn_probability", _churn_probability(model.stages[-1])
        )
    predictions = scored_df.select(
        "customer_id", "days_since_last_order", "churned", "churn_probability"
    )
    return Fitted(predictions, {"model": model}, _evaluate_predictions(scored_df))


def _churn_probability(model: LogisticRegressionModel) -> Column:
    """Return the fitted model's predicted probability as a column expression.

    `transform` would send the model to the executors together with its training session, which can't be
    serialised once an `Observation` has been used on it.
    """
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _evaluate_predictions(scored_df: DataFrame) -> list[Quality]:
    def compute_roc_auc(score_column: str) -> float:
        eval_df = scored_df.select(
            F.col(score_column).cast("double").alias("rawPrediction"), "label"
        )
        return BinaryClassificationEvaluator().evaluate(eval_df)

    predicted_rate, actual_rate = scored_df.agg(
        F.avg("churn_probability"), F.avg("label")
    ).first()
    aucs = [None, None]
    if actual_rate not in (None, 0.0, 1.0):
        aucs = run_concurrently(
            scored_df.sparkSession,
            compute_roc_auc,
            ["churn_probability", "days_since_last_order"],
        )
    return [
        Quality(
            "area under the ROC curve, against days since the last order alone", *aucs
        ),
        Quality(
            "mean probability, against the share that churned",
            predicted_rate,
            actual_rate,
        ),
    ]
