"""Streaming aggregation of weekly review sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import utc_day
from tallyhouse.models.staging import SENTIMENTS, sentiment
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runtime import Feed

# Rows that match on these columns are duplicates of the same review.
REVIEW_DEDUP_KEY = ("review_id", "order_id", "review_score", "review_answer_timestamp")


def track_weekly_sentiment(
    raw_reviews: DataFrame, target: Table, feed: Feed
) -> StreamingQuery:
    """Maintain one row of sentiment metrics in `target` per week (starting Monday) in which a review was answered."""
    sentiment_label = sentiment("review_score")
    weekly_metrics = (
        raw_reviews.select(*REVIEW_DEDUP_KEY)
        .dropna(subset="review_answer_timestamp")
        .dropDuplicates()
        .groupBy(
            F.trunc(utc_day("review_answer_timestamp"), "week").alias("week_start")
        )
        .agg(
            F.count("*").alias("reviews"),
            *(
                F.count_if(sentiment_label == label).alias(f"{label}_reviews")
                for label in SENTIMENTS
            ),
            F.avg("review_score").alias("avg_review_score"),
        )
    )
    return feed.start(
        weekly_metrics,
        "complete",
        lambda batch_df, batch: target.replace(batch_df, batch=batch),
        [target],
    )
