"""Classify review sentiment from the message alone, using naive Bayes over hashed words, emoji and bigrams.

Training is a single counting pass, so it scales like an aggregation and is deterministic.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ratio, start_of_day
from tallyhouse.ml.fitted import Fitted, Quality, constant_model
from tallyhouse.models.staging import SENTIMENTS
from tallyhouse.sources.scratch import materialize

NUM_HASH_FEATURES = 2**17

# Uppercasing first also case-folds letters like 'ß', whose case mapping is not one-to-one.
TOKENIZE_SQL = r"""
    select *,
           regexp_extract_all(lower(upper(review_comment_message)), r'[\p{L}\p{M}\p{N}]++|\p{So}', 0) as words,
           array_union(words, transform(words, (word, i) -> concat_ws(' ', get(words, i - 1), word))) as terms
    from __THIS__
"""


def fit(reviews: DataFrame, cut_off: date) -> Fitted:
    """Train on messages with a valid score created before `cut_off`, and classify those created on or after it."""
    valid_reviews = reviews.where(
        F.col("review_score").between(1, 5) & F.col("has_comment")
    )
    is_training = F.col("review_creation_date") < start_of_day(cut_off)
    model = _train(
        valid_reviews.where(is_training).select(
            "review_comment_message", "review_sentiment"
        )
    )
    classified = model.transform(valid_reviews.where(~is_training))
    predictions = materialize(
        classified.select(
            "review_id", "order_id", "review_sentiment", "predicted_sentiment"
        )
    )

    true_label = F.col("review_sentiment")
    majority_class_count = F.greatest(
        *(F.count_if(true_label == label) for label in SENTIMENTS)
    )
    correct_count = F.count_if(true_label == F.col("predicted_sentiment"))
    accuracy = predictions.agg(
        ratio(correct_count, F.count("*")), ratio(majority_class_count, F.count("*"))
    ).first()
    return Fitted(
        predictions,
        {"model": model},
        [Quality("accuracy, against the commonest sentiment", *accuracy)],
    )


def _train(training_data: DataFrame) -> PipelineModel:
    labels = sorted(
        label
        for (label,) in training_data.select("review_sentiment").distinct().collect()
    )
    if len(labels) < 2:
        return constant_model(f"'{(labels or SENTIMENTS)[0]}'", "predicted_sentiment")
    stages = [
        SQLTransformer(statement=TOKENIZE_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        # Most hash buckets are empty, so the default smoothing of 1 would outweigh a minority class's term counts.
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted_sentiment", labels=labels
        ),
    ]
    indexed = StringIndexerModel.from_labels(
        labels, "review_sentiment", "label"
    ).transform(training_data)
    return Pipeline(stages=stages).fit(indexed)
