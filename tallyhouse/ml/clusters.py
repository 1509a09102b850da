"""K-means customer segmentation on standardised RFM features: recency, log frequency and log monetary value."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ml.fitted import Fitted, Quality, constant_model
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

FEATURE_COLUMNS = ["recency_days", "log_frequency", "log_monetary"]
LOG_FEATURES_SQL = "select *, log1p(frequency) as log_frequency, log1p(greatest(monetary, 0)) as log_monetary from __THIS__"

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def fit(rfm_df: DataFrame, num_clusters: int) -> Fitted:
    """Assign a zero-based `cluster_id` to each (`customer_id`, `recency_days`, `frequency`, `monetary`) row."""
    rfm_df = materialize(rfm_df)
    customer_count = rfm_df.count()
    if customer_count == 0:
        return Fitted(rfm_df.withColumn("cluster_id", F.lit(0).cast("long")), {}, [])

    stages = [
        SQLTransformer(statement=LOG_FEATURES_SQL),
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="point"),
    ]
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    stages.append(scaler.fit(PipelineModel(stages).transform(rfm_df)))
    total_sum_of_squares = float((customer_count - 1) * stages[-1].std.numNonzeros())
    if total_sum_of_squares:
        cluster_model = _fit_best_kmeans(
            PipelineModel(stages).transform(rfm_df).select("features"), num_clusters
        )
        training_cost = cluster_model.summary.trainingCost
    else:
        cluster_model = constant_model("0", "prediction")
        training_cost = 0.0

    model = PipelineModel([*stages, cluster_model])
    predictions = model.transform(rfm_df).withColumn(
        "cluster_id", F.col("prediction").cast("long")
    )
    centroids = predictions.groupBy("cluster_id").agg(
        F.count("*").alias("customers"),
        *(
            F.avg(vector_to_array(F.col("features"))[i]).alias(f"centre_{name}")
            for i, name in enumerate(FEATURE_COLUMNS)
        ),
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in ("recency_days", "frequency", "monetary")
        ),
    )
    quality = Quality(
        "squared distance to the own centre, against one cluster",
        training_cost,
        total_sum_of_squares,
    )
    return Fitted(
        predictions.select(*rfm_df.columns, "cluster_id"),
        {"model": model, "centres": centroids},
        [quality],
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(
            features_df
        )

    return min(
        run_concurrently(features_df.sparkSession, fit_kmeans, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
