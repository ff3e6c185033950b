"""Cluster airports by their distribution of delay causes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import deduplicate_flights
from flightmart.schemas import DELAY_CAUSES
from flightmart.sources.raw import read_raw
from flightmart.workspace import checkpoint_eagerly

CAUSE_SHARE_COLUMNS = [f"{cause}_share" for cause in DELAY_CAUSES]
MAX_STARTS = 5


def compute_delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Return each cause's share of delay minutes for every origin airport with delays."""
    cause_cols = list(DELAY_CAUSES.values())
    delayed = flights.where("origin_airport IS NOT NULL").dropna(
        "all", subset=cause_cols
    )
    total_delay = sum(map(F.col, cause_cols))
    return (
        deduplicate_flights(delayed, "origin_airport", *cause_cols)
        .groupBy("origin_airport")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in cause_cols])
        .where(total_delay > 0)
        .select("origin_airport", *[F.col(name) / total_delay for name in cause_cols])
        .toDF("origin_airport", *CAUSE_SHARE_COLUMNS)
    )


def with_clusters(shares: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a `cluster_id` by running k-means to convergence.

    No cluster is empty. `num_clusters` is capped at the number of distinct feature vectors.
    """
    shares = checkpoint_eagerly(shares)
    k = min(num_clusters, shares.select(*CAUSE_SHARE_COLUMNS).distinct().count())
    if k < 2:
        return shares.withColumn("cluster_id", F.lit(0))
    features_df = VectorAssembler(
        inputCols=CAUSE_SHARE_COLUMNS, outputCol="features"
    ).transform(shares)
    # In rare cases an initialisation leaves a cluster empty, so retry with a different seed.
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=seed, tol=0.0, maxIter=10_000, predictionCol="cluster_id"
        )
        model = kmeans.setInitSteps(2 + seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means left a cluster empty from each of {MAX_STARTS} starts")


@entry_point
def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their distribution of delay causes."""
    return with_clusters(
        compute_delay_cause_shares(read_raw(spark, data_dir, "flights"))
    )
