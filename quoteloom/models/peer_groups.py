"""Cluster companies into peer groups using k-means on the percentile ranks of their ratios.

Ranking puts the five ratios on a common scale and keeps outliers from forming their own clusters.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.models.training import with_feature_vector
from quoteloom.operators.joins import Lookup
from quoteloom.operators.ordering import with_row_numbers
from quoteloom.schemas import RATIOS
from quoteloom.scratch import cached, materialize

RANK_COLUMNS = tuple(f"{ratio}_rank" for ratio in RATIOS)


def assign_peer_groups(
    ratios: DataFrame, profile_path: str, num_groups: int = 5, restarts: int = 3
) -> DataFrame:
    """Assign each company a ``peer_group``, dropping companies with missing ratios.

    Groups are numbered in order of their minimum symbol. Each group's size and mean ranks are
    written to ``profile_path``, which must not already exist. K-means can converge to a poor local
    optimum, so the best of ``restarts`` fits is used.
    """
    companies = materialize(ratios.select("symbol", *RATIOS).dropna(), "companies")
    points = materialize(
        companies.join(_compute_percentile_ranks(companies), "symbol"), "points"
    )
    clustered = _cluster(points, num_groups, restarts)
    profiles = Lookup(_build_cluster_profiles(clustered), ["cluster"])
    profiles.rows.select("peer_group", "size", *RANK_COLUMNS).write.parquet(
        profile_path
    )
    assignments = profiles.attach(clustered.drop(*RANK_COLUMNS), ["symbol"])
    return assignments.select("symbol", *RATIOS, "peer_group")


def _compute_percentile_ranks(companies: DataFrame) -> DataFrame:
    """Return the fraction of companies with a strictly smaller value, per company and ratio."""
    unpivoted = companies.unpivot("symbol", list(RATIOS), "ratio", "value")
    numbered = with_row_numbers(unpivoted, ["ratio"], ["value", "symbol"], "place")
    smaller_counts = numbered.groupBy("ratio", "value").agg(
        (F.min("place") - 1).alias("smaller")
    )
    percentile_rank = F.try_divide("smaller", F.lit(companies.count()))
    rank_aggs = (
        F.max(F.when(F.col("ratio") == ratio, percentile_rank)) for ratio in RATIOS
    )
    ranked = (
        unpivoted.join(smaller_counts, ["ratio", "value"])
        .groupBy("symbol")
        .agg(*rank_aggs)
    )
    return ranked.toDF("symbol", *RANK_COLUMNS)


def _build_cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return cluster sizes and mean ranks, numbered by minimum symbol. Assumes few clusters."""
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("symbol").alias("least_symbol"),
        F.count("*").alias("size"),
        *(F.avg(rank).alias(rank) for rank in RANK_COLUMNS),
    )
    sorted_profiles = F.sort_array(
        F.collect_list(F.struct("least_symbol", "cluster", "size", *RANK_COLUMNS))
    )
    numbered = cluster_stats.agg(sorted_profiles.alias("profiles")).select(
        F.posexplode("profiles")
    )
    return numbered.selectExpr("pos + 1 AS peer_group", "col.*")


def _cluster(points: DataFrame, num_groups: int, restarts: int) -> DataFrame:
    """Add an arbitrary ``cluster`` label; with too few distinct points, each is its own cluster."""
    if (
        points.select(*RANK_COLUMNS).distinct().limit(num_groups + 1).count()
        <= num_groups
    ):
        return points.withColumn("cluster", F.concat_ws(" ", *RANK_COLUMNS))
    vectors = with_feature_vector(points.withColumn("features", F.array(*RANK_COLUMNS)))
    estimator = KMeans(k=num_groups, maxIter=200, predictionCol="cluster")
    with cached(vectors.select("features")) as train_df, ThreadPoolExecutor(
        restarts
    ) as pool:

        @inheritable_thread_target(points.sparkSession)
        def fit_with_seed(seed: int) -> KMeansModel:
            return estimator.fit(train_df, {estimator.seed: seed})

        models = list(pool.map(fit_with_seed, range(restarts)))
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return best_model.transform(vectors).drop("features")
