"""K-means clustering of municipalities by presidential vote share."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    zeroifnull,
)

from tallyhouse.config import FIRST_ROUND
from tallyhouse.functions.lists import collect_sorted_list
from tallyhouse.functions.votes import counted_votes, is_presidential
from tallyhouse.keys import MUNICIPALITY_KEY
from tallyhouse.operators.frames import create_literal_df, union_by_name
from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import materialise, run_concurrently

_RESULT_SCHEMA = "ano int, sg_uf string, cd_municipio bigint, votes bigint, cluster int, distance double"
_MAX_ATTEMPTS = 10


def cluster_municipalities(candidate_votes: DataFrame, clusters: int = 5) -> DataFrame:
    """Cluster each year's municipalities by their first-round presidential vote shares.

    Each year gets `clusters` non-empty clusters, or one per distinct vote profile if it has fewer.
    `distance` is the Euclidean distance from a municipality's shares to its cluster's unweighted centroid.
    """
    spark = candidate_votes.sparkSession
    municipality_year_key = ["ano", *MUNICIPALITY_KEY]
    municipal_votes_df = materialise(
        candidate_votes.filter(is_presidential() & (col("turno") == FIRST_ROUND))
        .groupBy(*municipality_year_key, "sq_candidato")
        .agg(zeroifnull(F.sum(counted_votes())).alias("votes"))
        .groupBy(*municipality_year_key)
        .agg(
            F.sum("votes").alias("votes"),
            expr("map_from_entries(collect_list((sq_candidato, votes))) AS ballot"),
        )
        .filter("votes > 0")
    )
    # One row per election year, with its presidential candidates.
    candidates_by_year = (
        municipal_votes_df.select("ano", explode("ballot"))
        .groupBy("ano")
        .agg(sort_array(collect_set("key")))
        .collect()
    )
    if not candidates_by_year:
        return create_literal_df(spark, [], _RESULT_SCHEMA)

    jobs = [
        partial(
            _run_kmeans,
            _build_vote_profiles(municipal_votes_df, year, candidates),
            clusters,
        )
        for year, candidates in candidates_by_year
    ]
    assignments_df = union_by_name(run_concurrently(spark, jobs))
    centroids_df = (
        assignments_df.select(
            "ano", "cluster", posexplode("profile").alias("axis", "share")
        )
        .groupBy("ano", "cluster", "axis")
        .agg(avg("share").alias("share"))
        .groupBy("ano", "cluster")
        .agg(collect_sorted_list("share", "axis").alias("mean"))
    )
    distance_sql = "sqrt(aggregate(zip_with(profile, mean, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b))"
    return join_summary(assignments_df, centroids_df, ["ano", "cluster"]).selectExpr(
        *municipality_year_key, "votes", "cluster", f"{distance_sql} AS distance"
    )


def _build_vote_profiles(
    municipal_votes_df: DataFrame, year: int, candidates: list[int]
) -> DataFrame:
    shares_sql = ", ".join(
        f"coalesce(try_element_at(ballot, {candidate}L), 0) / votes"
        for candidate in candidates
    )
    profiles = municipal_votes_df.filter(col("ano") == year).selectExpr(
        "* EXCEPT (ballot)", f"array({shares_sql}) AS profile"
    )
    return profiles.withColumn("features", array_to_vector(col("profile")))


def _run_kmeans(profiles: DataFrame, clusters: int) -> DataFrame:
    """Assign a `cluster` to one year's profiles, retrying with a new seed if k-means leaves a cluster empty."""
    num_clusters = profiles.select("profile").distinct().limit(clusters).count()
    if num_clusters == 1:
        return profiles.withColumn("cluster", lit(0)).drop("features")
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            predictionCol="cluster",
        ).fit(profiles)
        if all(model.summary.clusterSizes):
            return model.transform(profiles).drop("features")
    raise RuntimeError(
        f"K-means found no {num_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )
