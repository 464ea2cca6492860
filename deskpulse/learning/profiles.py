"""Clustering of accounts by support usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskpulse.functions.sql import aliased, exprs, map_codes
from deskpulse.sources.scratch import materialize

_USAGE_AGGREGATES = {
    "nb_conversations": "count(*)",
    "nb_admin_messages": "sum(nb_admin_messages)",
    "nb_negative": "count_if(is_csat_negative)",
}


def account_support_profiles(
    account_fact: DataFrame, n_profiles: int = 5, seed: int = 0
) -> DataFrame:
    """Return each account's support usage and k-means ``profile``, numbered by ascending usage.

    Counts are log-transformed so that the few very large accounts do not each form a cluster. Training
    uses distinct feature vectors weighted by frequency, since there are far fewer of them than accounts.
    """
    matched_conversations = account_fact.where("account_id IS NOT NULL")
    accounts = materialize(
        matched_conversations.groupBy("account_id").agg(
            *exprs(*aliased(_USAGE_AGGREGATES))
        )
    )
    if accounts.isEmpty():
        return accounts.selectExpr("*", "0 AS profile")

    features = array_to_vector(
        expr(f"array({', '.join(f'log1p({name})' for name in _USAGE_AGGREGATES)})")
    )
    training_data = (
        accounts.groupBy(*_USAGE_AGGREGATES)
        .count()
        .sortWithinPartitions(*_USAGE_AGGREGATES)
        .withColumn("features", features)
    )
    model = KMeans(k=n_profiles, weightCol="count", maxIter=100, seed=seed).fit(
        training_data
    )
    centroids = model.clusterCenters()
    clusters_by_usage = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    profile = map_codes(
        "prediction", {cluster: rank for rank, cluster in enumerate(clusters_by_usage)}
    )
    clustered = model.transform(accounts.withColumn("features", features))
    return clustered.selectExpr(*accounts.columns, f"{profile} AS profile")
