"""K-means clustering of hosts into peer groups by overall activity, with no asset inventory required."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from moatlog.operators.frames import derive

# Counts span many orders of magnitude, so they are log-transformed.
_CLUSTER_FEATURES = {
    **{
        f"_{name}": f"log1p({name})"
        for name in ("connections", "unique_dests", "unique_ports", "sent_bytes")
    },
    "_denied_share": "denied_share",
}


def fit_clusters(hosts: DataFrame, n_clusters: int = 8, seed: int = 1) -> PipelineModel:
    """Fit k-means on ``aggregate_host_totals`` rows. Save the model to assign new hosts to the same clusters."""
    stages = [
        VectorAssembler(inputCols=list(_CLUSTER_FEATURES), outputCol="_coordinates"),
        StandardScaler(inputCol="_coordinates", outputCol="_point", withMean=True),
        KMeans(
            featuresCol="_point",
            predictionCol="cluster",
            k=n_clusters,
            seed=seed,
            maxIter=30,
            tol=0.02,
        ),
    ]
    return Pipeline(stages=stages).fit(derive(hosts, **_CLUSTER_FEATURES))


def assign_clusters(hosts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``cluster`` column with the ID of the nearest cluster."""
    return model.transform(derive(hosts, **_CLUSTER_FEATURES)).select(
        *hosts.columns, "cluster"
    )
