"""Supervised triage model that uses analyst verdicts to predict which suspicious host-days are real threats."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from moatlog.detection.context import get_latest_verdicts
from moatlog.models.features import DAY_FEATURES, aggregate_host_days
from moatlog.operators.frames import derive
from moatlog.operators.sessions import EVENT_DATE

_CASE_KEY = ["srcip", "activity_date"]
# Bootstrap sampling depends on partitioning, so the partition count is fixed regardless of data size.
_NUM_PARTITIONS = 16


def build_labelled_cases(sessions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each labelled host-day with its ``verdict`` and features, which default to 0 if it had no traffic."""
    cases = get_latest_verdicts(verdicts).filter(
        "verdict IN ('true_positive', 'false_positive')"
    )
    case_sessions = derive(sessions, activity_date=EVENT_DATE).join(
        verdicts.select(*_CASE_KEY), _CASE_KEY, "left_semi"
    )
    return derive(
        cases.join(aggregate_host_days(case_sessions), _CASE_KEY, "left"),
        **{name: f"coalesce({name}, 0)" for name in DAY_FEATURES},
    )


def fit_triage(cases: DataFrame, seed: int = 1) -> PipelineModel:
    """Train a random forest whose leaves predict the fraction of true positives.

    Threats form distinct classes, such as scans and beacons, that trees can separate but a linear model
    cannot. The minimum leaf size limits the effect of label noise. Cases are partitioned and sorted by
    key, so bootstrap sampling does not depend on the input's partitioning or row order.
    """
    sorted_cases = cases.repartition(_NUM_PARTITIONS, *_CASE_KEY).sortWithinPartitions(
        *_CASE_KEY
    )
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol="_threat",
        predictionCol="probability",
        numTrees=60,
        maxDepth=6,
        minInstancesPerNode=3,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    stages = [
        VectorAssembler(inputCols=list(DAY_FEATURES), outputCol="_features"),
        forest,
    ]
    return Pipeline(stages=stages).fit(
        derive(sorted_cases, _threat="CAST(verdict = 'true_positive' AS DOUBLE)")
    )


def score_cases(host_days: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` that a host-day is a real threat."""
    return model.transform(host_days).select(*host_days.columns, "probability")
