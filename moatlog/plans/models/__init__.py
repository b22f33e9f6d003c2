"""Plans that train, save and apply models. Each run saves its model in a new subdirectory of ``output_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from moatlog.detection.context import get_latest_verdicts
from moatlog.functions.sql import quote
from moatlog.functions.times import utc_date
from moatlog.models import clusters, features, forecast, triage
from moatlog.models.rarity import RarityModel
from moatlog.operators.frames import derive, materialize
from moatlog.operators.sessions import filter_internal_sources
from moatlog.plans.inputs import session_logs
from moatlog.sources.storage import new_run_dir
from moatlog.sources.tables import read_table

TRAINING_END = date(2024, 2, 3)


def behaviour_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an eight-cluster model of host behaviour, and assign each internal host to a cluster."""
    host_totals = materialize(
        features.aggregate_host_totals(session_logs(spark, data_dir))
    )
    if host_totals.isEmpty():
        return derive(host_totals, cluster="0")
    model = clusters.fit_clusters(host_totals)
    model.save(new_run_dir(spark, "clusters", output_dir))
    return clusters.assign_clusters(host_totals, model)


def anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an anomaly model, and score each host-day. Verdicts are returned but never used for training."""
    host_days = materialize(
        filter_internal_sources(
            features.aggregate_host_days(session_logs(spark, data_dir))
        )
    )
    model = RarityModel.fit(host_days, features.DAY_FEATURES)
    model.save(spark, new_run_dir(spark, "rarity", output_dir))
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "analyst_verdicts"))
    scored = model.score(host_days).join(verdicts, ["srcip", "activity_date"], "left")
    return scored.select(
        "srcip", "activity_date", "connections", "unique_dests", "verdict", "score"
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's sessions per direction and hour from the preceding days."""
    sessions = session_logs(spark, data_dir)
    latest_day = sessions.selectExpr(
        utc_date("coalesce(max(received_at), current_timestamp())")
    ).first()[0]
    return forecast.forecast_day(sessions, latest_day)


def verdict_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train and save a classifier on cases before ``training_end``, and score the remaining cases."""
    verdicts = read_table(spark, data_dir, "analyst_verdicts")
    cases = materialize(
        triage.build_labelled_cases(session_logs(spark, data_dir), verdicts)
    )
    train_df, test_df = (
        cases.filter(f"activity_date {op} {quote(training_end)}") for op in ("<", ">=")
    )
    if train_df.isEmpty():
        scored = derive(test_df, probability="0.5D")
    else:
        model_dir = new_run_dir(spark, "triage", output_dir)
        triage.fit_triage(train_df).save(model_dir)
        scored = triage.score_cases(test_df, PipelineModel.load(model_dir))
    return scored.select(
        "srcip", "activity_date", "verdict", "connections", "probability"
    )
