"""Tests for results with no SQL reference: estimates are checked against exact values, and models on unseen data."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from moatlog.analytics import estimates
from moatlog.detection.context import get_latest_verdicts
from moatlog.functions.times import utc_date
from moatlog.models import clusters, forecast
from moatlog.models.rarity import RarityModel
from moatlog.operators.frames import aggregate, derive
from moatlog.plans import dashboards, models, streams
from moatlog.sources.tables import SCHEMAS, read_table
from tests.support import (
    at,
    make_df,
    write_parquet,
    collect_dicts,
    rows,
    session,
    make_sessions_df,
)


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    return collect_dicts(read_table(spark, data_dir, "fw_traffic"))


def is_within_tolerance(estimate, exact, abs_tol):
    return abs(estimate - exact) <= max(abs_tol, 0.05 * exact)


def test_distinct_count_estimates_for_low_and_high_cardinality(spark):
    valid_logs = [
        session(f"10.{n % 250}.{n // 250}.1", sessionid=n // 2, devname=f"fw-{n % 2}")
        for n in range(30_000)
    ]
    incomplete_logs = [
        session("", None, sessionid=None),
        session(None, None, sessionid=None),
    ]
    report = rows(
        estimates.estimate_distinct_counts(
            make_sessions_df(spark, valid_logs + valid_logs[:999] + incomplete_logs)
        ).drop("event_date")
    )
    assert report[0] == (None, 2, 0, 1, 0)
    _, count, sessions, sources, destinations = report[1]
    assert (count, destinations) == (30_999, 1)
    assert is_within_tolerance(sessions, 30_000, 3) and is_within_tolerance(
        sources, 30_000, 3
    )


def test_lag_quantiles_have_rank_error_below_one_percent(spark, data_dir, logs):
    lags = defaultdict(list)
    for log in logs:
        lags[log["devname"], log["received_at"].date()].append(
            (log["received_at"] - log["ts"]).total_seconds()
        )
    report = rows(dashboards.ingest_lag_quantiles(spark, data_dir))
    assert len(report) == len(lags)
    for (
        firewall,
        day,
        count,
        late_count,
        negative_lag_count,
        max_lag,
        *quantiles,
    ) in report:
        sorted_lags = sorted(lags[firewall, day])
        assert (count, late_count, negative_lag_count, max_lag) == (
            len(sorted_lags),
            sum(lag > 60 for lag in sorted_lags),
            sum(lag < 0 for lag in sorted_lags),
            sorted_lags[-1],
        )
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                sorted_lags[max(math.floor((q - 0.01) * count), 1) - 1]
                <= estimate
                <= sorted_lags[min(math.ceil((q + 0.01) * count), count - 1)]
            )


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, data_dir, tmp_path
):
    result_df = models.behaviour_clusters(spark, data_dir, f"{tmp_path}/model")
    hosts = np.array([row[1:] for row in rows(result_df)])
    features, labels = (
        np.column_stack([np.log1p(hosts[:, :4]), hosts[:, 4]]),
        hosts[:, 5],
    )
    features = (features - features.mean(0)) / features.std(0)
    cluster_ids = np.unique(labels)
    distances = np.stack(
        [
            ((features - features[labels == cluster_id].mean(0)) ** 2).sum(1)
            for cluster_id in cluster_ids
        ],
        axis=1,
    )
    assert set(cluster_ids) <= set(range(8))
    assert (cluster_ids[distances.argmin(1)] == labels).mean() >= 0.9
    assert distances[labels[:, None] == cluster_ids].sum() <= 0.4 * (features**2).sum()
    assert rows(
        clusters.assign_clusters(
            result_df.drop("cluster"),
            PipelineModel.load(str(next(tmp_path.glob("model/*")))),
        )
    ) == rows(result_df)


def roc_auc(scored_rows):
    """Return the probability that a true positive scores higher than a false positive, counting ties as half."""
    threat_scores, benign_scores = (
        np.array([s for verdict, s in scored_rows if verdict == label])
        for label in ("true_positive", "false_positive")
    )
    return (np.sign(threat_scores[:, None] - benign_scores) / 2 + 0.5).mean()


def test_unsupervised_anomaly_scores_rank_threats_first(spark, data_dir):
    scored_rows = rows(models.anomaly_scores(spark, data_dir), "verdict", "score")
    assert all(math.isfinite(score) for _, score in scored_rows)
    assert roc_auc(scored_rows) >= 0.8


def test_adaptive_scores_rank_threats_first_using_only_past_data(spark, large_data_dir):
    hourly_df = derive(
        streams.stream_adaptive_anomalies(spark, large_data_dir),
        activity_date=utc_date("hour_start"),
    )
    daily_df = aggregate(hourly_df, ["srcip", "activity_date"], score="max(score)")
    verdicts_df = get_latest_verdicts(
        read_table(spark, large_data_dir, "analyst_verdicts")
    )
    assert (
        roc_auc(
            rows(
                daily_df.join(verdicts_df, ["srcip", "activity_date"]),
                "verdict",
                "score",
            )
        )
        >= 0.75
    )
    assert hourly_df.filter("is_anomaly").count() < 0.02 * hourly_df.count()


def test_saved_rarity_model_scores_unseen_values_highest(spark, tmp_path):
    RarityModel.fit(make_df(spark, "x BIGINT", zip([0] * 90 + [10] * 9)), ["x"]).save(
        spark, str(tmp_path)
    )
    scored_df = RarityModel.load(spark, str(tmp_path)).score(
        make_df(spark, "x BIGINT", zip([0, 5, 10, 2**62]))
    )
    assert [score for _, score in rows(scored_df)] == pytest.approx(
        [0, math.log(10), math.log(10), math.log(100)]
    )


def test_classifier_ranks_holdout_cases_without_label_leakage(
    spark, large_data_dir, tmp_path
):
    predictions_df = models.verdict_classifier(spark, large_data_dir)
    assert roc_auc(rows(predictions_df, "verdict", "probability")) >= 0.8

    verdicts = collect_dicts(read_table(spark, large_data_dir, "analyst_verdicts"))
    for verdict in verdicts:
        if verdict["verdict"] and verdict["activity_date"] >= models.TRAINING_END:
            verdict["verdict"] = "true_positive"
    write_parquet(
        tmp_path / "analyst_verdicts.parquet", SCHEMAS["analyst_verdicts"], verdicts
    )
    (tmp_path / "fw_traffic.parquet").symlink_to(f"{large_data_dir}/fw_traffic.parquet")
    assert rows(
        models.verdict_classifier(spark, str(tmp_path)).drop("verdict")
    ) == rows(predictions_df.drop("verdict"))


def test_forecast_error_and_prediction_intervals_are_within_bounds(
    spark, large_data_dir
):
    actual, predicted, lower, upper = np.array(
        [row[2:] for row in rows(models.traffic_forecast(spark, large_data_dir))]
    ).T
    assert len(actual) == 96
    assert ((0 <= lower) & (lower <= predicted) & (predicted <= upper)).all()
    assert np.abs(actual - predicted).sum() <= 0.3 * actual.sum()
    assert ((lower <= actual) & (actual <= upper)).mean() >= 0.7
    assert (upper - lower).sum() <= 1.5 * actual.sum()


@pytest.mark.parametrize(
    ("history", "expected"),
    [({-1: 4, -2: 4, -3: 90, -4: 1, -5: 1}, 4), ({-4: 2}, 2), ({}, 0)],
)
def test_forecast_prefers_history_from_same_day_type(spark, history, expected):
    logs = [
        session(ts=at(days=day, hours=9))
        for day, count in {**history, 0: 50, 1: 70}.items()
        for _ in range(count)
    ]
    forecast_df = forecast.forecast_day(make_sessions_df(spark, logs), date(2024, 2, 1))
    assert forecast_df.count() == 96
    nonzero_rows = rows(
        forecast_df.filter("actual > 0 OR forecast > 0"),
        "direction",
        "hour_start",
        "actual",
        "forecast",
    )
    assert nonzero_rows == [("internal", at(hours=9), 50, expected)]


def test_forecast_uses_full_history(spark):
    logs = [
        session(ts=at(days=-days_ago))
        for days_ago in range(1, 61)
        for _ in range(1 if days_ago <= 28 else 5)
    ]
    forecast_df = forecast.forecast_day(make_sessions_df(spark, logs), date(2024, 2, 1))
    assert rows(forecast_df.filter("forecast > 0"), "hour_start", "forecast") == [
        (at(), 5)
    ]
