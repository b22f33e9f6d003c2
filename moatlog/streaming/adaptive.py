"""Hourly anomaly scoring of each host against an adaptive baseline.

A host's model is an exponentially weighted mean and variance of each hourly metric. The underlying
sums are linear, so a window function scores a whole batch of hours and updates the baseline without
iterating, and the scores are independent of batch boundaries and batch order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moatlog.functions.sql import is_in, case_when, quote, struct
from moatlog.functions.times import HOUR, time_bucket_index
from moatlog.operators.frames import aggregate, derive, materialized, select, union_all
from moatlog.operators.sessions import IS_DENIED, filter_internal_sources
from moatlog.sources.managed import Load, ManagedTable, Part
from moatlog.streaming.runner import PURGE_GRACE_SECONDS, for_each_batch

METRICS = ("connections", "unique_dests", "denied_connections", "sent_bytes")

# Metrics are compared on a log scale. This standard deviation floor, about 65%, applies to very stable hosts.
_MIN_DEVIATION = 0.5
_HOURS_PER_DAY = 24
_CONTACT_KEYS = ("srcip", "hour", "dstip")
_COUNT_COLUMNS = ("connections", "denied_connections", "sent_bytes")
_COUNT_AGGREGATES = {name: f"sum({name})" for name in _COUNT_COLUMNS}
_MOMENTS = {
    "weight": "1D",
    **{f"{name}_sum": f"log1p({name})" for name in METRICS},
    **{f"{name}_squares": f"pow(log1p({name}), 2)" for name in METRICS},
}
_CONTACTS_SCHEMA = f"srcip STRING, dstip STRING, {', '.join(f'{name} BIGINT' for name in _COUNT_COLUMNS)}, hour BIGINT"
_MODELS_SCHEMA = f"srcip STRING, hours_seen BIGINT, {', '.join(f'{name} DOUBLE' for name in _MOMENTS)}, day BIGINT"
_SCORES_SCHEMA = (
    f"srcip STRING, hour_start TIMESTAMP, {', '.join(f'{name} BIGINT' for name in METRICS)}, hours_seen BIGINT,"
    " score DOUBLE, leading_metric STRING, is_anomaly BOOLEAN, day BIGINT"
)


class AdaptiveScorer:
    """Scores internal hosts per hour of ingestion time, as recorded by the collector.

    Each hour is scored before it is added to the baseline. ``score`` is the highest z-score among the
    host's metrics, floored at zero. Each baseline includes a network-wide prior weighted as
    ``network_hours`` hours, so that a new host is compared with the other hosts.

    A log counts toward its own hour however late its file arrives, and each batch rescores from the
    earliest affected day. It starts from the latest model snapshot at or before the start of that day;
    if there is none, the models are rebuilt from the metrics stored with the scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        half_life_hours: int = 72,
        network_hours: int = 1,
        threshold: float = 4.0,
    ):
        self._half_life = half_life_hours
        self._network_hours = network_hours
        self._threshold = threshold
        self.contacts = ManagedTable(
            spark, f"{root}/contacts", _CONTACTS_SCHEMA, ["hour"]
        )
        self.models = ManagedTable(spark, f"{root}/models", _MODELS_SCHEMA, ["day"])
        self.scores = ManagedTable(spark, f"{root}/scores", _SCORES_SCHEMA, ["day"])

    def read(self) -> DataFrame:
        """Return the scores. ``is_final`` is false for the latest hour, whose logs are still arriving."""
        latest_hour = max(
            (int(part["hour"]) for part in self.contacts.parts()), default=0
        )
        return derive(
            self.scores.read(),
            is_final=f"{time_bucket_index('hour_start', HOUR)} < {latest_hour}",
        ).drop("day")

    def follow(
        self, sessions: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        logs = select(
            sessions,
            "srcip",
            "dstip",
            hour=time_bucket_index("received_at", HOUR),
            connections="1L",
            denied_connections=f"CAST({IS_DENIED} AS BIGINT)",
            sent_bytes="coalesce(sentbyte, 0)",
        )
        return for_each_batch(logs, self._update, checkpoint_dir, interval)

    def _update(self, batch_df: DataFrame, load: Load) -> None:
        """Process a micro-batch. Scores are committed last, and all earlier steps are idempotent."""
        if not self.scores.pending([load]):
            return
        with materialized(
            filter_internal_sources(_sum_contacts(batch_df))
        ) as new_contacts:
            affected_hours = {
                hour for (hour,) in new_contacts.select("hour").distinct().collect()
            }
            self.contacts.merge(new_contacts, _sum_contacts, [load])
        if not affected_hours:
            return
        first_day = min(affected_hours) // _HOURS_PER_DAY
        stale_parts = [
            part for part in self.scores.parts() if int(part["day"]) >= first_day
        ]
        contacts = self.contacts.read(
            part
            for part in self.contacts.parts()
            if int(part["hour"]) in affected_hours
        )
        hourly_df = aggregate(
            contacts,
            ["srcip", "hour"],
            unique_dests="count(dstip)",
            **_COUNT_AGGREGATES,
        )
        hourly_df = hourly_df.unionByName(
            self._stored_hours(stale_parts).filter(
                f"NOT {is_in('hour', sorted(affected_hours))}"
            )
        )
        # Means and variances are ratios, so weights can be decayed to any common reference hour.
        latest_hour = max(int(part["hour"]) for part in self.contacts.parts())
        with materialized(
            self._history(self._models_before(first_day), hourly_df, latest_hour)
        ) as history:
            self.scores.commit(
                self.scores.stage(self._scored(history).hint("rebalance", "day")),
                stale_parts,
                [load],
            )
        for table in (self.contacts, self.models, self.scores):
            table.purge(PURGE_GRACE_SECONDS)

    def _stored_hours(self, parts: list[Part]) -> DataFrame:
        return select(
            self.scores.read(parts),
            "srcip",
            *METRICS,
            hour=time_bucket_index("hour_start", HOUR),
        )

    def _models_before(self, day: int) -> DataFrame:
        """Return models fitted on all days before ``day``. Save them and retain the snapshot they were built from."""
        snapshot_day = max(
            (
                int(part["day"])
                for part in self.models.parts()
                if int(part["day"]) <= day
            ),
            default=-math.inf,
        )
        snapshot_parts = [
            part for part in self.models.parts() if int(part["day"]) == snapshot_day
        ]
        stale_parts = [part for part in self.models.parts() if int(part["day"]) > day]
        if pending_parts := [
            part
            for part in self.scores.parts()
            if snapshot_day <= int(part["day"]) < day
        ]:
            history = self._history(
                self.models.read(snapshot_parts),
                self._stored_hours(pending_parts),
                day * _HOURS_PER_DAY,
            )
            updated_models = aggregate(
                history,
                ["srcip"],
                **{name: f"sum({name})" for name in ("hours_seen", *_MOMENTS)},
            )
            stale_parts = [
                part for part in self.models.parts() if part not in snapshot_parts
            ]
            snapshot_parts = self.models.stage(derive(updated_models, day=f"{day}L"))
            self.models.commit(snapshot_parts, stale_parts)
        elif stale_parts:
            self.models.commit(retired=stale_parts)
        return self.models.read(snapshot_parts)

    def _history(
        self, models: DataFrame, hourly_df: DataFrame, reference_hour: int
    ) -> DataFrame:
        """Union the models and subsequent hourly metrics as rows of moments, decayed to ``reference_hour``."""
        models_with_hour = derive(models, hour=f"day * {_HOURS_PER_DAY}").drop("day")
        history = union_all(
            [models_with_hour, derive(hourly_df, hours_seen="1L", **_MOMENTS)]
        )
        return derive(
            history,
            **{
                name: f"{name} * pow(0.5D, ({reference_hour} - hour) / {self._half_life})"
                for name in _MOMENTS
            },
        )

    def _scored(self, history: DataFrame) -> DataFrame:
        # Stored models get a null step, so they sort before all new hours.
        history = derive(history, step=case_when("connections IS NOT NULL", "hour"))
        preceding_window = (
            "ORDER BY step NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )

        # The network baseline is the sum of the host baselines, with one row per hour in the batch.
        network_by_hour = aggregate(
            history, ["step"], **{name: f"sum({name})" for name in _MOMENTS}
        )
        network_moments = {
            f"typical_{name}": f"try_divide(sum({name}) OVER ({preceding_window}), sum(weight) OVER ({preceding_window}))"
            for name in _MOMENTS
        }
        host_moments = {
            f"own_{name}": f"coalesce(sum({name}) OVER (PARTITION BY srcip {preceding_window}), 0)"
            for name in ("hours_seen", *_MOMENTS)
        }
        hourly_df = derive(history, **host_moments).join(
            select(network_by_hour, "step", **network_moments), "step"
        )
        blended_moments = {
            name: f"own_{name} + coalesce({self._network_hours} * weight * typical_{name}, 0)"
            for name in _MOMENTS
        }

        z_scores = []
        for name in METRICS:
            mean = f"try_divide({name}_sum, weight)"
            variance = f"greatest(try_divide({name}_squares, weight) - pow({mean}, 2), {quote(_MIN_DEVIATION**2)})"
            z_scores.append(
                struct(
                    {
                        "score": f"(log1p({name}) - {mean}) / sqrt({variance})",
                        "metric": quote(name),
                    }
                )
            )
        scored = derive(
            derive(hourly_df, **blended_moments),
            worst=f"greatest({', '.join(z_scores)})",
        )
        return select(
            derive(scored, hour_start=f"timestamp_seconds(hour * {HOUR})"),
            "srcip",
            "hour_start",
            *METRICS,
            hours_seen="own_hours_seen",
            score="greatest(worst.score, 0)",
            leading_metric=case_when("worst.score > 0", "worst.metric"),
            is_anomaly=f"coalesce(worst.score >= {quote(self._threshold)}, FALSE)",
            day=f"floor(hour / {_HOURS_PER_DAY})",
        )


def _sum_contacts(contacts: DataFrame) -> DataFrame:
    return aggregate(contacts, _CONTACT_KEYS, **_COUNT_AGGREGATES)
