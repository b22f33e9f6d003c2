"""Next-day session count forecast per direction and hour, used as a baseline for alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from moatlog.functions.network import DIRECTIONS
from moatlog.functions.sql import quote
from moatlog.functions.times import HOUR, utc_midnight, time_bucket_index
from moatlog.operators.frames import aggregate, derive, select, union_all
from moatlog.operators.sessions import EVENT_DATE, filter_by_direction

# Half-width of the prediction interval in standard deviations; covers 99% of a normal distribution.
INTERVAL_Z_SCORE = 2.58
_IQR_TO_STDDEV_RATIO = 1.349
_SATURDAY = 5


def forecast_day(sessions: DataFrame, day: date) -> DataFrame:
    """Forecast session counts per direction and UTC hour of ``day``, alongside the ``actual`` count.

    The forecast is the median for that hour over earlier days of the same type (weekday or weekend),
    so it is robust to a single incident. The standard deviation is estimated from the interquartile
    range of those days, with Poisson noise as a lower bound.
    """
    sessions_to_date = filter_by_direction(
        sessions.filter(f"ts < {utc_midnight(quote(day + timedelta(days=1)))}")
    )
    bucketed = derive(
        sessions_to_date,
        day=EVENT_DATE,
        hour=f"CAST(pmod({time_bucket_index('ts', HOUR)}, 24) AS INT)",
    )
    counts = aggregate(bucketed, ["day", "direction", "hour"], sessions="count(*)")

    # At most 96 values remain per calendar day, so a single partition is enough.
    counts = union_all(
        [counts, select(sessions.sparkSession.range(1), day=quote(day))]
    ).repartition(1)
    entries = "collect_list(IF(sessions IS NULL, NULL, ((direction, hour), sessions)))"
    days = aggregate(counts, ["day"], by_slot=f"map_from_entries({entries})")
    is_history = f"day < {quote(day)}"
    same_day_type = (
        f"(weekday(day) >= {_SATURDAY}) = {quote(day.weekday() >= _SATURDAY)}"
    )
    days = derive(
        days,
        used=f"{is_history} AND ({same_day_type} OR NOT bool_or({same_day_type}) OVER (PARTITION BY {is_history}))",
    )

    grid = derive(
        days, direction=f"explode(array({', '.join(map(quote, DIRECTIONS))}))"
    )
    grid = derive(
        derive(grid, hour="explode(sequence(0, 23))"),
        sessions="coalesce(by_slot[(direction, hour)], 0)",
    )
    hourly_stats = aggregate(
        grid,
        ["direction", "hour"],
        actual=f"sum(IF({is_history}, 0, sessions))",
        quartiles="coalesce(percentile(IF(used, sessions, NULL), array(0.25, 0.5, 0.75)), array(0D, 0D, 0D))",
    )
    stddev = f"greatest((quartiles[2] - quartiles[0]) / {_IQR_TO_STDDEV_RATIO}, sqrt(quartiles[1] + 1))"
    return select(
        hourly_stats,
        "direction",
        hour_start=f"timestamp_seconds(unix_seconds({utc_midnight(quote(day))}) + hour * {HOUR})",
        actual="actual",
        forecast="quartiles[1]",
        lower_bound=f"greatest(quartiles[1] - {INTERVAL_Z_SCORE} * {stddev}, 0)",
        upper_bound=f"quartiles[1] + {INTERVAL_Z_SCORE} * {stddev}",
    )
