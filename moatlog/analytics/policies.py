"""Derive firewall policy allowlists from observed traffic and replay later traffic against them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from moatlog.functions.sql import any_of, quote, struct
from moatlog.operators.frames import (
    aggregate,
    derive,
    explode_variants,
    materialize,
    select,
    union_all,
)
from moatlog.operators.sessions import IS_DENIED, total
from moatlog.operators.skew import lookup

POLICY_KEY = ("devname", "vd", "policytype", "policyid")
# The columns that make up an entry in each kind of allowlist.
ALLOWLIST_COLUMNS = {
    "source": ("srcip",),
    "destination": ("dstip",),
    "service": ("proto", "dstport"),
}

_VALUE_COLUMNS = [
    column for columns in ALLOWLIST_COLUMNS.values() for column in columns
]


def _allowlist_entry_exprs(kind: str) -> dict[str, str]:
    return {
        column: (
            column
            if column in ALLOWLIST_COLUMNS[kind]
            else f"nullif({column}, {column})"
        )
        for column in _VALUE_COLUMNS
    }


def summarize_policy_usage(sessions: DataFrame, trial_start: datetime) -> DataFrame:
    """Count allowed sessions before and since ``trial_start``, per policy, source, destination and service."""
    is_before_trial = f"ts < {quote(trial_start)}"
    count_exprs = {
        "history_sessions": f"count_if({is_before_trial})",
        "trial_sessions": f"count_if(NOT {is_before_trial})",
    }
    allowed_sessions = sessions.filter(f"policyid IS NOT NULL AND NOT {IS_DENIED}")
    return materialize(
        aggregate(
            allowed_sessions,
            [*POLICY_KEY, *_VALUE_COLUMNS],
            **count_exprs,
            last_hit="max(ts)",
        )
    )


def build_allowlists(usage: DataFrame) -> DataFrame:
    """Build each policy's allowlist entries by ``kind``, with the number of historical ``sessions`` that used them."""
    exprs_by_kind = {kind: _allowlist_entry_exprs(kind) for kind in ALLOWLIST_COLUMNS}
    entries = explode_variants(
        usage.filter("history_sessions > 0"),
        [*POLICY_KEY, "history_sessions"],
        "kind",
        exprs_by_kind,
    )
    return aggregate(
        entries,
        [*POLICY_KEY, "kind", *_VALUE_COLUMNS],
        sessions="sum(history_sessions)",
    )


def simulate_allowlists(usage: DataFrame, allowlists: DataFrame) -> DataFrame:
    """Report each policy's allowlist sizes and the trial sessions that would be blocked, per allowlist and overall."""
    policy_exprs = {column: column for column in POLICY_KEY}
    # Use a struct as the join key so that the comparison is null-safe.
    allowed_entries = select(
        allowlists,
        entry=f"struct({', '.join([*POLICY_KEY, 'kind', *_VALUE_COLUMNS])})",
        known="TRUE",
    )
    trial_usage = usage.filter("trial_sessions > 0")
    for kind in ALLOWLIST_COLUMNS:
        keyed_usage = derive(
            trial_usage,
            entry=struct(
                {**policy_exprs, "kind": quote(kind), **_allowlist_entry_exprs(kind)}
            ),
        )
        trial_usage = (
            lookup(keyed_usage, allowed_entries, "entry", ", ".join(_VALUE_COLUMNS))
            .withColumnRenamed("known", kind)
            .drop("entry")
        )

    block_conditions = {
        f"new_{kind}_sessions": f"{kind} IS NULL" for kind in ALLOWLIST_COLUMNS
    }
    block_conditions["blocked_sessions"] = any_of(block_conditions.values())
    size_exprs = {
        f"{kind}s": f"IF(kind = {quote(kind)}, 1, 0)" for kind in ALLOWLIST_COLUMNS
    }
    blocked_exprs = {
        name: f"IF({condition}, trial_sessions, 0)"
        for name, condition in block_conditions.items()
    }
    return aggregate(
        union_all(
            [
                usage,
                select(allowlists, *POLICY_KEY, **size_exprs),
                select(trial_usage, *POLICY_KEY, **blocked_exprs),
            ]
        ),
        POLICY_KEY,
        **{
            name: total(name)
            for name in (
                "history_sessions",
                "trial_sessions",
                *size_exprs,
                *blocked_exprs,
            )
        },
        last_hit="max(last_hit)",
    )
