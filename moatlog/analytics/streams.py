"""Discover the streams and available filter values in labelled logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from moatlog.functions.sql import quote
from moatlog.operators.frames import (
    aggregate,
    derive,
    explode_variants,
    materialize,
    select,
    union_all,
)
from moatlog.operators.ranking import DEFAULT_TOP_K, top_k


def count_streams(logs: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Group logs by the named label expressions and return each group's row count as ``hits``."""
    return aggregate(select(logs, **labels), labels, hits="count(*)")


def collect_label_values(logs: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Return one row per label with its sorted distinct values. Values are deduplicated before being collected."""
    values = explode_variants(
        logs, [], "label", {name: {"text": expr} for name, expr in labels.items()}
    )
    all_labels = logs.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(quote, labels))})) AS label"
    )
    values_by_label = aggregate(
        union_all([values.distinct(), all_labels]),
        ["label"],
        label_values="sort_array(collect_list(text))",
    )
    return derive(values_by_label, value_count="CAST(size(label_values) AS BIGINT)")


def build_cascading_filters(
    logs: DataFrame, stages: Sequence[Mapping[str, str]], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most frequent values for each dashboard filter.

    Each stage maps filter names to columns and counts only logs whose values are in the top ``k`` of all
    earlier stages. The logs are scanned once and pre-aggregated into counts per combination of values.
    """
    counts = materialize(
        aggregate(
            logs,
            [column for stage in stages for column in stage.values()],
            hits="count(*)",
        )
    )
    stage_results = []
    for stage in stages:
        filter_exprs = {
            name: {"filter_value": column} for name, column in stage.items()
        }
        values = explode_variants(counts, ["hits"], "filter_name", filter_exprs).filter(
            "filter_value IS NOT NULL"
        )
        totals = aggregate(values, ["filter_name", "filter_value"], hits="sum(hits)")
        stage_results.append(
            top_k(totals, "hits DESC, filter_value", k, per=["filter_name"])
        )
        for name, column in stage.items():
            top_values = select(
                stage_results[-1].filter(f"filter_name = {quote(name)}"),
                **{column: "filter_value"},
            )
            counts = counts.join(broadcast(top_values), column, "left_semi")
    return union_all(stage_results).select(
        "filter_name", "filter_value", "place", "hits"
    )
