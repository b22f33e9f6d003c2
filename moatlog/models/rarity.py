"""Unsupervised anomaly scores from empirical tail probabilities, based on ECOD (Li et al., 2022).

The model is one histogram per feature. It is fitted in a single aggregation, has a bounded size and
uses no sampling, so scores are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import quote
from moatlog.operators.frames import (
    aggregate,
    collect_bounded,
    derive,
    explode_variants,
)
from moatlog.sources.storage import Storage

_BINS_PER_DOUBLING = 8
_NUM_BINS = 64 * _BINS_PER_DOUBLING


def _bin_index(value: str) -> str:
    return f"CAST(least(floor({_BINS_PER_DOUBLING} * log2(1D + greatest({value}, 0))), {_NUM_BINS - 1}) AS INT)"


@dataclass(frozen=True)
class RarityModel:
    """Anomaly model where ``surprise[feature][bin]`` is the negative log of the fraction of rows in or above that bin."""

    surprise: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Collection[str]) -> RarityModel:
        binned = explode_variants(
            df, [], "feature", {name: {"bin": _bin_index(name)} for name in features}
        )
        histogram = aggregate(binned, ["feature", "bin"], rows="count(*)")
        counts: dict[str, dict[int, int]] = {name: {} for name in features}
        for feature, bin_index, count in collect_bounded(
            histogram, _NUM_BINS * len(features), "histogram bins"
        ):
            counts[feature][bin_index] = count
        return cls(
            {
                name: _compute_surprisal(bin_counts)
                for name, bin_counts in counts.items()
            }
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the L2 norm of the feature surprisals, so one extreme feature outweighs many mild ones."""
        squared_terms = (
            f"pow(array({', '.join(map(quote, surprisals))})[least({_bin_index(name)}, {len(surprisals) - 1})], 2)"
            for name, surprisals in self.surprise.items()
        )
        return derive(df, score=f"sqrt({' + '.join(squared_terms)})")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        if not Storage(spark, model_dir).create_json(
            f"{model_dir}/rarity.json", self.surprise
        ):
            raise FileExistsError(f"{model_dir} already holds a model")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RarityModel:
        return cls(Storage(spark, model_dir).read_json(f"{model_dir}/rarity.json"))


def _compute_surprisal(counts: Mapping[int, int]) -> list[float]:
    """Return each bin's tail surprisal. A pseudocount above the top bin gives larger values a finite maximum."""
    reversed_counts = [
        counts.get(bin_index, 0) for bin_index in range(max(counts, default=-1), -1, -1)
    ]
    tail_counts = list(accumulate(reversed_counts, initial=1))[::-1]
    return [math.log(tail_counts[0] / tail_count) for tail_count in tail_counts]
