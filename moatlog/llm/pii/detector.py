"""Train a classifier on candidate spans, and use it to detect and redact PII."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moatlog.functions.sql import let, quote, struct
from moatlog.llm.corpus import TEXT
from moatlog.llm.pii import boosting
from moatlog.llm.pii.candidates import FEATURES, PII_KINDS, candidates, prefix_scan
from moatlog.operators.frames import select

_KIND_NAMES = f"array({', '.join(map(quote, PII_KINDS))})"


@dataclass(frozen=True)
class Detector:
    """Boosted ``trees``, their Platt scaling parameters, and a probability threshold for each of ``PII_KINDS``."""

    trees: list[boosting.Tree]
    slope: float
    offset: float
    thresholds: tuple[float, ...]

    def probability(self, features: str) -> str:
        margin = let("features", features, boosting.margin_sql(self.trees, "features"))
        return (
            f"1 / (1 + exp(-({quote(self.slope)} * {margin} + {quote(self.offset)})))"
        )


def fit_detector(
    examples_df: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 50_000,
    n_trees: int = 40,
    depth: int = 5,
) -> Detector:
    """Train a detector on rows with ``text`` and ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

    Up to ``max_candidates`` candidates are sampled by hash. Three quarters are used to fit the trees; the rest
    are held out to calibrate them and tune each kind's threshold to the target ``precision``.
    """
    is_exact_match = f"span.kind = {_KIND_NAMES}[found.kind] AND span.start = found.start AND span.end = found.end"
    labelled_df = select(
        select(examples_df, "text", "spans", found=f"explode({candidates(TEXT)})"),
        draw="xxhash64(text, found.start)",
        label=f"CAST(exists(spans, span -> {is_exact_match}) IS TRUE AS INT)",
        features="found.features",
    )
    sample = labelled_df.orderBy("draw", "features").limit(max_candidates).collect()
    rows = [
        (sample_hash % 4, label, *features) for sample_hash, label, features in sample
    ]
    dataset = np.array(rows, int).reshape(-1, len(FEATURES) + 3)
    train = dataset[dataset[:, 0] > 0]
    held_out = dataset[dataset[:, 0] == 0]

    trees = boosting.fit_trees(train[:, 2:], train[:, 1], n_trees, depth)
    labels = held_out[:, 1]
    kinds = held_out[:, 2]
    margins = boosting.predict_margins(trees, held_out[:, 2:])
    slope, offset = boosting.fit_platt_scaling(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + offset)
    thresholds = (
        boosting.precision_threshold(probabilities[kinds == kind], precision)
        for kind in range(len(PII_KINDS))
    )
    return Detector(trees, slope, offset, tuple(thresholds))


def find_personal_data(
    docs: DataFrame, detector: Detector, into: str = "spans"
) -> DataFrame:
    """Add each text's PII spans, sorted by position, as ``into``, replacing any existing column. Requires no shuffle.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the model's ``probability``, and a
    ``certain`` flag for spans that passed strict validation, which are always included. Other spans must exceed
    their kind's threshold and not be contained in another span. Null or empty texts have no spans, and long
    texts are searched without truncation. Duplicate rows get identical spans, and empty input returns no rows.
    """
    # Sorting by these fields puts a span after all spans that contain it, breaking ties by highest confidence.
    sort_fields = {
        "start": "found.start",
        "shortness": "-found.end",
        "doubtful": "NOT found.certain",
        "doubt": f"1 - {detector.probability('found.features')}",
        "kind": "found.kind",
    }
    thresholds = f"array({', '.join(map(quote, detector.thresholds))})"
    scored = f"transform({candidates(TEXT)}, found -> {struct(sort_fields)})"
    accepted = f"sort_array(filter({scored}, span -> NOT span.doubtful OR 1 - span.doubt > {thresholds}[span.kind]))"
    running_max_end = prefix_scan(
        "transform(accepted, span -> -span.shortness)", "greatest(a, b)"
    )
    outermost = let(
        "reach",
        running_max_end,
        "filter(accepted, (span, n) -> NOT span.doubtful OR -span.shortness > reach[n])",
    )
    span_fields = {
        "kind": f"{_KIND_NAMES}[span.kind]",
        "start": "span.start",
        "end": "-span.shortness",
        "probability": "1 - span.doubt",
        "certain": "NOT span.doubtful",
    }
    return docs.withColumn(
        into,
        expr(
            f"transform({let('accepted', accepted, outermost)}, span -> {struct(span_fields)})"
        ),
    )


def redact(docs: DataFrame, spans_col: str = "spans", into: str = "text") -> DataFrame:
    """Replace each span in ``spans_col`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Null texts and texts without spans are unchanged.
    """
    gap = "array_join(slice(characters, reach[n] + 1, span.start - reach[n]), '')"
    gap_and_placeholder = f"concat({gap}, '[', upper(span.kind), ']')"
    replacements = f"transform({spans_col}, (span, n) -> IF(span.start < reach[n], '', {gap_and_placeholder}))"
    segments = let(
        "characters",
        "split(text, '')",
        let("reach", prefix_scan(f"{spans_col}.end", "greatest(a, b)"), replacements),
    )
    redacted = f"concat(array_join({segments}, ''), substring(text, array_max({spans_col}.end) + 1))"
    return docs.withColumn(into, expr(f"IF(size({spans_col}) > 0, {redacted}, text)"))
