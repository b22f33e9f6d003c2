"""PII detection and redaction in pure Spark SQL.

High-recall regexes generate overlapping candidate spans (``candidates``). Gradient-boosted trees (``boosting``)
score each span by its format and context, and calibrated thresholds select the spans to redact (``detector``).
The trees are trained on annotated spans, or on synthetic values injected into the corpus text (``examples``).
"""
