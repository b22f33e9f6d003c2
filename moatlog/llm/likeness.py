"""MinHash similarity of each document to the next document and to an edited version of itself."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moatlog.functions.sql import is_in, struct
from moatlog.llm.corpus import TEXT
from moatlog.llm.minhash import MinHash, with_fingerprint
from moatlog.operators.frames import derive, select
from moatlog.operators.skew import count_below, get_salt_count


def with_next_document(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_chars`` and ``fingerprint``, plus ``next_text`` and ``next_fingerprint``.

    Documents are ordered by descending id with nulls last, and ties are broken by text. The last document wraps
    around to the first. Null text is treated as empty, and texts are never truncated. Other columns are ignored,
    and empty input returns no rows.
    """

    def next_value(column: str) -> str:
        return f"coalesce(lead({column}) OVER (PARTITION BY part ORDER BY guest, doc_id DESC, text), {column})"

    partitioned = _partition_by_id_range(select(docs, "doc_id", text=TEXT))
    fingerprinted = derive(
        with_fingerprint(partitioned.repartition("part"), scheme),
        n_chars="length(text)",
    )
    paired = derive(
        fingerprinted,
        next_text=next_value("text"),
        next_fingerprint=next_value("fingerprint"),
    )
    return paired.filter("NOT guest").drop("part", "guest")


def build_similarity_report(
    paired: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Return the edited text's digest and each document's similarity to its edited version and the next document.

    ``paired`` is the output of ``with_next_document`` with an additional ``edited`` text column.
    """
    return select(
        with_fingerprint(paired, scheme, "edited", "edited_fingerprint"),
        "doc_id",
        n_chars="CAST(n_chars AS BIGINT)",
        edited_sha256="sha2(edited, 256)",
        fingerprint="fingerprint",
        edited_fingerprint="edited_fingerprint",
        near_edited=scheme.similarity("fingerprint", "edited_fingerprint"),
        near_next=scheme.similarity("fingerprint", "next_fingerprint"),
    )


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id. Each range gets a copy of the row after its last, flagged as ``guest``."""
    n_ranges = 4 * get_salt_count(docs)
    fractions = ", ".join(f"{n / n_ranges}D" for n in range(1, n_ranges))
    quantiles = docs.selectExpr(
        f"approx_percentile(doc_id, array({fractions}), {20 * n_ranges})"
    ).first()[0]
    # Percentiles are computed as doubles and can lose precision, so look up the exact maximum id of each range.
    bucketed = derive(
        docs, part=count_below(sorted(set(quantiles or ())), "doc_id")
    ).filter("doc_id IS NOT NULL")
    max_ids = sorted(
        max_id for _, max_id in bucketed.groupBy("part").max("doc_id").collect()
    )
    primary = struct({"part": "home", "guest": "FALSE"})
    replica = struct({"part": f"(home + 1) % {len(max_ids) or 1}", "guest": "TRUE"})
    assignments = (
        f"IF({is_in('doc_id', max_ids)}, array({primary}, {replica}), array({primary}))"
    )
    return derive(docs, home=count_below(max_ids, "doc_id")).selectExpr(
        "doc_id", "text", f"inline({assignments})"
    )
