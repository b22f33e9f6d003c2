import re
import struct
from statistics import mean

import pytest
from xxhash import xxh64_intdigest

from moatlog.llm.minhash import MinHash, with_fingerprint
from tests.llm.corpora import documents, sort_records, edge_case_rows
from tests.support import make_df, physical_plan, rows


def chained_hash(*values: bytes) -> int:
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return seed


def reference_fingerprint(text: str | None, scheme: MinHash) -> str:
    words = [word.encode() for word in re.findall(r"[^ \t-\r]+", (text or "").lower())]
    starts = range(max(len(words) - scheme.shingle_words, 0) + 1)
    hashes = sorted(
        (chained_hash(*words[i : i + scheme.shingle_words]) >> 1 for i in starts),
        reverse=True,
    )
    min_by_bin = {value * scheme.bins >> 63: value for value in hashes}

    def probe_bins(bin_id):
        seed = struct.pack("<i", bin_id)
        yield bin_id
        yield from (
            chained_hash(seed, struct.pack("<q", attempt)) % scheme.bins
            for attempt in range(8)
        )
        yield from sorted(
            range(scheme.bins),
            key=lambda probe: chained_hash(seed, struct.pack("<i", probe)) ^ 2**63,
        )

    values = (
        next(min_by_bin[probe] for probe in probe_bins(bin_id) if probe in min_by_bin)
        for bin_id in range(scheme.bins)
    )
    return "".join(f"{value % 2**scheme.bits:0{scheme.bits // 4}x}" for value in values)


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(shingle_words=2, bins=16, bits=4)]
)
def test_edge_case_fingerprints_match_reference(spark, scheme):
    actual = rows(
        with_fingerprint(documents(spark, edge_case_rows()), scheme),
        "doc_id",
        "fingerprint",
        "words",
    )
    assert sort_records(actual) == sort_records(
        (doc_id, reference_fingerprint(text, scheme), 7)
        for doc_id, text in edge_case_rows()
    )
    assert with_fingerprint(documents(spark, []), scheme).count() == 0


@pytest.mark.parametrize(
    ("n_words", "n_shared"), [(20, 12), (1000, 900), (1000, 0), (300, 300)]
)
def test_jaccard_estimates_are_unbiased_with_few_bits_and_sparse_bins(
    spark, n_words, n_shared
):
    def make_text(pair, side):
        return " ".join(
            f"{pair}-{n}" if n < n_shared else f"{pair}-{n}-{side}"
            for n in range(n_words)
        )

    scheme = MinHash(bits=4)
    shared_shingles = max(n_shared - 4, 0)
    pairs_df = make_df(
        spark,
        "text STRING, other STRING",
        [(make_text(pair, 0), make_text(pair, 1)) for pair in range(150)],
    )
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, scheme), scheme, "other", "second"
    )
    estimates = [
        value
        for (value,) in rows(
            fingerprints_df, scheme.similarity("fingerprint", "second")
        )
    ]
    assert mean(estimates) == pytest.approx(
        shared_shingles / (2 * (n_words - 4) - shared_shingles), abs=0.015
    )
    assert 0 <= min(estimates) <= max(estimates) <= 1


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = physical_plan(
        with_fingerprint(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_rejects_invalid_bin_count():
    with pytest.raises(ValueError):
        MinHash(bins=100)
