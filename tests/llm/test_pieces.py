import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from moatlog.llm import plans
from moatlog.llm.pieces import PieceModel, decode_documents, encode_documents
from tests.llm.corpora import (
    documents,
    sort_records,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import make_df, rows

FRAGMENTS = st.sampled_from(
    [
        "the",
        "re",
        "a",
        "aaa",
        "ing",
        " ",
        "    ",
        "\n",
        "\r",
        ";",
        "▁",
        "==",
        "1",
        "é",
        "漢",
        "🫠",
        "<s>",
    ]
)


@pytest.fixture(scope="module")
def library(piece_model_file):
    return SentencePieceProcessor(model_file=piece_model_file)


@pytest.fixture(scope="module")
def model(piece_model_file):
    return PieceModel(piece_model_file)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.lists(FRAGMENTS).map("".join) | st.text(), min_size=1))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(encoded) == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_highest_scoring_segmentation(piece_model_file, tmp_path):
    # Reuse the same vocabulary with synthetic log probabilities.
    proto = ModelProto.FromString(Path(piece_model_file).read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(1, 12) if piece.type == piece.NORMAL else 0
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [generate_prose(seed, 12) + " international 🫠" for seed in range(40)]
    assert PieceModel(str(path)).encode(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(str(path)).encode(texts)

    proto.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalises text"):
        PieceModel(str(path))


def test_edge_case_rows_round_trip(spark, library, piece_model_file):
    records = [*edge_case_rows(), (99, "a▁b")]
    decoded = decode_documents(
        encode_documents(documents(spark, records), piece_model_file, trie_bytes=500),
        piece_model_file,
    )
    expected = [
        (
            doc_id,
            ids := library.encode(text or ""),
            len(ids),
            doc_id != 99,
            (text or "").replace("▁", " "),
        )
        for doc_id, text in records
    ]
    assert sort_records(rows(decoded)) == sort_records(expected)
    assert (
        decode_documents(
            encode_documents(documents(spark, []), piece_model_file), piece_model_file
        ).collect()
        == []
    )


def test_decodes_null_special_and_out_of_range_ids(spark, library, piece_model_file):
    id_lists = [
        None,
        [],
        [1, 272, 272, 2],
        [3 + 0xE6, 272],
        [3 + ord(" "), 272],
        [0],
        [None],
        [-4],
        [10**6],
    ]
    encoded = make_df(
        spark,
        "n INT, piece_ids ARRAY<INT>, text STRING",
        [(n, ids, "old") for n, ids in enumerate(id_lists)],
    )
    expected = ["", "", *map(library.decode, id_lists[2:5]), *[library.decode([0])] * 4]
    assert [
        text
        for _, text in rows(decode_documents(encoded, piece_model_file), "n", "text")
    ] == expected


def test_plan_encodes_every_document(spark, library, data_dir):
    expected = [
        (row["doc_id"], library.encode(row["text"]), True)
        for row in read_table_rows(data_dir)
    ]
    assert rows(
        plans.piece_encodings(spark, data_dir), "doc_id", "piece_ids", "round_trip"
    ) == sorted(expected)
