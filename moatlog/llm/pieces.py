"""Encode documents as SentencePiece token ids and decode them back to text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from moatlog.llm.corpus import DOC_ID, TEXT
from moatlog.llm.tasks import (
    byte_view,
    passthrough_column_ddl,
    from_byte_view,
    map_texts,
    lengths_to_offsets,
    ship_package,
    iter_chunk_bounds,
)
from moatlog.llm.viterbi import Lattice
from moatlog.operators.frames import select

WORD_BOUNDARY_MARKER = "▁"
# Chunk size in bytes. All words in a chunk share one trie.
TRIE_BYTES = 12 * 2**20
# Number of token ids decoded per batch.
DECODE_BATCH_IDS = 2**20

_MAX_CACHE_ENTRIES = 1_000_000
_PIECE_TYPE = ModelProto.SentencePiece


class PieceModel:
    """A BPE or unigram model with byte fallback and no normalisation. The model file is only needed on the driver.

    The word boundary marker is stored internally as a space.
    """

    def __init__(self, path: str):
        model = ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        vocab = [
            piece.piece.replace(WORD_BOUNDARY_MARKER, " ") for piece in model.pieces
        ]
        normal_ids = (
            i
            for i, piece in enumerate(model.pieces)
            if piece.type == _PIECE_TYPE.NORMAL
        )
        self._pieces = {vocab[i]: (i, model.pieces[i].score) for i in normal_ids}
        unsupported = {
            "is neither BPE nor unigram": trainer.model_type
            not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
            "has no byte fallback": not trainer.byte_fallback,
            "normalises text": normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces,
            "has special pieces": any(
                piece.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
                for piece in model.pieces
            ),
            "has pieces that span words": any(
                " " in piece.lstrip(" ") for piece in self._pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"the model {path} {' and '.join(reasons)}")

        self._merges = trainer.model_type == TrainerSpec.BPE
        self._prefix = " " * normalizer.add_dummy_prefix
        self._byte_ids = [vocab.index(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = {i: piece.encode() for piece, (i, _) in self._pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        surfaces |= {
            i: b""
            for i, piece in enumerate(model.pieces)
            if piece.type == _PIECE_TYPE.CONTROL
        }
        # The extra entry at the end is used for all out-of-vocabulary ids.
        self._surfaces = pa.array(
            [
                surfaces.get(i, trainer.unk_surface.encode())
                for i in range(len(vocab) + 1)
            ]
        )
        self._is_marked = np.array(
            [text in self._pieces and text[0] == " " for text in vocab] + [False]
        )
        vocab_chars = set("".join(self._pieces))
        self._in_no_piece = np.array(
            [byte < 128 and chr(byte) not in vocab_chars for byte in range(256)]
        )
        oov_byte_patterns = (
            re.escape(bytes([byte])) for byte in np.flatnonzero(self._in_no_piece)
        )
        self._word_start = re.compile(b"|".join([b"(?<=[^ ]) ", *oov_byte_patterns]))

    @cached_property
    def _lattice(self) -> Lattice:
        return Lattice(self._pieces, self._byte_ids, self._merges)

    def _marked_bytes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.replace_substring(texts.cast(pa.string()), WORD_BOUNDARY_MARKER, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        return byte_view(pc.binary_join_element_wise(prefixes, texts, ""))

    def _marked_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and each text's first word index. Pieces never span words."""
        is_space = data == ord(" ")
        is_oov = self._in_no_piece[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_oov[1:] | is_oov[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return from_byte_view(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, offsets
        )

    def _encode_in_one_trie(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        if self._lattice.remembered() > _MAX_CACHE_ENTRIES:
            del self._lattice
        words, first_word_indices = self._marked_words(data, offsets)
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = words.dictionary.take(order).to_numpy(zero_copy_only=False)
        ids, offsets = map(np.asarray, self._lattice.segment(sorted_words))
        encoded = (
            pa.ListArray.from_arrays(offsets, ids)
            .take(np.argsort(order))
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(first_word_indices), encoded.values
        )

    def encode(self, texts: pa.Array, trie_bytes: int = TRIE_BYTES) -> pa.ListArray:
        """Return each text's token ids. A text that does not fit in one trie is split across tries at word boundaries."""
        data, offsets = self._marked_bytes(texts)
        chunks = [
            self._encode_in_one_trie(data[start:end], offsets.clip(start, end) - start)
            for start, end in iter_chunk_bounds(data, self._word_start, trie_bytes)
        ]
        lengths = sum(chunk.value_lengths().to_numpy() for chunk in chunks)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            pa.concat_arrays([chunk.values for chunk in chunks]),
        )

    def decode(
        self, encoded: pa.ListArray, ids_at_once: int = DECODE_BATCH_IDS
    ) -> list[str]:
        row_offsets = lengths_to_offsets(
            encoded.value_lengths().fill_null(0).to_numpy()
        )
        flat_ids = encoded.flatten()
        texts = [bytearray() for _ in range(len(encoded))]
        has_started = np.zeros(len(encoded), bool)
        for batch_start in range(0, len(flat_ids), ids_at_once):
            ids = flat_ids.slice(batch_start, ids_at_once).fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, len(self._surfaces) - 1
            )
            data, offsets = byte_view(self._surfaces.take(ids))
            batch_offsets = (row_offsets - batch_start).clip(0, len(ids))
            starts = offsets[batch_offsets[:-1]]
            ends = offsets[batch_offsets[1:]]
            has_output = starts < ends
            # Strip the dummy prefix added during encoding if a text's first non-empty piece starts with it.
            is_first_output = has_output & ~has_started
            first_visible_ids = ids[
                np.searchsorted(offsets, starts[is_first_output], "right") - 1
            ]
            starts[is_first_output] += (
                len(self._prefix) * self._is_marked[first_visible_ids]
            )
            has_started |= has_output
            for row in np.flatnonzero(has_output):
                texts[row] += data[starts[row] : ends[row]].data
        return [text.decode(errors="replace") for text in texts]


def encode_documents(
    docs: DataFrame,
    model_file: str,
    trie_bytes: int = TRIE_BYTES,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip``, without a shuffle.

    The token ids match SentencePiece's output. ``round_trip`` indicates whether they decode to the original text.
    It is false only for texts that contain the word boundary marker, which decodes as a space.

    Null or empty texts have no pieces, and very long texts are encoded in chunks without truncation. Document ids
    may be null or duplicated, other columns are dropped unless listed in ``kept``, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = broadcast_model.value.encode(batch["text"], trie_bytes)
        round_trip = pc.equal(
            batch["text"], pa.array(broadcast_model.value.decode(ids), pa.string())
        )
        passthrough = {name: batch[name] for name in ("doc_id", *kept)}
        return {
            **passthrough,
            "piece_ids": ids,
            "n_pieces": ids.value_lengths(),
            "round_trip": round_trip,
        }

    texts_df = select(docs, *kept, doc_id=DOC_ID, text=f"make_valid_utf8({TEXT})")
    schema = "doc_id BIGINT, piece_ids ARRAY<INT>, n_pieces BIGINT, round_trip BOOLEAN"
    return map_texts(
        texts_df,
        encode_batch,
        ", ".join([schema, *passthrough_column_ddl(docs, kept)]),
        trie_bytes,
    )


def decode_documents(
    encoded_df: DataFrame,
    model_file: str,
    ids_col: str = "piece_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``output_col``, replacing any existing column with that name.

    A null list decodes to an empty string, and control pieces produce no output. Null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    ship_package(encoded_df.sparkSession)
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        PieceModel(model_file)
    )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.decode(id_lists), pa.string())

    return encoded_df.withColumn(output_col, decode(ids_col))
