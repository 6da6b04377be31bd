"""Encode text to SentencePiece token IDs and decode it back. Neither operation requires a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_utf8_buffers,
    counts_to_offsets,
)
from shelfcast.llm.lattice import Lattice
from shelfcast.llm.words import encode_by_fragment
from shelfcast.llm.workers import LARGE_SLICE_BYTES, apply_arrow_udf

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"

# Detects unsupported models: non-BPE models and those that normalise text encode this differently.
_PROBE_TEXT = "  The ﬁrst  quick\tbrown foxes outmanoeuvred １２ naïve dogs 𓀀.\n"

# The ``surrogateescape`` error handler maps each undecodable byte to one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation other than adding a leading space."""

    lattice: Lattice
    surfaces: pa.Array
    unknown_id: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        return to_list_array(
            *encode_by_fragment(
                *get_utf8_buffers(prefixed), self.lattice.cuts, self.lattice.encode
            )
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = get_utf8_buffers(self.surfaces.take(ids))
        joined = to_binary_array(
            data,
            offsets[
                counts_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [_decode_utf8(text.removeprefix(b" ")) for text in joined.to_pylist()],
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@cache
def load_model(path: str) -> PieceModel:
    """Load a ``.model`` file on the driver. Raise ``ValueError`` if its encoding cannot be reproduced exactly."""
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    bytes_by_id = {
        piece_id: int(processor.id_to_piece(piece_id)[1:-1], 16)
        for piece_id in filter(processor.is_byte, ids)
    }
    if len(bytes_by_id) != 256:
        raise ValueError(f"{path} has no byte fallback")
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    pieces = {
        piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        for piece_id in normal_ids
    }
    ranks = np.unique(
        [-processor.get_score(piece_id) for piece_id in normal_ids], return_inverse=True
    )[1]

    surfaces = {piece_id: text.encode() for piece_id, text in pieces.items()}
    surfaces |= {piece_id: bytes([value]) for piece_id, value in bytes_by_id.items()}
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    model = PieceModel(
        Lattice(
            pieces,
            dict(zip(normal_ids, ranks.tolist())),
            sorted(bytes_by_id, key=bytes_by_id.get),
        ),
        pa.array([surfaces.get(piece_id, b"") for piece_id in ids], pa.large_binary()),
        processor.unk_id(),
    )
    if model.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(f"{path} is not a BPE model that leaves its text unnormalised")
    return model


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add the token ``ids`` of each row's full ``text``, matching the output of SentencePiece.

    A null or empty text produces no IDs. Ties between merges are broken left to right. Duplicate rows are preserved,
    empty input produces empty output, and an existing ``ids`` column is overwritten.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    text = F.col("text").cast("string")
    ids = apply_arrow_udf(
        lambda texts: model.value.encode(texts), text, "array<int>", LARGE_SLICE_BYTES
    )
    return docs.withColumn("ids", ids)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, overwriting any existing column of that name.

    This is the inverse of ``encode_pieces``, except that null becomes an empty string and ▁ becomes a space.
    Control IDs are skipped, null and unknown IDs decode to the model's unknown token, and each invalid byte to U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(load_model(model_path))
    return df.withColumn(
        "text",
        apply_arrow_udf(
            lambda id_lists: model.value.decode(id_lists), F.col("ids"), "string"
        ),
    )


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and whether they decode to the original text (``round_trip``) in one pass."""
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = model.value.encode(texts)
        matches_input = pc.equal(model.value.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, matches_input], ["ids", "round_trip"])

    text = F.col("text").cast("string")
    encoded = apply_arrow_udf(
        encode_and_verify_batch,
        text,
        "ids array<int>, round_trip boolean",
        LARGE_SLICE_BYTES,
    )
    return docs.select("doc_id", encoded.alias("coded")).select("doc_id", "coded.*")
