"""Encode texts as SentencePiece ids and decode them, without a shuffle.

The ``sentencepiece`` package only loads the model and applies its normalization. The ids come from
``PieceLattice`` and match that package's, with one deliberate exception: the character U+2581,
which it treats as a space, is kept as an unknown character so that byte fallback restores it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewtide.llm import tables
from viewtide.llm.batches import (
    code_points,
    list_array,
    map_texts,
    sizes_to_offsets,
    slice_by_size,
    struct_array,
)
from viewtide.llm.piece_lattice import PieceLattice

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_PRIVATE_USE_START = 0xF0000
# End-of-text sentinel. No text or piece contains a lone surrogate, so it commits all pending text.
_TEXT_END = chr(0xD800)
_SLICE_BYTES = 2**18
_ENCODED_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "round_trip": pa.bool_()})


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids``, and whether the ids decode to the original text.

    ``round_trip`` is false only where the model itself is lossy, through normalization or an
    unknown id. An empty text has no ids, a null text has null ``ids``, and both have 0 tokens.
    Strings like ``<s>`` are ordinary text. The model defaults to one in ``$TOKENIZER_DIR``.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path)
    encoded = map_texts(
        "text", lambda texts: get_codec().encode(texts), _ENCODED_TYPE, _SLICE_BYTES
    )
    n_tokens = (
        F.coalesce(F.array_size("encoded.ids"), F.lit(0)).cast("long").alias("n_tokens")
    )
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", n_tokens, "encoded.*"
    )


def decode_ids(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``, which is null if ``ids`` is.

    Control ids decode to an empty string. Null elements, out-of-vocabulary ids, the unknown id and
    invalid UTF-8 bytes become U+FFFD.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                get_codec().decode(ids[chunk])
                for chunk in slice_by_size(pc.list_value_length(ids))
            )

    return encoded_df.select("doc_id", decode("ids").alias("text"))


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as token ids, with a round-trip check."""
    return encode_texts(tables.documents(spark, data_dir))


def _broadcast_codec(
    spark: SparkSession, model_path: str | None
) -> Callable[[], _Codec]:
    """Broadcast the model and return a getter that builds and caches the codec once per worker."""
    model_bytes = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    broadcast = spark.sparkContext.broadcast({"model": model_bytes})

    def get_codec() -> _Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = _Codec(broadcast.value["model"])
        return broadcast.value["codec"]

    return get_codec


class _Codec:
    def __init__(self, model_bytes: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_bytes)
        piece_ids = _piece_ids(model)
        byte_ids = _byte_ids(model)
        packed = {piece: _pack([token_id]) for piece, token_id in piece_ids.items()} | {
            _TEXT_END: b""
        }

        def encode_piece(piece: str) -> bytes:
            return (
                packed[piece]
                if piece in packed
                else _pack(byte_ids[b] for b in piece.encode())
            )

        scores = {
            piece: model.get_score(token_id) for piece, token_id in piece_ids.items()
        }
        self._lattice = PieceLattice(scores, _is_bpe_model(model), encode_piece)
        surfaces = {token_id: piece.encode() for piece, token_id in piece_ids.items()}
        surfaces |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
        surfaces[model.unk_id()] = "\ufffd".encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(model))]
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        normalized = [self._normalize(text or "") for text in texts.to_pylist()]
        codepoints, text_offsets = code_points(pa.array(normalized))
        terminated = codepoints.copy()
        terminated[text_offsets[1:] - 1] = ord(_TEXT_END)
        rows = pc.binary_join(
            list_array(text_offsets, self._lattice.commits(terminated)), b""
        ).to_pylist()
        flat_ids = np.frombuffer(b"".join(rows), np.int32)
        id_offsets = sizes_to_offsets([len(row) // flat_ids.itemsize for row in rows])
        # In a model without byte fallback, a run of unknown characters collapses to a single id.
        is_unknown = flat_ids == self._model.unk_id()
        repeat_idx = np.setdiff1d(
            np.flatnonzero(is_unknown & np.roll(is_unknown, 1)), id_offsets
        )
        id_offsets = pa.array(
            id_offsets - np.searchsorted(repeat_idx, id_offsets), pa.int32()
        )
        ids = pa.ListArray.from_arrays(
            id_offsets, np.delete(flat_ids, repeat_idx), mask=texts.is_null()
        )
        return struct_array(
            _ENCODED_TYPE, ids, pc.equal(self.decode(ids), texts).fill_null(True)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._model)),
            flat_ids,
            self._model.unk_id(),
        )
        id_offsets = pa.array(
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        pieces = pa.ListArray.from_arrays(
            id_offsets, self._surfaces.take(flat_ids), mask=ids.is_null()
        )
        dummy_prefix = self._normalize("a").removesuffix("a")
        texts = [
            (
                None
                if text is None
                else text.decode(errors="replace").removeprefix(dummy_prefix)
            )
            for text in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _normalize(self, text: str) -> str:
        placeholder = next(
            chr(codepoint)
            for codepoint in count(_PRIVATE_USE_START)
            if chr(codepoint) not in text
        )
        normalized = self._model.normalize(text.replace(_SPACE_MARK, placeholder))
        return normalized.replace(_SPACE_MARK, " ").replace(placeholder, _SPACE_MARK)


def _piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    return {
        model.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
        for token_id in regular_ids
    }


def _byte_ids(model: SentencePieceProcessor) -> list[int]:
    """Return the id of each byte, which is the unknown id in a model without byte fallback."""
    return [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]


def _is_bpe_model(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        return not model.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return True


def _pack(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()
