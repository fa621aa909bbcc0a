import os
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, corpus
from viewtide.llm import piece_lattice
from viewtide.llm.piece_coding import DEFAULT_MODEL, decode_ids, encode_texts
from viewtide.llm.piece_lattice import PieceLattice

REPEATED_CHAR_TEXTS = [char * size for char in " a-=." for size in (2, 17, 1_001)] + [
    "<s> </s><unk><0x41>"
]


@pytest.fixture
def scores(rng):
    """Scores for a synthetic unigram vocabulary with no ties between segmentations."""
    pieces = {"".join(rng.choices("abc▁", k=rng.randint(1, 5))) for _ in range(150)} | {
        *"abc▁"
    }
    return {piece: -rng.randrange(2**10, 2**14) / 2**10 for piece in sorted(pieces)}


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized SentencePiece model protobuf with ``<unk>`` and the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unk_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    pieces = [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    return b"".join(encode_field(1, piece) for piece in [unk_piece, *pieces])


def test_token_ids_match_sentencepiece(spark, rng, sample_texts):
    model = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    random_texts = [
        model.decode(rng.choices(range(259, len(model)), k=30)) for _ in range(300)
    ]
    texts = [*sample_texts, *EDGE_CASE_TEXTS, *REPEATED_CHAR_TEXTS, *random_texts]
    expected = [None if text is None else model.encode(text) for text in texts]
    actual = collect_by_doc_id(
        encode_texts(corpus(spark, texts)), "ids", "n_tokens", "round_trip"
    )
    assert actual == [(ids, len(ids or []), True) for ids in expected]


def test_encode_decode_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *REPEATED_CHAR_TEXTS, "▁a ▁ \U000f0000▁"]
    assert (
        collect_by_doc_id(decode_ids(encode_texts(corpus(spark, texts))), "text")
        == texts
    )


def test_decode_handles_special_invalid_and_empty_ids(spark):
    token_ids = [[1, 2], [0], [-1, 32_000, None], [3 + 0xE2], []]
    decoded = decode_ids(
        make_df(spark, enumerate(token_ids), "doc_id long, ids array<int>")
    )
    assert collect_by_doc_id(decoded, "text") == ["", "�", "�" * 3, "�", ""]


def test_unigram_model_selects_most_likely_segmentation(spark, rng, scores, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(scores))
    model = SentencePieceProcessor(str(path))
    texts = ["".join(rng.choices("aabbcc ?", k=60)) for _ in range(200)]
    actual = collect_by_doc_id(
        encode_texts(corpus(spark, texts), str(path)), "ids", "round_trip"
    )
    assert [ids for ids, _ in actual] == model.encode(texts)
    assert not any(
        round_trip for (_, round_trip), text in zip(actual, texts) if "?" in text
    )


def get_committed_text(lattice, text):
    return b"".join(
        lattice.commits(np.array(list(map(ord, text)))).to_pylist()
    ).decode()


def test_commits_pieces_incrementally(rng, scores):
    lattice = PieceLattice(scores, False, lambda piece: f"{piece}|".encode())
    text = "".join(rng.choices("abc", k=1_000))
    prefix = get_committed_text(lattice, text[:500])
    assert (
        get_committed_text(lattice, text).startswith(prefix)
        and len(prefix.replace("|", "")) > 450
    )


def test_cache_eviction_does_not_change_output(rng, scores, monkeypatch):
    lattice = PieceLattice(scores, False, lambda piece: f"{piece}|".encode())
    texts = ["".join(rng.choices("abc▁", k=300)) for _ in range(5)]
    expected = [get_committed_text(lattice, text) for text in texts]
    monkeypatch.setattr(piece_lattice, "MAX_STEPS", 20)
    assert [get_committed_text(lattice, text) for text in texts] == expected
