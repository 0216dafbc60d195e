"""Build a SentencePiece unigram model with synthetic pieces and scores in protobuf wire format."""

import struct

_NORMAL, _UNKNOWN = 1, 2


def _encode_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    score_and_type = struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type)
    return _encode_field(1, _encode_field(1, text.encode()) + score_and_type)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Return the serialized model. Its defaults add a leading space and collapse repeated spaces."""
    pieces = (_encode_piece(text, score, _NORMAL) for text, score in scores.items())
    return _encode_piece("<unk>", 0.0, _UNKNOWN) + b"".join(pieces)
