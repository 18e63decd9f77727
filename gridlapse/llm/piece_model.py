"""Readers for public tokenizer formats: SentencePiece models and tiktoken rank files."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The marker SentencePiece uses for a space inside a piece.
SPACE_MARK = "▁"


class PieceType(IntEnum):
    """The piece types of the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index, and spaces in `text` are unescaped."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding options of a SentencePiece model."""

    pieces: tuple[Piece, ...]
    merges_pairs: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE `.model` file, rejecting options that would encode incorrectly."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(payload))
        for number, payload in fields
        if number == 1
    ]
    trainer_spec, normalizer_spec = (
        dict(
            _iter_protobuf_fields(
                b"".join(payload for number, payload in fields if number == spec_field)
            )
        )
        for spec_field in (2, 3)
    )
    pieces = tuple(
        Piece(
            entry[1].decode().replace(SPACE_MARK, " "),
            struct.unpack("<f", entry.get(2, bytes(4)))[0],
            PieceType(entry.get(3, PieceType.NORMAL)),
        )
        for entry in entries
    )
    model_type = trainer_spec.get(3, 1)
    spaces_as_suffix = trainer_spec.get(24)
    escapes_spaces = normalizer_spec.get(5, 1)
    unsupported_types = {PieceType.USER_DEFINED, PieceType.UNUSED} & {
        piece.kind for piece in pieces
    }
    if (
        model_type not in (1, 2)
        or spaces_as_suffix
        or not escapes_spaces
        or unsupported_types
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")
    return PieceModel(
        pieces=pieces,
        merges_pairs=model_type == 2,
        byte_fallback=bool(trainer_spec.get(35)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer_spec.get(2, b""),
        add_dummy_prefix=bool(normalizer_spec.get(3, 1)),
        remove_extra_spaces=bool(normalizer_spec.get(4, 1)),
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the piece-to-id mapping from a byte-level `.tiktoken` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)}


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
