"""Load the vocabulary from a SentencePiece BPE model file."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, BEGIN_ID, END_ID, UNKNOWN_SURFACE = (
    3,
    24,
    35,
    41,
    42,
    44,
)
CHARACTER_MAP, DUMMY_PREFIX, COLLAPSE_SPACES, MARK_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the whitespace marker replaced by plain spaces.

    ``ids`` and ``scores`` cover the pieces that BPE merges can produce, and ``byte_ids`` is the byte
    fallback for other characters. ``surfaces`` and ``kinds`` hold each id's decoded bytes and piece type.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    kinds: list[int]
    unknown_id: int
    begin_id: int | None
    end_id: int | None
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a lossless BPE model. Requires byte fallback, no normalisation, and no pieces that span words."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b""))) for spec in (TRAINER, NORMALIZER)
        )
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECE
        ]
        pieces = [
            entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        kinds = [entry.get(PIECE_KIND, NORMAL) for entry in entries]
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if kinds[piece_id] == NORMAL
        }
        if (
            (
                trainer.get(MODEL_TYPE),
                trainer.get(BYTE_FALLBACK),
                trainer.get(SPACE_AS_SUFFIX, 0),
            )
            != (BPE, 1, 0)
            or normalizer.get(CHARACTER_MAP)
            or (normalizer.get(COLLAPSE_SPACES, 1), normalizer.get(MARK_SPACES, 1))
            != (0, 1)
            or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or any(re.search("[^ ] ", piece) for piece in ids)
            or not set("".join(ids)) <= ids.keys()
        ):
            raise ValueError(f"{path} is not a lossless SentencePiece BPE model")

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            if kind == UNKNOWN:
                return trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
            return b"" if kind == CONTROL else piece.encode()

        def get_control_id(field_number: int, default: int) -> int | None:
            piece_id = trainer.get(field_number, default)
            return piece_id if piece_id < len(pieces) else None

        return cls(
            ids=ids,
            scores={
                piece: entries[piece_id].get(PIECE_SCORE, 0.0)
                for piece, piece_id in ids.items()
            },
            byte_ids=[pieces.index(f"<0x{byte:02X}>") for byte in range(256)],
            surfaces=list(map(decode_piece, pieces, kinds)),
            kinds=kinds,
            unknown_id=kinds.index(UNKNOWN),
            begin_id=get_control_id(BEGIN_ID, 1),
            end_id=get_control_id(END_ID, 2),
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, 1)),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message. Supports varints, floats and byte strings."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte = message[offset]
            offset, value, shift = offset + 1, value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type == 2:
            size = read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
        elif wire_type == 5:
            yield field_number, struct.unpack_from("<f", message, offset)[0]
            offset += 4
        else:
            raise ValueError("Not a SentencePiece model file")
