"""Parse a SentencePiece ``.model`` file, which is a serialized protocol buffer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece id, and the settings that affect encoding."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a model, raising ``ValueError`` if the transducer cannot reproduce its SentencePiece encoding."""
        fields = list(_fields(serialized))
        entries = [
            dict(_fields(body)) for field_number, body in fields if field_number == 1
        ]
        trainer, normalizer = (
            {
                key: value
                for field_number, body in fields
                if field_number == spec_field
                for key, value in _fields(body)
            }
            for spec_field in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=trainer.get(3, UNIGRAM),
            character_map=normalizer.get(2, b""),
            add_dummy_prefix=bool(normalizer.get(3, True)),
            remove_extra_whitespaces=bool(normalizer.get(4, True)),
        )
        unsupported = {
            "an algorithm other than unigram or BPE": model.algorithm
            not in (UNIGRAM, BPE),
            "no byte fallback": model.kinds.count(BYTE) != 256,
            "user-defined or unused pieces": USER_DEFINED in model.kinds
            or UNUSED in model.kinds,
            "unescaped or trailing white space": not normalizer.get(5, True)
            or trainer.get(24, False),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"The model has {' and '.join(found)}, which is not supported."
            )
        return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
