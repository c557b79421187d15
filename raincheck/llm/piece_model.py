"""Parse the parts of a SentencePiece model file needed for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from raincheck.llm.arrays import binary_array, lengths_to_offsets

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Field numbers, piece kinds and model types from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
# Append to a serialized model to disable the character map, dummy prefix and whitespace collapsing.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel(NamedTuple):
    """A SentencePiece model's settings and its pieces, indexed by id and with spaces unescaped."""

    file: bytes
    model_type: int
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_prefix: bool
    squeezes_spaces: bool
    maps_characters: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a unigram or BPE model. Only the calling process needs access to the file."""
        model_proto = Path(path).read_bytes()
        entries = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(model_proto):
            if field_number == _PIECE:
                entries.append(dict(_iter_protobuf_fields(value)))
            elif field_number in settings:
                settings[field_number].update(_iter_protobuf_fields(value))
        trainer, normalizer = settings.values()
        model = cls(
            model_proto,
            model_type=trainer.get(_MODEL_TYPE, UNIGRAM),
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            adds_prefix=bool(normalizer.get(_ADD_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
        )
        if (
            model.model_type not in (UNIGRAM, BPE)
            or not set(model.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or not set("".join(model.vocabulary)) <= model.vocabulary.keys()
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True)
        ):
            raise ValueError(
                f"{path} is not a plain unigram or BPE model without custom pieces"
            )
        return model

    @property
    def vocabulary(self) -> dict[str, int]:
        """Mapping from piece to id, for the pieces that can match input text."""
        return {
            piece: n for n, piece in enumerate(self.pieces) if self.kinds[n] == NORMAL
        }

    @property
    def byte_ids(self) -> list[int]:
        """The piece id of each byte value, or an empty list if the model has no byte fallback."""
        entries = sorted(
            (self.pieces[n], n) for n, kind in enumerate(self.kinds) if kind == BYTE
        )
        return [piece_id for _, piece_id in entries]

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each piece id decodes to."""
        special = {UNKNOWN: UNKNOWN_TEXT.encode(), CONTROL: b""}
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else special.get(kind, piece.encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def normalize(self, texts: list[str]) -> list[str]:
        """Apply the model's normalization so that texts can be matched against its pieces."""
        if self.maps_characters or self.squeezes_spaces:
            texts = sentencepiece.SentencePieceProcessor(
                model_proto=self.file
            ).normalize(texts)
        elif self.adds_prefix:
            texts = [text and f" {text}" for text in texts]
        return [text.replace(SPACE_MARK, " ") for text in texts]

    def encode_directly(self, words: list[str]) -> list[list[int]]:
        """Encode already normalized words to ids with the SentencePiece library."""
        if not words:
            return []
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=self.file + _NO_NORMALIZER
        )
        return processor.encode(words, num_threads=1)


class WordSplitter(NamedTuple):
    """Pre-tokenizer that splits text between characters that are never adjacent in any piece.

    No piece can span such a boundary, so the resulting *words* are encoded independently. For
    typical models this splits before spaces, around digits and newlines, and at most punctuation.
    """

    letter_of: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> WordSplitter:
        bigrams = {
            bigram for piece in model.vocabulary for bigram in zip(piece, piece[1:])
        }
        codes = np.array(
            [[ord(left), ord(right)] for left, right in bigrams], int
        ).reshape(-1, 2)
        alphabet = np.unique(codes)
        char_index = np.zeros(alphabet.max(initial=0) + 2, np.uint32)
        char_index[alphabet] = np.arange(1, len(alphabet) + 1)
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        adjacency[char_index[codes[:, 0]], char_index[codes[:, 1]]] = True
        return cls(char_index, adjacency)

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as a flat array, and the word count of each text."""
        combined = "".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        chars = self.letter_of.take(
            np.frombuffer(combined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        split_mask = np.ones(len(combined) + 1, bool)
        split_mask[1:-1] = ~self.joined.take(
            chars[:-1] * np.uint32(len(self.joined)) + chars[1:]
        )
        split_mask[offsets] = True
        data = np.frombuffer(combined.encode() + b" ", np.uint8)
        byte_split_mask = np.zeros(len(data), bool)
        byte_split_mask[data & 0xC0 != 0x80] = split_mask
        words = binary_array(data, np.flatnonzero(byte_split_mask)).view(pa.string())
        return words, np.diff(np.searchsorted(np.flatnonzero(split_mask), offsets))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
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
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
