"""Parse a SentencePiece model protobuf and convert it to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"
# Model type and piece type enums from SentencePiece's published protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Field numbers of the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A model file's vocabulary and its encoding and decoding settings. A piece's id is its index in ``pieces``."""

    kind: int
    pieces: list[Piece]
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Raises ``ValueError`` if it is malformed or ``tokenizers`` cannot reproduce it."""
        fields = list(_parse_fields(serialized))
        trainer, normalizer = (
            dict(_parse_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            kind=trainer.get(_MODEL_KIND, UNIGRAM),
            pieces=[
                _parse_piece(dict(_parse_fields(value)))
                for field_number, value in fields
                if field_number == _PIECE
            ],
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )
        kinds = {piece.kind for piece in model.pieces}
        if model.kind not in (UNIGRAM, BPE) or UNKNOWN not in kinds:
            raise ValueError("not a SentencePiece unigram or BPE model")
        if (
            kinds & {USER_DEFINED, UNUSED}
            or trainer.get(_MARKER_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True)
        ):
            raise ValueError(
                "user-defined and unused pieces, trailing markers and bare spaces are not supported"
            )
        return model

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer, which can also be saved as ``tokenizer.json``."""
        tokenizer = Tokenizer(self._bpe() if self.kind == BPE else self._unigram())
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            normalizer_steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            normalizer_steps.append(normalizers.Prepend(MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*normalizer_steps, normalizers.Replace(" ", MARKER)]
        )
        if self.kind == UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>" so that it is not matched as a byte fallback token.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        decoder_steps = [
            decoders.Replace(MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.strips_first_marker))]
        )
        return tokenizer

    @property
    def strips_first_marker(self) -> bool:
        return self.dummy_prefix or self.squeeze_spaces

    @property
    def splits_at_spaces(self) -> bool:
        """Whether text after a word's trailing space is encoded the same way as at the start of the input."""
        spans_words = any(MARKER in piece.text.lstrip(MARKER) for piece in self.pieces)
        return (
            self.dummy_prefix
            and not spans_words
            and (self.squeeze_spaces or not self.character_map)
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
        return {UNKNOWN: self.unknown_surface, CONTROL: b""}.get(
            piece.kind, piece.text.replace(MARKER, " ").encode()
        )

    def _bpe(self) -> models.BPE:
        """Build a BPE model that merges any two pieces whose concatenation is also a piece, highest score first.

        Ties prefer the longer left piece, since SentencePiece merges left to right and has already formed it.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unigram(self) -> models.Unigram:
        """Build a unigram model.

        ``tokenizers`` would match a control piece's name in the input, so a space is appended to the name; normalized
        text never contains one. The penalty for unknown characters is derived from the minimum score, which must
        come from normal pieces only.
        """
        min_score = min(piece.score for piece in self.pieces if piece.kind == NORMAL)
        vocab = [
            (
                (piece.text, piece.score)
                if piece.kind == NORMAL
                else (piece.text + " " * (piece.kind != BYTE), min_score)
            )
            for piece in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields.get(_TEXT, b"").decode(), score, fields.get(_KIND, NORMAL))


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _DELIMITED
                else (_FIXED_BYTES.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("not a complete protobuf message")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a complete protobuf message")
