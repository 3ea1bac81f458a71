"""SentencePiece text normalisation that tracks the source offset of every output byte.

A model stores its rules as a precompiled character map: a double-array trie over UTF-8 bytes whose
leaves point to replacement strings. The longest matching rule applies at each position.
"""

import re
from collections.abc import Iterator

import numpy as np

_SPACE = ord(" ")
SPACE_MARK = "▁".encode()

# Protobuf field numbers and enum values (piece type, model type) used in the model file.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BYTE_PAIRS, _WHITESPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)

# A serialised normaliser spec with an empty character map, no dummy prefix and no whitespace removal.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


def disable_normalization(model: bytes) -> bytes:
    """Return the model with normalisation disabled. Relies on later protobuf fields overriding earlier ones."""
    return model + _IDENTITY_NORMALIZER_SPEC


def is_bpe_model(model: bytes) -> bool:
    """Return whether the model uses byte-pair encoding (BPE)."""
    trainer_specs = (
        payload
        for field_number, payload in _iter_proto_fields(model)
        if field_number == _TRAINER_SPEC
    )
    return (
        dict(_iter_proto_fields(b"".join(trainer_specs))).get(_MODEL_TYPE)
        == _BYTE_PAIRS
    )


class Normalizer:
    """Applies the normalisation rules of a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        user_symbols = []
        for field_number, payload in _iter_proto_fields(model):
            if field_number in specs:
                specs[field_number].update(_iter_proto_fields(payload))
            elif (
                field_number == _PIECES
                and (piece := dict(_iter_proto_fields(payload))).get(_PIECE_TYPE)
                == _USER_DEFINED
            ):
                user_symbols.append(piece[_PIECE_TEXT])
        normalizer_spec = specs[_NORMALIZER_SPEC]
        self._adds_space = normalizer_spec.get(_ADD_DUMMY_PREFIX, True)
        self._space_goes_last = specs[_TRAINER_SPEC].get(_WHITESPACE_AS_SUFFIX, False)
        self._squeezes = normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)
        self._space = (
            SPACE_MARK if normalizer_spec.get(_ESCAPE_WHITESPACES, True) else b" "
        )
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%s))" % symbol_pattern) if user_symbols else None
        )

        charsmap = normalizer_spec.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._replacements = charsmap[trie_end:]

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, followed by the end offset."""
        text, offsets, deleted_offsets = self._rewritten(source)
        if self._squeezes:
            text, offsets = _collapse_spaces(text, offsets)
        if not (text if self._squeezes else source):
            return b"", offsets
        if self._adds_space and not self._space_goes_last:
            text = b" " + text
            offsets = np.insert(offsets, 0, min([offsets[0], *deleted_offsets]))
        widths = np.where(
            np.frombuffer(text + b"\0", np.uint8) == _SPACE, len(self._space), 1
        )
        text = text.replace(b" ", self._space)
        offsets = np.repeat(offsets, widths)
        end = len(text)
        while self._squeezes and text.endswith(self._space, 0, end):
            end -= len(self._space)
        text, offsets = text[:end], offsets[: end + 1]
        if self._adds_space and self._space_goes_last:
            text = text + self._space
            offsets = np.pad(offsets, (0, len(self._space)), "edge")
        return text, offsets

    def _rewritten(self, source: bytes) -> tuple[bytes, np.ndarray, list[int]]:
        """Apply the rules and return the new text, its source offsets, and the offsets of deletions.

        Every byte of a character or replacement maps to the offset where it starts in the source.
        """
        byte_values = np.frombuffer(source + b"\0", np.uint8)
        is_char_start = (byte_values & 0xC0) != 0x80
        char_offsets = np.maximum.accumulate(
            np.arange(len(byte_values), dtype=np.int32) * is_char_start
        )
        rules = (
            self._longest_rules(byte_values, np.flatnonzero(is_char_start))
            if len(self._units)
            else {}
        )
        if self._protected:
            rules.update(
                (match.start(), (match.end(1), match[1]))
                for match in self._protected.finditer(source)
            )
        parts, offsets, pos = [], [], 0
        for start, (end, replacement) in sorted(rules.items()):
            if start >= pos:
                parts += [source[pos:start], replacement]
                offsets += [
                    char_offsets[pos:start],
                    np.full(len(replacement), start, np.int32),
                ]
                pos = end
        deleted_offsets = [
            start for start, (_, replacement) in rules.items() if not replacement
        ]
        return (
            b"".join([*parts, source[pos:]]),
            np.concatenate([*offsets, char_offsets[pos:]]),
            deleted_offsets,
        )

    def _longest_rules(
        self, byte_values: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each start offset to the end and replacement of its longest match, using a vectorised trie traversal."""
        rules = {}
        nodes = np.full(len(starts), _child_offset(self._units[0]))
        depth = 0
        while len(starts):
            labels = byte_values[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            units = self._units[nodes]
            is_match = (units & 0x800000FF == labels) & (labels != 0)
            starts, units = starts[is_match], units[is_match]
            nodes = nodes[is_match] ^ _child_offset(units)
            has_leaf = units & 0x100 != 0
            for start, offset in zip(
                starts[has_leaf].tolist(),
                (self._units[nodes[has_leaf]] & 0x7FFFFFFF).tolist(),
            ):
                rules[start] = (
                    start + depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return rules


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse each run of spaces to those produced by its first source character."""
    byte_values = np.frombuffer(text + b"\0", np.uint8)
    is_space = byte_values == _SPACE
    run_start = np.maximum.accumulate(
        np.arange(len(byte_values)) * ~(is_space & np.roll(is_space, 1))
    )
    keep_mask = ~is_space | ((run_start > 0) & (offsets == offsets[run_start]))
    return byte_values[keep_mask][:-1].tobytes(), offsets[keep_mask]


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as ints, everything else as bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
