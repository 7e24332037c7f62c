"""SentencePiece normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator

import numpy as np

from ticketloom.llm.arrays import concat_ranges

SPACE_MARK = "\u2581".encode()

# Protobuf field numbers in a SentencePiece model file: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Enum values for the user-defined piece type and the BPE model type.
_USER_DEFINED, _BPE = 4, 2

# Appending this to a model file clears its character map and disables its three whitespace options.
_IDENTITY_NORMALISER_SPEC = bytes(
    [
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_SPACE << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
        _ESCAPE_SPACES << 3,
        0,
    ]
)
WITHOUT_NORMALISATION = (
    bytes([_NORMALISER << 3 | 2, len(_IDENTITY_NORMALISER_SPEC)])
    + _IDENTITY_NORMALISER_SPEC
)

_SPACE = ord(" ")


def _decode_varint(message: bytes, pos: int) -> tuple[int, int]:
    last = pos
    while message[last] & 0x80:
        last += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[pos : last + 1])),
        last + 1,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    pos = 0
    while pos < len(message):
        tag, pos = _decode_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _decode_varint(message, pos)
        else:
            length, pos = (
                _decode_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


class Normaliser:
    """Applies the character map and whitespace rules of a SentencePiece model."""

    def __init__(self, model: bytes):
        fields = list(_fields(model))
        trainer_spec, normaliser_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        self.for_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self._space_last = trainer_spec.get(_SPACE_AS_SUFFIX, False)
        self._dummy_space = normaliser_spec.get(_DUMMY_SPACE, True)
        self._squeeze = normaliser_spec.get(_SQUEEZE_SPACES, True)
        self._space = SPACE_MARK if normaliser_spec.get(_ESCAPE_SPACES, True) else b" "

        # Precompiled map layout: the trie size, a double-array trie, then null-terminated replacement strings.
        charmap = normaliser_spec.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(charmap[:4], "little")
        self._units = np.frombuffer(charmap[4:trie_end], "<u4").astype(np.int64)
        self._child_offsets = self._units >> 10 << (self._units >> 6 & 8)
        self._replacements = np.frombuffer(charmap[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

        pieces = (
            dict(_fields(value))
            for number, value in fields
            if number == _PIECE and charmap
        )
        symbols = sorted(
            (
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ),
            key=len,
        )
        self._symbols = (
            re.compile(b"(?=(%s))" % b"|".join(map(re.escape, reversed(symbols))))
            if symbols
            else None
        )

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each of its bytes, followed by the end offset."""
        data = np.frombuffer(text, np.uint8)
        end = len(text)
        src_offsets = np.maximum.accumulate(
            np.arange(end, dtype=np.int32) * (data & 0xC0 != 0x80)
        )
        data, src_offsets, first_deleted = (
            self._mapped(text, src_offsets)
            if len(self._units)
            else (data, src_offsets, end)
        )
        if self._squeeze:
            is_extra_space = (data == _SPACE) & np.concatenate(
                [[True], data[:-1] == _SPACE]
            )
            data = data[~is_extra_space]
            src_offsets = src_offsets[~is_extra_space]
        if not text or (self._squeeze and not len(data)):
            return b"", np.zeros(1, np.int32)

        normalised = data.tobytes().replace(b" ", self._space)
        src_offsets = np.repeat(
            src_offsets, (data == _SPACE) * (len(self._space) - 1) + 1
        )
        length = len(normalised)
        while self._squeeze and normalised.endswith(self._space, 0, length):
            length -= len(self._space)
            end = src_offsets[length]
        dummy_space = (
            self._space if self._dummy_space and (length or not self._squeeze) else b""
        )
        prefix, suffix = (b"", dummy_space) if self._space_last else (dummy_space, b"")
        start = src_offsets[:1].min(initial=first_deleted)
        aligned = [
            np.full(len(prefix), start, np.int32),
            src_offsets[:length],
            np.full(len(suffix) + 1, end, np.int32),
        ]
        return prefix + normalised[:length] + suffix, np.concatenate(aligned)

    def _longest_rules(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the match length and replacement offset of the longest rule starting at each byte.

        The trie is traversed from all character positions at once, one byte per step.
        """
        lengths = np.zeros(len(data), np.int64)
        replacements = np.zeros(len(data), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        depth = 0
        nodes = np.full(len(starts), self._child_offsets[0])
        while len(starts := starts[: np.searchsorted(starts, len(data) - depth)]):
            byte = data[starts + depth]
            children = nodes[: len(starts)] ^ byte
            has_child = self._units[children] & 0x800000FF == byte
            starts = starts[has_child]
            children = children[has_child]
            depth = depth + 1
            nodes = children ^ self._child_offsets[children]
            has_leaf = self._units[children] & 0x100 > 0
            lengths[starts[has_leaf]] = depth
            replacements[starts[has_leaf]] = self._units[nodes[has_leaf]] & 0x7FFFFFFF
        return lengths, replacements

    def _mapped(
        self, text: bytes, src_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the character map using leftmost-longest matching. User-defined symbols are left unchanged.

        Returns the mapped bytes, their source offsets, and the offset of the first match with an empty replacement.
        """
        data = np.frombuffer(text, np.uint8)
        lengths, replacements = self._longest_rules(data)
        for symbol in self._symbols.finditer(text) if self._symbols else ():
            lengths[symbol.start()], replacements[symbol.start()] = len(symbol[1]), -1
        consumed = 0
        for start in np.flatnonzero(lengths).tolist():
            if start < consumed:
                lengths[start] = 0
            else:
                consumed = start + lengths[start]
        starts = np.flatnonzero(lengths)
        src_offsets[concat_ranges(starts, lengths[starts])] = np.repeat(
            starts, lengths[starts]
        )
        starts = starts[replacements[starts] >= 0]
        repl_offsets = replacements[starts]
        repl_lengths = (
            self._terminators[np.searchsorted(self._terminators, repl_offsets)]
            - repl_offsets
        )

        out_lengths = np.ones(len(data), np.int64)
        out_lengths[concat_ranges(starts, lengths[starts])] = 0
        out_lengths[starts] = repl_lengths
        mapped = np.repeat(data, out_lengths)
        mapped[
            concat_ranges(np.cumsum(out_lengths)[starts] - repl_lengths, repl_lengths)
        ] = self._replacements[concat_ranges(repl_offsets, repl_lengths)]
        return (
            mapped,
            np.repeat(src_offsets, out_lengths),
            starts[repl_lengths == 0].min(initial=len(data)),
        )
