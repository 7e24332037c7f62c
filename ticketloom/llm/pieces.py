"""SentencePiece encoding and decoding, with piece offsets into the original text.

Normalisation and alignment tracking happen here; the ``sentencepiece`` library only tokenises the result.
Piece boundaries are then mapped through the alignment to byte offsets in the source text.
"""

import hashlib
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from ticketloom.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from ticketloom.llm.charmap import SPACE_MARK, WITHOUT_NORMALISATION, Normaliser
from ticketloom.llm.words import WordCache
from ticketloom.llm.workers import get_or_create_cached, apply_text_udf, prepare_workers


class _SentencePieceCodec:
    """A worker-local encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._normalise = Normaliser(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._cutter = encoder = SentencePieceProcessor(
            model_proto=model + WITHOUT_NORMALISATION
        )
        pieces = encoder.id_to_piece(list(range(encoder.vocab_size())))
        space_mark = SPACE_MARK.decode()
        self._widths = np.array(
            [
                1 if encoder.is_byte(i) else len(piece.encode())
                for i, piece in enumerate(pieces)
            ]
        )
        # BPE tokenises a word independently of its context, unless a piece can span a word boundary.
        splits_on_spaces = space_mark in pieces and not any(
            space_mark in piece.lstrip(space_mark) for piece in pieces
        )
        self._cached_cut = (
            WordCache(self._cut)
            if self._normalise.for_bpe and splits_on_spaces
            else None
        )

    def _cut(self, segments: pa.Array) -> pa.Array:
        """Tokenise each segment of normalised text, returning the id and byte width of every piece."""
        texts = segments.to_pylist()
        encoded = self._cutter.encode(texts, num_threads=1) if texts else []
        ids, offsets = np.fromiter(
            chain.from_iterable(encoded), np.int32
        ), lengths_to_offsets([len(ids) for ids in encoded])
        widths = self._widths[ids].astype(np.int32)
        for row in set(parent_indices(offsets)[ids == self._cutter.unk_id()]):
            surfaces = self._cutter.encode_as_pieces(texts[row])
            widths[offsets[row] : offsets[row + 1]] = [
                len(surface.encode()) for surface in surfaces
            ]
        return to_list_array(
            pa.StructArray.from_arrays([ids, widths], ["id", "width"]), offsets
        )

    def _pieces(
        self, texts: tuple[bytes, ...]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened piece ids and widths of the normalised texts, and each text's offsets into them."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._cached_cut:
            data = np.frombuffer(joined, np.uint8)
            marks = np.flatnonzero(data == SPACE_MARK[0])
            marks = marks[
                (data[marks + 1] == SPACE_MARK[1]) & (data[marks + 2] == SPACE_MARK[2])
            ]
            is_boundary[marks] = True
            is_boundary[marks + len(SPACE_MARK)] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
        )
        pieces = (self._cached_cut or self._cut)(segments)
        ids, widths = (column.to_numpy() for column in pieces.flatten().flatten())
        return (
            ids,
            widths,
            lengths_to_offsets(pieces.value_lengths().to_numpy())[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def encode(self, texts: pa.Array, round_trip: bool) -> pa.Array:
        normalised, alignments = zip(
            *map(self._normalise, texts.cast(pa.binary()).to_pylist())
        )
        ids, widths, offsets = self._pieces(normalised)
        byte_offsets = [
            alignment[lengths_to_offsets(widths[start:stop])]
            for alignment, start, stop in zip(alignments, offsets, offsets[1:])
        ]
        columns = {
            "ids": to_list_array(ids, offsets),
            "offsets": to_list_array(
                np.concatenate(byte_offsets), offsets + np.arange(len(offsets))
            ),
        }
        if round_trip:
            columns["decoded"] = self.decode(columns["ids"])
        return pa.record_batch(columns).to_struct_array()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        sequences = (
            ids.values.drop_null().to_numpy() if ids.is_valid else ()
            for ids in id_lists
        )
        return pa.array(
            [self._decoder.decode(ids) if len(ids) else "" for ids in sequences],
            pa.string(),
        )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. Its content is serialised with each task, so executors do not need the model file."""

    content: bytes
    key: str

    @classmethod
    def load(cls, path: str | os.PathLike) -> "PieceModel":
        content = Path(path).read_bytes()
        return cls(content, hashlib.sha256(content).hexdigest())

    def encode(self, text: Column | str, round_trip: bool = False) -> Column:
        """Encode the full text as a struct of piece ``ids`` (without BOS or EOS) and their ``offsets``.

        Piece ``i`` spans bytes ``offsets[i]`` up to ``offsets[i + 1]`` of the UTF-8 text. If one character or
        normalisation rule produces several pieces, the last gets the full span and the others an empty one.
        Null or empty text yields no ids and the single offset 0. With ``round_trip``, the struct also includes
        the ``decoded`` text, computed in the same pass.
        """
        return_type = f"struct<ids: array<int>, offsets: array<int>{', decoded: string' if round_trip else ''}>"
        return apply_text_udf(
            lambda texts: self._codec().encode(texts, round_trip), return_type, text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of ids to text. Null ids are skipped, and a null array yields an empty string."""
        prepare_workers(SparkSession.active())

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self._codec().decode(id_lists)

        return arrow_udf(decode_ids, "string")(ids)

    def _codec(self) -> _SentencePieceCodec:
        return get_or_create_cached(self.key, lambda: _SentencePieceCodec(self.content))
