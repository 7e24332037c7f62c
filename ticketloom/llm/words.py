"""Split texts into words, and cache expensive computations so they run per distinct word instead of per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ticketloom.llm.arrays import lengths_to_offsets

# Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning the flattened words in order and each text's offsets into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(split_words(texts)[1]))


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides, and return the flattened code points and the word offsets."""
    joined = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(words).to_numpy() + 2
    )


class WordCache:
    """Per-word result cache that calls ``compute`` only on cache misses.

    Lookups select a slot by hash and then compare the stored word, so hash collisions never give wrong results.
    The cache is cleared when it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_bytes: int = 48 << 20,
        slots: int = 1 << 22,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._slots = np.zeros(slots, np.int32)
        self._words: pa.Array | None = None
        self._values: pa.Array | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return self._compute(words)
        if (
            self._words is None
            or self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._slots[:] = 0
            self._words, self._values = words.take([0]), self._compute(words[:1])
        encoded = words.dictionary_encode()
        slots = hash_words(encoded.dictionary) % np.uint64(len(self._slots))
        indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), encoded.dictionary)
        )
        if len(misses):
            new_words = encoded.dictionary.take(misses)
            start, self._values = len(self._words), pa.concat_arrays(
                [self._values, self._compute(new_words)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            indices[misses] = self._slots[slots[misses]] = np.arange(
                start, len(self._words)
            )
        return self._values.take(indices).take(encoded.indices)
