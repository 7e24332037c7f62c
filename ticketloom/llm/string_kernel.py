"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002) and its Nystroem approximation.

Two words are similar if they contain the same characters in the same order, adjacent or not. Each skipped
character reduces the weight of a match, so a word with an inserted letter stays close to the original.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    slices_by_weight,
)
from ticketloom.llm.words import code_points

# Each occurrence is packed into one integer sort key: word index, then subsequence hash, then gap count.
_FEATURE_BITS = 40
_GAP_BITS = 3
_CHARACTERS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class SubsequenceKernel:
    """Counts common subsequences of ``length`` characters, including the two word boundary markers.

    A subsequence may skip up to ``max_gaps`` characters, each scaling its weight by ``decay``. The cosine
    similarity of two words is raised to ``degree`` so that spurious matches do not accumulate over a sentence.
    """

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.8
    degree: int = 2

    def embed(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embed words as sparse unit vectors in COO format: word indices, subsequence hashes and weights."""
        characters, offsets = code_points(words)
        characters, word_ids = characters.astype(np.uint64), parent_indices(offsets)
        remaining = offsets[word_ids + 1] - np.arange(len(word_ids))
        entries = []
        for num_gaps in range(self.max_gaps + 1):
            span = self.length + num_gaps
            starts = np.flatnonzero(remaining >= span)
            span_chars = [characters[starts + offset] for offset in range(span)]
            word_bits = word_ids[starts] << _FEATURE_BITS
            endpoint_hashes = combine_hashes(
                combine_hashes(span_chars[0], np.uint64(0)), span_chars[-1]
            )
            for inner_chars in combinations(span_chars[1:-1], self.length - 2):
                hashes = endpoint_hashes
                for char in inner_chars:
                    hashes = combine_hashes(hashes, char)
                entries.append(
                    (word_bits | (hashes >> 64 - _FEATURE_BITS).view(np.int64))
                    << _GAP_BITS
                    | num_gaps
                )
        entries = np.sort(np.concatenate(entries))
        run_starts = find_run_offsets(entries >> _GAP_BITS)[:-1]
        weights = np.add.reduceat(
            (self.decay ** np.arange(1 << _GAP_BITS))[entries & (1 << _GAP_BITS) - 1],
            run_starts,
        )
        unique_keys = entries[run_starts] >> _GAP_BITS
        word_ids = unique_keys >> _FEATURE_BITS
        features = unique_keys & (1 << _FEATURE_BITS) - 1
        return (
            word_ids,
            features,
            weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
        )


class Landmarks:
    """Landmark words whose kernel values approximate the full feature space (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        landmark_ids, features, weights = kernel.embed(
            pa.array(self.words, pa.string())
        )
        order = np.argsort(features, kind="stable")
        self._landmark = landmark_ids[order]
        self._feature = features[order]
        self._weight = weights[order]
        # Build an inverted index keyed by the leading bits of each subsequence hash.
        self._shift = _FEATURE_BITS - len(features).bit_length() - 3
        lengths = np.bincount(
            self._feature >> self._shift, minlength=1 << _FEATURE_BITS - self._shift
        )
        self._lists = lengths_to_offsets(lengths).astype(np.int32)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.project(pa.array(self.words, pa.string()), np.eye(len(words)))
        )
        above_tolerance = eigenvalues > 1e-6
        self.whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def _kernel_rows(self, words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        for batch_slice in slices_by_weight(
            pc.utf8_length(words).to_numpy() + 2, _CHARACTERS_PER_BATCH
        ):
            word_ids, features, weights = self.kernel.embed(words[batch_slice])
            slots = features >> self._shift
            lengths = self._lists[slots + 1] - self._lists[slots]
            hits = np.flatnonzero(lengths)
            entries = np.repeat(hits, lengths[hits])
            postings = concat_ranges(self._lists[slots[hits]], lengths[hits])
            products = (
                weights[entries]
                * self._weight[postings]
                * (features[entries] == self._feature[postings])
            )
            shape = (batch_slice.stop - batch_slice.start, len(self.words))
            cosines = np.bincount(
                word_ids[entries] * shape[1] + self._landmark[postings],
                products,
                shape[0] * shape[1],
            )
            yield batch_slice, cosines.reshape(shape) ** self.kernel.degree

    def project(self, words: pa.Array, onto: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix between ``words`` and the landmarks by the vector or matrix ``onto``."""
        projected = np.zeros((len(words), *onto.shape[1:]), onto.dtype)
        for batch_slice, kernel_rows in self._kernel_rows(words):
            projected[batch_slice] = kernel_rows.astype(onto.dtype, copy=False) @ onto
        return projected
