"""Per-task logic for the Jaccard similarity join: shingling, prefix selection, and matching within a block.

Under a global shingle ordering, two sets with ``overlap`` shingles in common share at least ``m`` of their
first ``size - overlap + m``. A longer prefix costs more lookups but produces fewer false positives, so each
set chooses its own ``m`` (adaptive prefix filtering; Wang, Li and Feng, 2012).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    combine_hashes,
    parent_indices,
    concat_ranges,
    segment_sums,
    value_counts,
)
from ticketloom.llm.words import hash_words, split_words

# Upper bound on the number of prefix matches a set can require.
MAX_MATCHES = 8

# One posting lookup costs about as much as this many shingle comparisons.
_SHINGLES_PER_POSTING = 6


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    def overlap(self, size, other_size):
        """Return the minimum number of common shingles needed for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def smallest_partner(self, size):
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-self.percent * size // 100)

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        words, word_offsets = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        lengths = np.diff(word_offsets)
        padding = self.words - 1
        # Zero-pad between texts so that a text with too few words still produces one shingle.
        starts = lengths_to_offsets(lengths + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hash_words(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.words):
            hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])
        counts = np.maximum(lengths - padding, lengths > 0)
        return [
            value_counts(hashes[start : start + count])[0]
            for start, count in zip(starts, counts)
        ]

    def matches_to_require(self, frequencies: np.ndarray) -> int:
        """Return the ``m`` with the lowest estimated cost, given a set's shingle frequencies in ascending order.

        Each prefix shingle has one posting per other set that contains it. A candidate needs ``m`` such
        postings and is then verified in full.
        """
        size = len(frequencies)
        min_overlap = self.smallest_partner(len(frequencies))
        choices = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
        num_postings = np.cumsum(frequencies - 1)[size - min_overlap + choices - 1]
        num_candidates = np.minimum.accumulate(num_postings // choices)
        return int(
            choices[
                np.argmin(_SHINGLES_PER_POSTING * num_postings + size * num_candidates)
            ]
        )


class _BlockIndex:
    """Inverted index over a block of size-sorted sets, covering the longest prefixes a larger set can require."""

    def __init__(self, sets: pa.Table, similarity: JaccardSimilarity):
        self.similarity = similarity
        self.sizes = sets["size"].to_numpy()
        self.matches = sets["matches"].to_numpy()
        hashes, self.bounds = from_list_array(sets["shared"])
        vocabulary, self.tokens = np.unique(hashes, return_inverse=True)
        self.shared = np.diff(self.bounds)
        self._marked = np.zeros(len(vocabulary), np.int32)

        slack = self.shared - similarity.overlap(self.sizes, self.sizes)
        positions = concat_ranges(
            self.bounds[:-1],
            np.where(slack >= 0, np.minimum(slack + MAX_MATCHES, self.shared), 0),
        )
        positions = positions[np.argsort(self.tokens[positions], kind="stable")]
        self._posted_by = parent_indices(self.bounds)[positions]
        self._remaining = self.bounds[self._posted_by + 1] - positions
        self._postings = self.tokens[positions] * len(sets) + self._posted_by

    def candidates(self, probe: int) -> np.ndarray:
        """Return the earlier sets that pass the prefix filter for ``probe``, by descending prefix match count."""
        size = self.sizes[probe]
        num_shared = self.shared[probe]
        min_matches = self.matches[probe]
        prefix = self.tokens[self.bounds[probe] :][
            : num_shared - self.similarity.smallest_partner(size) + min_matches
        ]
        starts = np.searchsorted(self._postings, prefix * len(self.sizes))
        lengths = (
            np.searchsorted(self._postings, prefix * len(self.sizes) + probe) - starts
        )
        hits = concat_ranges(starts, lengths)
        # The effective prefix lengths for a pair depend on the sizes of both sets.
        remaining = np.minimum(
            self._remaining[hits],
            np.repeat(num_shared - np.arange(len(prefix)), lengths),
        )
        set_ids = self._posted_by[hits]
        set_ids, counts = value_counts(
            set_ids[
                remaining + min_matches
                > self.similarity.overlap(size, self.sizes[set_ids])
            ]
        )
        return set_ids[
            np.argsort(-counts, kind="stable")[
                : np.count_nonzero(counts >= min_matches)
            ]
        ]

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self.tokens[self.bounds[probe] : self.bounds[probe + 1]]
        self._marked[probe_tokens] = 1
        candidate_tokens = self.tokens[
            concat_ranges(self.bounds[candidates], self.shared[candidates])
        ]
        overlaps = segment_sums(
            self._marked[candidate_tokens], lengths_to_offsets(self.shared[candidates])
        )
        self._marked[probe_tokens] = 0
        return candidates[
            overlaps
            >= self.similarity.overlap(self.sizes[probe], self.sizes[candidates])
        ]

    def first_common(self, probe: int, neighbors: np.ndarray) -> np.ndarray:
        """Return, for each matching set, the position in ``probe`` of their rarest common shingle."""
        probe_tokens = self.tokens[self.bounds[probe] : self.bounds[probe + 1]]
        self._marked[probe_tokens] = np.arange(len(probe_tokens), 0, -1)
        neighbor_tokens = self.tokens[
            concat_ranges(self.bounds[neighbors], self.shared[neighbors])
        ]
        from_end = np.maximum.reduceat(
            self._marked[neighbor_tokens],
            lengths_to_offsets(self.shared[neighbors])[:-1],
        )
        self._marked[probe_tokens] = 0
        return len(probe_tokens) - from_end


def find_block_edges(sets: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return the edges of a spanning forest over the components connected by matching sets in one block.

    Candidates already in a set's component are skipped, so a cluster of near-duplicates costs only a few
    comparisons per member.
    """
    sets = sets.sort_by([("size", "ascending"), ("node", "ascending")])
    index = _BlockIndex(sets, similarity)
    components = sets["component"].to_numpy().copy()
    edges = []
    for probe in range(1, len(sets)):
        pending, batch_size = index.candidates(probe), 16
        while len(pending := pending[components[pending] != components[probe]]):
            for matched_component in set(
                components[index.verified(probe, pending[:batch_size])]
            ):
                target, source = sorted((matched_component, components[probe]))
                components[components == source] = target
                edges.append((source, target))
            pending = pending[batch_size:]
            batch_size = batch_size * 4
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def count_block_edges(sets: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Count edges (``links``) per ``node`` between two blocks of a bucket, or within one, including duplicates.

    A pair is counted only in the bucket of its rarest common shingle, so counts can be summed across buckets.
    ``places`` holds the positions of a set's shingles that map to this bucket.
    """
    sets = sets.sort_by([("size", "ascending"), ("node", "ascending")])
    index = _BlockIndex(sets, similarity)
    block_ids = sets["block"].to_numpy()
    copies = sets["copies"].to_numpy()
    other_block_ids, (positions, offsets) = sets["other"].to_numpy(), from_list_array(
        sets["places"]
    )
    degrees = np.zeros(len(sets), np.int64)
    for probe in range(1, len(sets)):
        candidates = index.candidates(probe)
        neighbors = index.verified(
            probe, candidates[block_ids[candidates] == other_block_ids[probe]]
        )
        neighbors = neighbors[
            np.isin(
                index.first_common(probe, neighbors),
                positions[offsets[probe] : offsets[probe + 1]],
            )
        ]
        degrees[probe] += copies[neighbors].sum()
        degrees[neighbors] += copies[probe]
    return pa.table({"node": sets["node"], "links": degrees}).filter(degrees > 0)
