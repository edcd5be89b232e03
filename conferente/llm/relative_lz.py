"""Word-level substring deduplication using relative Lempel-Ziv (RLZ) parsing.

`repeats` partitions the corpus into reference blocks and routes each passage of a document to
every block that could contain one of its windows. Within a block, the passage is greedily
factorized against the part of the reference from earlier documents. Factors at least one window
long are duplicates.

A greedy parse can split a repeated window, but only once: the factor that starts inside the window
extends at least to its end. Windows that span two adjacent factors are therefore checked too,
which makes the result exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from conferente.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    min_per_group,
)
from conferente.llm.repeats import (
    PartitionConfig,
    WindowConfig,
    WordSequences,
    remove_duplicate_spans,
)
from conferente.llm.words import split_words

_NO_DOCUMENT = np.iinfo(np.int32).max


def remove_repeated_words(
    docs: DataFrame, window: int = 13, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller id.

    Returns each `document`, its `length` and removed `spans` (both in words), and `kept`, the
    remaining words joined by spaces. Null text is treated as empty. Rows with the same `doc_id` are
    not deduplicated against each other, and rows with a null `doc_id` are excluded from matching.
    """
    window_config = WindowConfig(
        WordSequences, window, anchor_length=max(1, 2 * window // 5)
    )
    return remove_duplicate_spans(docs, window_config, repeated_windows, layout)


class LzFactors(NamedTuple):
    """LZ factors in parse order. Length zero denotes a literal: one word not in the reference."""

    passages: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class ReferenceBlock:
    """Concatenated distinct passages, indexed by a suffix trie built one level at a time.

    `earliest[n - 1, p]` is the rank of the first document in the block that contains the n-gram
    starting at position p. Documents are ranked by `doc_id`.
    """

    def __init__(self, passages: pa.Array, first_doc_ranks: np.ndarray):
        words, self.offsets = split_words(passages)
        words = words.dictionary_encode().indices.to_numpy()
        lengths = np.diff(self.offsets)
        doc_ranks = np.repeat(first_doc_ranks, lengths)
        suffix_lengths = np.repeat(self.offsets[1:], lengths) - np.arange(len(words))
        self.earliest = np.empty((lengths.max(), len(words)), np.int32)
        positions = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        for depth, earliest in enumerate(self.earliest):
            earliest[:] = np.where(suffix_lengths > depth, doc_ranks, _NO_DOCUMENT)
            edges = nodes * len(words) + words[positions + depth]
            _, nodes, node_sizes = np.unique(
                edges, return_inverse=True, return_counts=True
            )
            earliest[positions] = min_per_group(
                doc_ranks[positions], nodes, len(node_sizes)
            )[nodes]
            # Prune unique suffixes: they stay unique, so their own document is the earliest.
            is_active = (node_sizes[nodes] > 1) & (
                suffix_lengths[positions] > depth + 1
            )
            positions = positions[is_active]
            nodes = nodes[is_active]

    def holds(
        self, positions: np.ndarray, length: np.ndarray | int, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Check if the `length` words at each position occur in a document before `doc_ranks`."""
        return self.earliest[length - 1, positions] < doc_ranks

    def longest_match(self, positions: np.ndarray, doc_ranks: np.ndarray) -> np.ndarray:
        """Binary search for the greatest length at each position for which `holds` is true."""
        depth = len(self.earliest)
        match_lengths = np.zeros(len(positions), np.int64)
        for bit in reversed(range(depth.bit_length())):
            candidates = np.minimum(match_lengths + 2**bit, depth)
            match_lengths = np.where(
                self.holds(positions, candidates, doc_ranks), candidates, match_lengths
            )
        return match_lengths

    def factorize(
        self, starts: np.ndarray, ends: np.ndarray, doc_ranks: np.ndarray
    ) -> LzFactors:
        """Greedily parse all passages at once, taking the longest factor of each per iteration."""
        passages, steps = np.arange(len(starts)), []
        while len(passages):
            lengths = self.longest_match(starts, doc_ranks[passages])
            steps.append([passages, starts, lengths])
            starts = starts + np.maximum(lengths, 1)
            is_active = starts < ends[passages]
            passages = passages[is_active]
            starts = starts[is_active]
        factors = np.hstack(steps)
        return LzFactors(*factors.take(np.argsort(factors[0], kind="stable"), axis=1))


def repeated_windows(
    passages: pa.Array, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a passage with a smaller `doc_id`."""
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    encoded = passages.dictionary_encode()
    distinct = encoded.dictionary
    inverse = encoded.indices.to_numpy()
    reference = ReferenceBlock(
        distinct, min_per_group(doc_ranks, inverse, len(distinct))
    )
    starts = reference.offsets[inverse]
    ends = reference.offsets[inverse + 1]
    factors = reference.factorize(starts, ends, doc_ranks)

    window_offsets = lengths_to_offsets(ends - starts - window + 1)
    is_repeated = np.zeros(window_offsets[-1], bool)
    # Per-factor offset that converts a position in the factor's passage to a window index.
    index_shifts = (window_offsets[:-1] - starts)[factors.passages]
    n_contained = np.maximum(factors.lengths - window + 1, 0)
    is_repeated[concat_ranges(factors.starts + index_shifts, n_contained)] = True

    pair_lengths = factors.lengths[:-1] + factors.lengths[1:] * (
        np.diff(factors.passages) == 0
    )
    n_spanning = np.maximum(pair_lengths - window + 1 - n_contained[:-1], 0) * (
        factors.lengths[:-1] > 0
    )
    positions = concat_ranges((factors.starts + n_contained)[:-1], n_spanning)
    left_factors = lengths_to_segment_ids(n_spanning)
    is_match = reference.holds(
        positions, window, doc_ranks[factors.passages[left_factors]]
    )
    is_repeated[(positions + index_shifts[left_factors])[is_match]] = True
    return is_repeated
