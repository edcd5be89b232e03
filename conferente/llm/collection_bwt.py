"""Exact substring deduplication using a Burrows-Wheeler transform built column by column.

`repeats` partitions the corpus into collections of short passages. The suffixes of each collection
are sorted following Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets" (2012): every pass inserts one more symbol of each string,
from right to left, into the transform (BWT) and the longest common prefix (LCP) array. A pass
reads one file sequentially and writes the next, holding one suffix bucket in memory at a time.

Adjacent suffixes that share a prefix of at least one window form a run. Within a run, the window
is a duplicate in every document except the one with the smallest ID.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from conferente.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    iter_bounded_slices,
    min_per_group,
)
from conferente.llm.repeats import (
    ByteSequences,
    PartitionConfig,
    WindowConfig,
    remove_duplicate_spans,
)
from conferente.runtime.filesystem import HadoopPath
from conferente.runtime.scratch import scratch_path
from conferente.runtime.task_files import resolve_file_system

# Symbols are byte values plus one. Zero terminates a string and is the BWT entry of a full string.
_END_MARKER = 0
BUCKET_ROWS = 2**18


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    layout: PartitionConfig = PartitionConfig(),
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller ID.

    Returns each `document`, its `length` and removed `spans` in UTF-8 bytes, and the remaining
    bytes as `kept`, which may split a character. Null text is treated as empty. Rows with the same
    `doc_id` are not deduplicated against each other, and rows with a null `doc_id` are not compared.

    Each task keeps two files of a few megabytes in `work_folder` (the shared scratch folder by
    default) and replaces them many times per second. No other task reads them.
    """
    spark = docs.sparkSession
    folder = HadoopPath(spark, work_folder or scratch_path(spark, "transforms")).uri
    window_config = WindowConfig(
        ByteSequences, window, anchor_length=max(1, window // 2)
    )
    return remove_duplicate_spans(
        docs, window_config, partial(repeated_windows, folder), layout
    )


def repeated_windows(
    folder: str, passages: pa.Array, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag each window of each passage that also occurs in a passage with a smaller `doc_id`."""
    encoded = passages.dictionary_encode()
    data, offsets = to_byte_buffer(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy()
    n_windows = np.diff(offsets) - window + 1
    transform = build_bwt(data, offsets, folder)
    run_ids = np.cumsum(transform.lcp < window, dtype=np.int32)[
        transform.first_suffixes(n_windows)
    ]
    run_ids = run_ids[
        concat_ranges(
            lengths_to_offsets(n_windows)[dict_indices], n_windows[dict_indices]
        )
    ]
    window_doc_ids = np.repeat(doc_ids, n_windows[dict_indices])
    return (
        min_per_group(window_doc_ids, run_ids, run_ids.max() + 1)[run_ids]
        < window_doc_ids
    )


class CollectionBwt(NamedTuple):
    """BWT and LCP arrays over all suffixes, including empty ones. Ties follow string order."""

    bwt: np.ndarray
    lcp: np.ndarray
    whole_strings: np.ndarray

    def first_suffixes(self, counts: np.ndarray) -> np.ndarray:
        """Return the rows of each string's `counts` longest suffixes, grouped by string."""
        inverse_lf = np.argsort(self.bwt, kind="stable")
        rows = np.empty((counts.max(), len(counts)), np.int64)
        rows[0] = self.whole_strings
        for offset in range(1, len(rows)):
            rows[offset] = inverse_lf.take(rows[offset - 1])
        return rows.T[np.arange(len(rows)) < counts[:, None]]


class _SuffixInsertions(NamedTuple):
    """Suffixes to insert, sorted by target row, with their LCPs against the adjacent rows."""

    strings: np.ndarray
    rows: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, folder: str, bucket_rows: int = BUCKET_ROWS
) -> CollectionBwt:
    """Build the BWT and LCP arrays of the non-empty strings `data[offsets[i]:offsets[i + 1]]`."""
    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    builder = _BwtBuilder(data, offsets, bucket_rows)
    prefix = f"{path}/{uuid4().hex}"
    with fs.open_output_stream(f"{prefix}-{builder.columns}") as target:
        builder.start(target)
    for column in reversed(range(builder.columns)):
        with ExitStack() as stack:
            stack.callback(fs.delete_file, f"{prefix}-{column + 1}")
            source = stack.enter_context(fs.open_input_stream(f"{prefix}-{column + 1}"))
            target = stack.enter_context(fs.open_output_stream(f"{prefix}-{column}"))
            builder.add_column(column, source, target)
    with fs.open_input_stream(f"{prefix}-0") as source:
        transform = builder.finish(source)
    fs.delete_file(f"{prefix}-0")
    return transform


class _BwtBuilder:
    """In-memory state between passes: the bucket sizes and one pending suffix per string.

    A bucket holds the suffixes whose first symbol is in a given range; bucket 0 holds the empty
    suffixes. A string shorter than the longest is first processed at its own last column.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, bucket_rows: int):
        self._symbols = data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self.columns = int(self._lengths.max())
        self._lcp_type = np.min_scalar_type(self.columns)
        frequencies = np.bincount(self._symbols)
        self._alphabet = len(frequencies)
        used_symbols = np.flatnonzero(frequencies)
        buckets = iter_bounded_slices(frequencies[used_symbols], bucket_rows)
        self._first_symbols = [
            _END_MARKER,
            *(used_symbols[bucket.start] for bucket in buckets),
        ]
        self._pile_sizes = np.zeros(len(self._first_symbols), np.int64)
        self._pile_sizes[0] = len(self._lengths)
        self._pending = _SuffixInsertions(*np.empty((4, 0), np.int64))

    def start(self, target: pa.NativeFile) -> None:
        """Write the initial BWT and LCP entries for the empty suffixes."""
        for dtype in (self._symbols.dtype, self._lcp_type):
            target.write(np.zeros(len(self._lengths), dtype))

    def add_column(
        self, column: int, source: pa.NativeFile, target: pa.NativeFile
    ) -> None:
        """Insert the pending suffixes and compute the rows of their one-symbol extensions."""
        cumulative_counts = np.zeros(self._alphabet, np.int64)
        bucket_results = []
        for bwt, lcp, rows, string_ids in self._piles(source, column):
            bwt[rows] = self._symbols.take(self._starts.take(string_ids) + column)
            target.write(bwt)
            target.write(lcp[:-1])
            *extensions, counts = _extend_suffixes(
                bwt, lcp, rows, string_ids, cumulative_counts
            )
            bucket_results.append(extensions)
            cumulative_counts += counts
        symbols, string_ids, ranks, lcp_above, lcp_below = map(
            np.concatenate, zip(*bucket_results, strict=True)
        )

        # LF mapping: a symbol's n-th occurrence in the BWT maps to the n-th suffix starting with it.
        totals = cumulative_counts
        totals[_END_MARKER] = len(self._lengths)
        lcp_above = (lcp_above + 1) * (ranks > 0)
        lcp_below = (lcp_below + 1) * (ranks < totals.take(symbols) - 1)
        rows = lengths_to_offsets(totals).take(symbols) + ranks
        order = np.argsort(symbols, kind="stable")
        self._pending = _SuffixInsertions(
            *(x.take(order) for x in (string_ids, rows, lcp_above, lcp_below))
        )
        self._pile_sizes = np.add.reduceat(totals, self._first_symbols)

    def finish(self, source: pa.NativeFile) -> CollectionBwt:
        """Insert the full-length suffixes and return the completed transform."""
        buckets = [(bwt, lcp[:-1]) for bwt, lcp, _, _ in self._piles(source, column=-1)]
        bwt, lcp = map(np.concatenate, zip(*buckets, strict=True))
        return CollectionBwt(
            bwt, lcp, self._pending.rows[np.argsort(self._pending.strings)]
        )

    def _piles(
        self, source: pa.NativeFile, column: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each updated bucket: BWT, LCP plus a trailing zero, new rows and their string IDs."""
        bucket_offsets = lengths_to_offsets(self._pile_sizes)
        pending_offsets = np.searchsorted(self._pending.rows, bucket_offsets)
        for bucket in np.flatnonzero(self._pile_sizes):
            inserts = _SuffixInsertions(
                *(
                    x[pending_offsets[bucket] : pending_offsets[bucket + 1]]
                    for x in self._pending
                )
            )
            size = self._pile_sizes[bucket]
            rows = inserts.rows - bucket_offsets[bucket]
            is_existing = np.ones(size, bool)
            is_existing[rows] = False
            bwt = np.zeros(size, self._symbols.dtype)
            lcp = np.zeros(size + 1, self._lcp_type)
            for values in (bwt, lcp[:-1]):
                buffer = source.read((size - len(rows)) * values.itemsize)
                values[is_existing] = np.frombuffer(buffer, values.dtype)
            lcp[rows + 1], lcp[rows] = inserts.lcp_below, inserts.lcp_above
            if bucket:
                yield bwt, lcp, rows, inserts.strings
            else:
                new_string_ids = np.flatnonzero(self._lengths == column + 1)
                yield bwt, lcp, new_string_ids, new_string_ids


def _extend_suffixes(
    bwt: np.ndarray,
    lcp: np.ndarray,
    rows: np.ndarray,
    string_ids: np.ndarray,
    prior_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Rank the symbols at `rows` of a bucket, given their `prior_counts` in preceding buckets.

    Returns, sorted by symbol: the symbols, their string IDs, their ranks, and each row's LCP with
    the nearest rows above and below that have the same symbol (zero if that row is in another
    bucket). The last element is the bucket's count of each symbol.
    """
    sort_order = np.argsort(bwt, kind="stable")
    symbol_starts = np.searchsorted(
        bwt, np.arange(len(prior_counts), dtype=bwt.dtype), sorter=sort_order
    )
    counts = np.diff(symbol_starts, append=len(bwt))
    is_selected = np.zeros(len(bwt), bool)
    is_selected[rows] = True
    positions = np.flatnonzero(is_selected.take(sort_order))
    string_ids = string_ids.take(np.argsort(bwt.take(rows), kind="stable"))
    rows = sort_order.take(positions)
    symbols = bwt.take(rows)
    ranks = positions - symbol_starts.take(symbols)
    lcp_above = _range_min_lcp(lcp, sort_order.take(positions - 1), rows, ranks > 0)
    has_next = ranks < counts.take(symbols) - 1
    lcp_below = _range_min_lcp(
        lcp, rows, sort_order.take(positions + 1, mode="clip"), has_next
    )
    return (
        symbols,
        string_ids,
        ranks + prior_counts.take(symbols),
        lcp_above,
        lcp_below,
        counts,
    )


def _range_min_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP over `(start_row, end_row]` for each valid pair, and zero otherwise."""
    min_lcp = lcp.take(end_rows) * is_valid
    # This is already the minimum if the rows are adjacent or the LCP is zero.
    unresolved = np.flatnonzero((end_rows - start_rows > 1) & (min_lcp > 0))[::-1]
    # In reverse order, the ranges between the requested ones are empty, so they cost nothing.
    bounds = (
        np.column_stack(
            [start_rows.take(unresolved), end_rows.take(unresolved)]
        ).ravel()
        + 1
    )
    min_lcp[unresolved] = np.minimum.reduceat(lcp, bounds)[::2]
    return min_lcp
