"""Partition a corpus so that identical windows are co-located in blocks small enough to index.

Substring deduplication removes every fixed-length window of symbols that also occurs in a document
with a smaller `doc_id`. An index of the whole corpus doesn't fit in one task, so the corpus is
partitioned into blocks that co-locate identical windows, and a `SearchFunction` finds the
duplicates within each block.

1. Identical texts are deduplicated, keeping the smallest `doc_id`.
2. A window's anchor is its minimizer: the smallest hash of its short n-grams. It depends only on
   the window's content. Consecutive windows with the same anchor form a passage.
3. Anchors are counted across the corpus. A passage whose anchor occurs in no other text can't be a
   duplicate and is filtered out. The rest are hash-partitioned into blocks by anchor.
4. Passages with a frequent anchor are salted across multiple blocks to limit skew. Their unmatched
   windows are repartitioned by full content and searched in a second pass.

Hashes are only used to route passages. Duplicates are identified by comparing the text itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from conferente.llm import arrays
from conferente.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from conferente.llm.batches import (
    pack_by_destination,
    chunked_udf,
    struct_array,
    unpack_records,
)
from conferente.llm.tables import (
    compute_num_chunks,
    compute_num_tasks,
    materialize_with_metrics,
)
from conferente.llm.words import split_words, hash_words

# Takes passages, their doc_ids and the window length. Returns one boolean per window, in passage
# order, that is true if the window also occurs in a passage with a smaller doc_id.
SearchFunction = Callable[[pa.Array, np.ndarray, int], np.ndarray]

_MATCHES_SCHEMA = "doc_id long, text_hash long, start int, end int, passage binary"
# An anchor's high bits are its counting bucket; the low bits are a tag identifying it within that.
_TAG_BITS = 32
_SYMBOLS_IN_CACHE, _SYMBOLS_AT_ONCE = 2**15, 2**20
_GROUPS_PER_TASK = 4
_UNBOUNDED_LENGTH = 2**31 - 1


class ByteSequences:
    """Texts as sequences of UTF-8 bytes."""

    sql_type = "binary"

    def __init__(self, texts: pa.Array):
        self._bytes, self.offsets = arrays.to_byte_buffer(texts)

    def codes(self) -> np.ndarray:
        """Return an integer code for each symbol, consistent across tasks."""
        return self._bytes

    def spell(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Build texts of the given lengths from the symbols at `positions`."""
        return arrays.to_binary_array(
            self._bytes.take(positions), lengths_to_offsets(lengths)
        )


class WordSequences:
    """Texts as sequences of words."""

    sql_type = "string"

    def __init__(self, texts: pa.Array):
        self._words, self.offsets = split_words(texts)

    def codes(self) -> np.ndarray:
        """Return an integer code for each symbol, consistent across tasks."""
        return hash_words(self._words)

    def spell(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Build texts of the given lengths from the symbols at `positions`."""
        return pc.binary_join(
            arrays.to_list_array(
                self._words.take(positions), lengths_to_offsets(lengths)
            ),
            " ",
        )


@dataclass(frozen=True)
class WindowConfig:
    """Settings for windows of `length` symbols, anchored by n-grams of `anchor_length` symbols.

    Longer anchors have fewer chance matches; shorter ones give longer passages with less overlap.
    """

    symbols: type[ByteSequences | WordSequences]
    length: int
    anchor_length: int


@dataclass(frozen=True)
class PartitionConfig:
    """Target partition sizes. These affect performance only, not the result."""

    shard_bytes: int = 4 * 2**20
    block_passages: int = 40_000
    anchor_passages: int = 4_000


def remove_duplicate_spans(
    docs: DataFrame,
    windows: WindowConfig,
    search_fn: SearchFunction,
    partition_config: PartitionConfig,
) -> DataFrame:
    """Return each `document` struct with its `length`, removed `spans` and remaining text (`kept`).

    Spans are maximal half-open symbol ranges [`start`, `end`). Null text is treated as empty. Rows
    with the same `doc_id` are not deduplicated against each other, and rows with a null `doc_id`
    are excluded from matching.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull() & (col("text") != ""))
    texts, metrics = materialize_with_metrics(
        valid_docs.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))
        .sortWithinPartitions("text_hash")
        .withColumn("row", monotonically_increasing_id()),
        size=F.sum(octet_length("text")),
    )
    n_shards = compute_num_chunks(metrics["size"], partition_config.shard_bytes)
    # Shards are contiguous row ranges in write order, which mixes long and short texts evenly.
    shard = floor(texts.row / compute_num_chunks(metrics["rows"], n_shards))
    sharded = texts.withColumn("destination", shard).drop("row")
    duplicate_spans = _find_duplicate_spans(
        sharded, n_shards, windows, search_fn, partition_config
    )
    spans, _ = materialize_with_metrics(
        texts.select("doc_id", "text_hash")
        .unionByName(duplicate_spans, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(collect_list("span").alias("spans"))
    )

    # A row missing from the distinct texts is a later exact duplicate, so all its windows repeat.
    full_span = array(
        struct(lit(0).alias("start"), lit(_UNBOUNDED_LENGTH).alias("end"))
    )
    spans_to_remove = when(col("doc_id").isNotNull(), coalesce("spans", full_span))
    schema_prefix = "length long, spans array<struct<start: long, end: long>>, kept "
    remove_spans_udf = chunked_udf(
        partial(_remove_spans, windows), schema_prefix + windows.symbols.sql_type
    )
    return (
        docs.select(struct("*"), "doc_id", xxhash64("text"))
        .toDF("document", "doc_id", "text_hash")
        .join(spans, ["doc_id", "text_hash"], "left")
        .select(
            "document",
            remove_spans_udf("document.text", spans_to_remove).alias("result"),
        )
        .select("document", "result.*")
    )


def _find_duplicate_spans(
    sharded: DataFrame,
    n_shards: int,
    windows: WindowConfig,
    search_fn: SearchFunction,
    partition_config: PartitionConfig,
) -> DataFrame:
    """Find each duplicate `span` in distinct texts, by `doc_id` and `text_hash`. Spans may overlap."""

    def group_by_destination(df: DataFrame, n_groups: int):
        n_tasks = compute_num_tasks(df, n_groups, _GROUPS_PER_TASK)
        return df.repartition(n_tasks, "destination").groupBy("destination")

    anchor_counts = sharded.select("destination", "text").mapInArrow(
        partial(_count_anchors_by_shard, windows, n_shards),
        "destination long, tag array<int>, passages array<int>, texts array<byte>, shard long",
    )
    shared_anchors, metrics = materialize_with_metrics(
        group_by_destination(anchor_counts, n_shards).applyInArrow(
            lambda bucket: _find_shared_anchors(
                bucket, partition_config.anchor_passages
            ),
            "destination long, anchor array<long>, salts array<int>, passages long",
        ),
        passages=F.sum("passages"),
    )
    n_blocks = compute_num_chunks(metrics["passages"], partition_config.block_passages)
    passages = (
        group_by_destination(sharded, n_shards)
        .cogroup(group_by_destination(shared_anchors, n_shards))
        .applyInArrow(
            lambda shard, anchors: _partition_passages(
                shard, anchors, windows, n_shards, n_blocks
            ),
            "destination long, doc_id array<long>, text_hash array<long>, start array<int>,"
            " salted array<boolean>, passage array<binary>",
        )
    )
    matches, metrics = materialize_with_metrics(
        group_by_destination(passages, n_blocks).applyInArrow(
            lambda block: _search_block(
                pa.table(unpack_records(block)), windows, search_fn
            ),
            _MATCHES_SCHEMA,
        ),
        undecided=count("passage"),
    )
    spans = matches.filter(matches.passage.isNull())
    if metrics["undecided"]:
        n_final_blocks = compute_num_chunks(
            metrics["undecided"], partition_config.block_passages
        )
        unresolved = matches.filter(matches.passage.isNotNull()).withColumns(
            {
                "salted": lit(False),
                "destination": pmod(xxhash64("passage"), n_final_blocks),
            }
        )
        spans = spans.union(
            group_by_destination(unresolved, n_final_blocks).applyInArrow(
                lambda block: _search_block(block, windows, search_fn), _MATCHES_SCHEMA
            )
        )
    return spans.select("doc_id", "text_hash", struct("start", "end").alias("span"))


class _ShardPassages:
    """A shard's passages as parallel arrays of row index, shard-wide offset, length and anchor."""

    def __init__(self, shard: pa.Table, windows: WindowConfig, buckets: int):
        self.texts = windows.symbols(shard["text"].combine_chunks())
        offsets = self.texts.offsets
        minimizers = _compute_minimizers(self.texts.codes(), windows)
        start_limits = np.maximum(offsets[1:] - windows.length + 1, offsets[:-1])
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        n_windows = np.diff(boundaries) * (boundaries[:-1] < start_limits[rows])
        # Periodic text can repeat one anchor indefinitely, so split runs at the usual maximum.
        max_windows = windows.length - windows.anchor_length + 1
        n_splits = -(-n_windows // max_windows)
        run_ids = lengths_to_segment_ids(n_splits)
        split_offsets = concat_ranges(0, n_splits) * max_windows
        self.rows = rows[run_ids]
        self.starts = boundaries[run_ids] + split_offsets
        self.lengths = (
            np.minimum(n_windows[run_ids] - split_offsets, max_windows)
            + windows.length
            - 1
        )
        anchors = arrays.mix_hashes(minimizers[self.starts]) % np.uint64(
            buckets << _TAG_BITS
        )
        self.anchors = anchors.view(np.int64)


def _compute_minimizers(codes: np.ndarray, windows: WindowConfig) -> np.ndarray:
    """Return the smallest hash of an `anchor_length` n-gram within each sliding window."""
    minimizers = np.empty(max(len(codes) - windows.length + 1, 0), np.uint64)
    ngrams_per_window = windows.length - windows.anchor_length + 1
    for start in range(0, len(minimizers), _SYMBOLS_IN_CACHE):
        chunk = codes[start : start + _SYMBOLS_IN_CACHE + windows.length - 1]
        hashes = arrays.hash_ngrams(chunk, windows.anchor_length)
        n_covered = 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        minimizers[start : start + _SYMBOLS_IN_CACHE] = hashes
    return minimizers


def _count_anchors_by_shard(
    windows: WindowConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial anchor counts per shard. Counts are additive, so a shard may span batches."""
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["destination"].to_numpy())) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield from _count_anchors(
                pa.table(batch[start:stop]), windows, buckets
            ).to_batches()


def _count_anchors(shard: pa.Table, windows: WindowConfig, buckets: int) -> pa.Table:
    """Return a shard's distinct anchors with their passage counts and text counts (capped at 2)."""
    passages = _ShardPassages(shard, windows, buckets)
    anchors, inverse, counts = np.unique(
        passages.anchors, return_inverse=True, return_counts=True
    )
    first_rows = arrays.min_per_group(passages.rows, inverse, len(anchors))
    text_counts = np.ones(len(anchors), np.int8)
    text_counts[inverse[passages.rows != first_rows[inverse]]] = 2
    tags = anchors.astype(np.int32)
    counts = counts.astype(np.int32)
    packed = pack_by_destination(
        anchors >> _TAG_BITS, tag=tags, passages=counts, texts=text_counts
    )
    return packed.append_column(
        "shard", pa.repeat(shard["destination"][0], len(packed))
    )


def _find_shared_anchors(bucket: pa.Table, passages_per_salt: int) -> pa.Table:
    """Return, per shard, the anchors found in multiple texts and their passage count there."""
    counts = {
        name: values.to_numpy() for name, values in unpack_records(bucket).items()
    }
    _, inverse = np.unique(counts["tag"], return_inverse=True)
    shared_idx = np.flatnonzero(np.bincount(inverse, counts["texts"])[inverse] > 1)
    shared_idx = shared_idx[np.argsort(counts["shard"][shared_idx], kind="stable")]
    tags = counts["tag"][shared_idx].view(np.uint32).astype(np.int64)
    n_salts = np.ceil(
        np.bincount(inverse, counts["passages"]) / passages_per_salt
    ).astype(np.int32)
    shard_ids = counts["shard"][shared_idx]
    passage_counts = counts["passages"][shared_idx]
    anchors = bucket["destination"][0].as_py() << _TAG_BITS | tags
    totals = np.bincount(
        np.unique(shard_ids, return_inverse=True)[1], passage_counts
    ).astype(np.int64)
    packed = pack_by_destination(
        shard_ids, anchor=anchors, salts=n_salts[inverse[shared_idx]]
    )
    return packed.append_column("passages", pa.array(totals))


def _partition_passages(
    shard: pa.Table,
    shared_anchors: pa.Table,
    windows: WindowConfig,
    buckets: int,
    n_blocks: int,
) -> pa.Table:
    """Select a shard's passages that have a shared anchor and pack them by destination block."""
    passages = _ShardPassages(shard, windows, buckets)
    shared_anchors = unpack_records(shared_anchors)
    n_salts = shared_anchors["salts"].take(
        pc.index_in(passages.anchors, shared_anchors["anchor"])
    )
    n_salts = n_salts.fill_null(0).to_numpy()
    selected = np.flatnonzero(n_salts)
    doc_ids = shard["doc_id"].to_numpy()
    text_hashes = shard["text_hash"].to_numpy()
    local_starts = passages.starts - passages.texts.offsets[passages.rows]
    salt = (text_hashes[passages.rows[selected]] + local_starts[selected]) % n_salts[
        selected
    ]
    destinations = (passages.anchors[selected] + salt) % n_blocks
    order = np.argsort(destinations)
    selected, destinations = selected[order], destinations[order]

    def pack_chunk(chunk: slice) -> pa.Table:
        rows, starts, lengths = (
            column[selected[chunk]]
            for column in (passages.rows, passages.starts, passages.lengths)
        )
        return pack_by_destination(
            destinations[chunk],
            doc_id=doc_ids[rows].astype(np.int64),
            text_hash=text_hashes[rows],
            start=local_starts[selected[chunk]].astype(np.int32),
            salted=n_salts[selected[chunk]] > 1,
            passage=passages.texts.spell(concat_ranges(starts, lengths), lengths).cast(
                pa.binary()
            ),
        )

    chunks = list(
        arrays.iter_bounded_slices(passages.lengths[selected], _SYMBOLS_AT_ONCE)
    )
    return pa.concat_tables(map(pack_chunk, chunks or [slice(0)]))


def _search_block(
    block: pa.Table, windows: WindowConfig, search_fn: SearchFunction
) -> pa.Table:
    """Return a block's duplicate spans, plus unresolved windows with their text in `passage`."""
    passages = block["passage"].combine_chunks()
    is_repeated = search_fn(passages, block["doc_id"].to_numpy(), windows.length)
    texts = windows.symbols(passages)
    n_windows = np.diff(texts.offsets) - windows.length + 1
    rows = lengths_to_segment_ids(n_windows)
    local_starts = concat_ranges(0, n_windows)
    starts = (block["start"].to_numpy()[rows] + local_starts).astype(np.int32)

    def build_spans(first: np.ndarray, last: np.ndarray, passage: pa.Array) -> pa.Table:
        keys = {name: block[name].take(rows[first]) for name in ("doc_id", "text_hash")}
        bounds = {"start": starts[first], "end": starts[last] + windows.length}
        return pa.table(keys | bounds | {"passage": passage.cast(pa.binary())})

    continues_run = is_repeated & np.roll(is_repeated, 1) & (local_starts > 0)
    run_starts = np.flatnonzero(is_repeated & ~continues_run)
    run_ends = np.flatnonzero(is_repeated & ~np.roll(continues_run, -1))
    unresolved = np.flatnonzero(~is_repeated & block["salted"].to_numpy()[rows])
    lengths = np.full(len(unresolved), windows.length)
    positions = concat_ranges(
        texts.offsets[rows[unresolved]] + local_starts[unresolved], lengths
    )
    return pa.concat_tables(
        [
            build_spans(run_starts, run_ends, pa.nulls(len(run_starts))),
            build_spans(unresolved, unresolved, texts.spell(positions, lengths)),
        ]
    )


def _remove_spans(
    windows: WindowConfig, text: pa.Array, spans: pa.ListArray
) -> pa.Array:
    """Return each text's length, its merged spans, and the text with those spans removed."""
    texts = windows.symbols(text)
    lengths, rows = np.diff(texts.offsets), pc.list_parent_indices(spans).to_numpy()
    starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
    ends = np.minimum(ends, lengths[rows])
    # Pad each text by one position so that spans never merge across texts.
    padded_offsets = lengths_to_offsets(lengths + 1)
    fits_window = ends - starts >= windows.length
    starts, ends = (
        np.sort((padded_offsets[rows] + bound)[fits_window]) for bound in (starts, ends)
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = np.append(starts[:1], starts[gaps + 1]), np.append(
        ends[gaps], ends[-1:]
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = lengths_to_segment_ids(np.diff(span_offsets))

    kept_starts = np.append(0, ends - rows)
    kept_ends = np.append(starts - rows, texts.offsets[-1])
    kept_lengths = lengths - arrays.segment_sum(ends - starts, span_offsets, np.int64)
    merged_spans = struct_array(
        start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
    )
    return struct_array(
        length=lengths,
        spans=arrays.to_list_array(merged_spans, span_offsets),
        kept=texts.spell(
            concat_ranges(kept_starts, kept_ends - kept_starts), kept_lengths
        ),
    )
