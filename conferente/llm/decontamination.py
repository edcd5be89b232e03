"""Benchmark decontamination by approximate matching, using q-gram filtering and banded alignment.

Texts are case-folded, and each run of non-alphanumeric characters becomes one space. Every
fixed-length substring of a benchmark item is a probe. An item has leaked into a document if some
substring of the document is within the edit budget of one of its probes.

By the q-gram lemma, a probe of length n that aligns with k edits shares at least n + 1 - q(k + 1)
q-grams with the text, on k + 1 adjacent diagonals. Each item's q-grams are indexed once, and shared
q-grams are counted in a sliding window along each band of diagonals. Probes that meet this bound,
and the bound for grams half as long, are verified by banded alignment. The filters produce no false
negatives. The benchmark is broadcast in blocks, so the search does not shuffle the documents.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    md5,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from conferente.llm.arrays import (
    hash_ngrams,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_bounded_slices,
)
from conferente.llm.batches import broadcast, chunked_udf, struct_array
from conferente.llm.tables import compute_num_chunks, materialize_with_metrics
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize

# The index for a block of this size takes about 150 MB in each Python worker.
BLOCK_CHARACTERS = 2 * 2**20
_LEAKS_SCHEMA = "array<struct<item_id: long, edits: int, coverage: double>>"
# Batch sizes for q-gram hits, candidate region characters and alignments, respectively.
_WORK_AT_ONCE = 2**17
_CHARS_PER_BATCH = 2**16
_ALIGNMENTS_PER_BATCH = 2**12
# A hit is packed into one integer: the item in the high bits, the diagonal in this many low bits.
_DIAGONAL_BITS = 36
_SPACE, _GAP = ord(" "), 0


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection, measured in characters of normalized text.

    A probe of `probe_length` starts at every offset of an item. A shorter item is used as a single
    probe, and items below `min_length` are ignored because they would match by chance.
    `error_rate` is the number of edits allowed per probe character.
    """

    probe_length: int = 80
    min_length: int = 24
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not 1 < self.q <= self.min_length <= self.probe_length:
            raise ValueError("need 1 < q <= min_length <= probe_length")

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edits for a probe, capped so that at least one q-gram stays intact."""
        return np.minimum(
            np.floor(length * self.error_rate), length // self.q - 1
        ).astype(int)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return each `document` as a struct, with its `leaks` from a benchmark of `item_id` and `text`.

    Each leak has the `item_id`, the minimum `edits` over its matching probes, and `coverage`, the
    fraction of the item's probes that match. Null texts match nothing, and duplicate items count
    once. The documents are scanned once per benchmark block.
    """
    items, metrics = materialize_with_metrics(
        benchmark.select("item_id", "text").dropna(subset="text").distinct(),
        characters=F.sum(F.length("text")),
    )
    n_blocks = compute_num_chunks(metrics["characters"], block_characters)

    def find_leaks(block: int) -> Column:
        block_items = items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        return _find_block_leaks(col("text"), block_items, matching)

    digest = md5("text").alias("digest")
    result_df = docs.select(
        struct("*").alias("document"), digest, find_leaks(0).alias("leaks")
    )
    if n_blocks > 1:
        # Materialize rows only for texts with a leak, so no pass writes a copy of the corpus.
        block_dfs = (
            docs.select(digest, explode(find_leaks(block)))
            for block in range(1, n_blocks)
        )
        leaks_df = union_all(map(materialize, block_dfs)).toDF("digest", "leak")
        extra_leaks_df = materialize(
            leaks_df.groupBy("digest").agg(collect_set("leak").alias("further"))
        )
        result_df = result_df.join(extra_leaks_df, "digest", "left")
        result_df = result_df.withColumn(
            "leaks", concat("leaks", coalesce("further", array()))
        )
    return result_df.select("document", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents with no benchmark leaks, preserving all their columns."""
    return (
        with_leaks(docs, benchmark, matching)
        .filter(size("leaks") == 0)
        .select("document.*")
    )


def _find_block_leaks(text: Column, block: DataFrame, matching: MatchConfig) -> Column:
    probe_index = broadcast(block.sparkSession, _ProbeIndex(block.toArrow(), matching))
    return chunked_udf(
        lambda texts: probe_index.value.search(texts), _LEAKS_SCHEMA, 2**17
    )(text)


class _CandidateRegions(NamedTuple):
    """Runs of an item's probes in one band, with item (`starts`) and text (`places`) offsets."""

    items: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    n_probes: np.ndarray


class _ProbeIndex:
    """An inverted index from hashed q-grams to their positions in a block of benchmark items.

    A probe is identified by its start offset in the items' concatenated code points.
    """

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._q = matching.q
        self._longest = matching.probe_length
        self._most_edits = int(matching.edit_budget(matching.probe_length))
        # Diagonals that an alignment found in a band can reach, relative to the band's first one.
        self._reach = np.arange(-self._most_edits, 2 * self._most_edits + 1)
        self._is_kept = np.char.isalnum(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )
        self._item_ids = items["item_id"].combine_chunks()

        self._letters, self._starts, item_lengths = self._normalize(
            items["text"].combine_chunks()
        )
        is_indexed = item_lengths >= matching.min_length
        self._lengths = np.minimum(item_lengths, matching.probe_length)
        self._n_probes = (item_lengths - self._lengths + 1) * is_indexed
        self._budgets = matching.edit_budget(self._lengths)
        self._thresholds = self._lengths + 1 - self._q * (self._budgets + 1)
        self._fewest_hits = self._thresholds.min(
            where=is_indexed, initial=self._longest
        )

        n_grams = (item_lengths - self._q + 1) * is_indexed
        gram_starts = concat_ranges(self._starts, n_grams)
        self._slot_bits = int(8 * n_grams.sum() + 1).bit_length()
        slots = self._slots(self._letters)[gram_starts]
        # Adding a text position to a posting gives a packed hit: the item and a positive diagonal.
        postings = (
            (lengths_to_segment_ids(n_grams) << _DIAGONAL_BITS)
            + len(self._letters)
            - gram_starts
        )
        self._postings = postings[np.argsort(slots)]
        slot_sizes = np.bincount(slots, minlength=2**self._slot_bits)
        self._slot_offsets = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        code_points, starts, _ = self._normalize(texts)
        matches = [np.empty((4, 0), np.int64)]
        for regions in self._promising_regions(code_points):
            for items, probes, edits, ends in self._verify(code_points, regions):
                rows = (
                    np.searchsorted(starts, ends - self._lengths[items] // 2, "right")
                    - 1
                )
                dedup_keys = (rows * len(self._letters) + probes) * (
                    self._most_edits + 1
                ) + edits
                _, unique_indices = np.unique(dedup_keys, return_index=True)
                matches.append(
                    np.stack([rows, items, probes, edits])[:, unique_indices]
                )
        return self._summarize(len(texts), *np.ascontiguousarray(np.hstack(matches)))

    def _normalize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized code points, starts and lengths, padded so no band spans two texts."""
        strings = texts.fill_null("").to_numpy(zero_copy_only=False)
        casefolded = [f"{text.casefold()} " for text in strings]
        code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.uint32)
        is_alnum = self._is_kept.take(code_points)
        keep_indices = np.flatnonzero(is_alnum | np.roll(is_alnum, 1))
        code_points = np.maximum(code_points * is_alnum, _SPACE).take(keep_indices)
        offsets = np.searchsorted(
            keep_indices, lengths_to_offsets(list(map(len, casefolded)))
        )
        # Exclude the trailing space that every non-empty text now has.
        lengths = np.maximum(np.diff(offsets) - 1, 0)
        padding = np.full(self._longest + 3 * self._most_edits + 1, _GAP, np.uint32)
        spans = zip(offsets.tolist(), lengths.tolist(), strict=False)
        parts = (
            part
            for start, length in spans
            for part in (code_points[start : start + length], padding)
        )
        starts = len(padding) + lengths_to_offsets(lengths + len(padding))[:-1]
        return np.concatenate([padding, *parts]), starts, lengths

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only increase hit counts, so no match is lost."""
        return (
            hash_ngrams(code_points, self._q) >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)

    def _promising_regions(
        self, code_points: np.ndarray
    ) -> Iterator[_CandidateRegions]:
        """Yield batches of candidate probes that share enough q-grams with a band of the texts."""
        slots = self._slots(code_points)
        posting_starts = self._slot_offsets.take(slots)
        counts = self._slot_offsets[1:].take(slots) - posting_starts
        positions = np.flatnonzero((counts > 0) & (code_points[: len(counts)] != _GAP))
        posting_starts = posting_starts.take(positions)
        counts = counts.take(positions)
        for chunk in iter_bounded_slices(counts, _WORK_AT_ONCE):
            chunk = slice(
                chunk.start, chunk.stop + self._longest + self._most_edits + 1
            )
            text_positions = np.repeat(positions[chunk], counts[chunk])
            hits = (
                self._postings.take(concat_ranges(posting_starts[chunk], counts[chunk]))
                + text_positions
            )
            order = np.argsort(hits)
            regions = self._slide(hits.take(order), text_positions.take(order))
            for batch in iter_bounded_slices(
                regions.n_probes + self._longest, _CHARS_PER_BATCH
            ):
                yield _CandidateRegions(*(values[batch] for values in regions))

    def _bands(self, hits: np.ndarray) -> np.ndarray:
        """Find bands with enough hits, by item and first diagonal, rounded down to merge neighbours."""
        width = self._most_edits + 1
        # A band has at least t hits if the hit t - 1 positions after its first is still inside it.
        lookahead = hits[self._fewest_hits - 1 :]
        first = np.flatnonzero(lookahead - hits[: len(lookahead)] < width)
        last = first + self._thresholds[hits[first] >> _DIAGONAL_BITS] - 1
        meets_threshold = (last < len(hits)) & (
            hits.take(last, mode="clip") - hits[first] < width
        )
        return np.unique(hits[first[meets_threshold]] // width) * width

    def _slide(self, hits: np.ndarray, text_positions: np.ndarray) -> _CandidateRegions:
        """Slide a window along each band to find the probes containing enough of the sorted hits."""
        bands = self._bands(hits)
        band_starts = np.searchsorted(hits, bands)
        band_sizes = (
            np.searchsorted(hits, bands + self._reach[-1], "right") - band_starts
        )
        hit_indices = concat_ranges(band_starts, band_sizes)
        gram_starts = (
            text_positions[hit_indices]
            + len(self._letters)
            - hits[hit_indices] % 2**_DIAGONAL_BITS
        )
        keys = np.sort(
            (lengths_to_segment_ids(band_sizes) << _DIAGONAL_BITS) + gram_starts
        )
        band_ids, gram_starts = np.divmod(keys, 2**_DIAGONAL_BITS)
        items, diagonals = np.divmod(bands[band_ids], 2**_DIAGONAL_BITS)

        # Probes `low` to `high` contain a hit and the next t - 1. Both bounds are non-decreasing.
        last_hit = np.arange(len(keys)) + self._thresholds[items] - 1
        slack = (
            self._lengths[items] - self._q - (keys.take(last_hit, mode="clip") - keys)
        )
        low = np.maximum(gram_starts - slack, self._starts[items])
        high = np.minimum(gram_starts, self._starts[items] + self._n_probes[items] - 1)
        valid = np.flatnonzero((last_hit < len(keys)) & (low <= high))
        is_run_start = np.ones(len(valid), bool)
        is_run_start[1:] = (np.diff(band_ids[valid]) > 0) | (
            low[valid[1:]] > high[valid[:-1]] + 1
        )
        run_starts = valid[is_run_start]
        run_ends = valid[np.roll(is_run_start, -1)]
        text_positions = low[run_starts] + diagonals[run_starts] - len(self._letters)
        return _CandidateRegions(
            items[run_starts],
            low[run_starts],
            text_positions,
            high[run_ends] - low[run_starts] + 1,
        )

    def _verify(
        self, code_points: np.ndarray, regions: _CandidateRegions
    ) -> Iterator[np.ndarray]:
        """Yield the item, probe, edit count and text end offset of each candidate that aligns.

        A single shared phrase makes all the surrounding probes candidates. The bound for shorter
        grams filters out nearly all of them, using one character comparison pass per region.
        """
        sizes = regions.n_probes + self._lengths[regions.items] - 1
        item_positions = concat_ranges(regions.starts, sizes)
        text_positions = concat_ranges(regions.places, sizes)
        item_chars = self._letters.take(item_positions)
        min_positions = text_positions + self._reach[0]
        is_match = np.stack(
            [
                code_points[d:].take(min_positions) == item_chars
                for d in range(len(self._reach))
            ]
        )
        short_q = self._q // 2
        cumulative_hits = lengths_to_offsets(
            _find_true_runs(is_match, short_q).any(axis=0)
        )

        candidates = concat_ranges(lengths_to_offsets(sizes)[:-1], regions.n_probes)
        items = np.repeat(regions.items, regions.n_probes)
        n_grams = self._lengths[items] - short_q + 1
        meets_threshold = (
            cumulative_hits[candidates + n_grams] - cumulative_hits[candidates]
            >= n_grams - short_q * self._budgets[items]
        )
        candidates = candidates[meets_threshold]
        items = items[meets_threshold]
        if not len(candidates):
            return

        # Fast path: exact matches need no alignment.
        full_matches = _find_true_runs(
            np.pad(is_match, ((0, 0), (0, self._longest))), self._longest
        )[:, candidates]
        is_exact = full_matches.any(axis=0) & (self._lengths[items] == self._longest)
        ends = (
            text_positions[candidates]
            + self._reach[full_matches.argmax(axis=0)]
            + self._longest
        )
        yield np.stack(
            [items, item_positions[candidates], np.zeros_like(candidates), ends]
        )[:, is_exact]
        to_align = np.stack(
            [items, item_positions[candidates], text_positions[candidates]]
        )[:, ~is_exact]
        for start in range(0, to_align.shape[1], _ALIGNMENTS_PER_BATCH):
            yield self._align(
                code_points, *to_align[:, start : start + _ALIGNMENTS_PER_BATCH]
            )

    def _align(
        self,
        code_points: np.ndarray,
        items: np.ndarray,
        probes: np.ndarray,
        text_positions: np.ndarray,
    ) -> np.ndarray:
        """Return the item, probe, edit count and text end offset of each band's best alignment.

        `cost[d, b]` is the minimum edit distance for the current probe prefix, starting anywhere in
        band `b` and ending on its diagonal `d`. Bands that exceed the edit budget are pruned.
        """
        diagonals = text_positions + self._reach[:, None]
        cost = np.zeros(diagonals.shape, np.int16)
        alignments = [np.empty((4, 0), np.int64)]
        for prefix_len in range(1, self._longest + 1):
            deletion_cost = cost[1:] + 1
            cost += code_points[prefix_len - 1 :].take(diagonals) != self._letters[
                prefix_len - 1 :
            ].take(probes)
            np.minimum(cost[:-1], deletion_cost, out=cost[:-1])
            for n_inserts in (
                2**power for power in range(self._most_edits.bit_length())
            ):
                np.minimum(
                    cost[n_inserts:],
                    cost[:-n_inserts] + n_inserts,
                    out=cost[n_inserts:],
                )
            edits = cost.min(axis=0)
            is_active, is_complete = (
                edits <= self._budgets[items],
                self._lengths[items] == prefix_len,
            )
            if (is_match := is_active & is_complete).any():
                ends = (
                    diagonals[0, is_match]
                    + cost[:, is_match].argmin(axis=0)
                    + prefix_len
                )
                alignments.append(
                    np.stack([items[is_match], probes[is_match], edits[is_match], ends])
                )
            if not (is_active := is_active & ~is_complete).any():
                break
            if not is_active.all():
                items, probes, diagonals, cost = (
                    values.compress(is_active, -1)
                    for values in (items, probes, diagonals, cost)
                )
        return np.hstack(alignments)

    def _summarize(
        self,
        n_texts: int,
        rows: np.ndarray,
        items: np.ndarray,
        probes: np.ndarray,
        edits: np.ndarray,
    ) -> pa.Array:
        matches = pa.table(dict(row=rows, item=items, probe=probes, edits=edits))
        grouped = matches.group_by(["row", "item"], use_threads=False)
        leaks = grouped.aggregate(
            [("edits", "min"), ("probe", "count_distinct")]
        ).sort_by("row")
        items = leaks["item"].to_numpy()
        values = struct_array(
            item_id=self._item_ids.take(items),
            edits=leaks["edits_min"].to_numpy().astype(np.int32),
            coverage=leaks["probe_count_distinct"].to_numpy() / self._n_probes[items],
        )
        return to_list_array(
            values, np.searchsorted(leaks["row"].to_numpy(), np.arange(n_texts + 1))
        )


def _find_true_runs(mask: np.ndarray, length: int) -> np.ndarray:
    """Flag the columns that start `length` consecutive true values, in O(log(length)) passes."""
    run_length = 1
    while run_length < length:
        step = min(run_length, length - run_length)
        mask = mask[:, :-step] & mask[:, step:]
        run_length = run_length + step
    return mask
