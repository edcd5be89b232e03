"""Near-duplicate detection using SimHash fingerprints and an exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared by taking the XOR
and popcount of every pair, and are skipped if their popcounts differ by more than the radius.

This pruning halves the work, but it remains quadratic. The 64 bits are therefore also split into
radius + 1 bands, and fingerprints within the radius must match exactly on at least one. Each band
value is hashed to a bucket (a "zone"), and tiles are built per zone. No matches are missed, and the
number of zones scales with the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    isnull,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from conferente.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from conferente.llm.batches import chunked_udf
from conferente.llm.tables import (
    compute_num_chunks,
    compute_num_tasks,
    materialize_with_metrics,
)
from conferente.llm.words import hash_strings, split_words
from conferente.operators.graph import connected_components
from conferente.runtime.scratch import materialize

# The pairwise XOR matrix for two tiles of this size takes 8 MB.
TILE_SIZE = 1024
ZONE_SIZE = 4096
_TILES_PER_LANE = 16
_FINGERPRINTS_PER_TASK = 250_000
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long, with the bits set in over half of the shingle hashes.

    ASCII letters are lowercased, and each shingle's words are joined by spaces and hashed with
    XXH64. Text shorter than `shingle_words` is a single shingle. Null or wordless text gives zero.
    """
    return chunked_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    zone_size: int = ZONE_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first`.

    Rows are connected when their fingerprints are within Hamming distance `radius`. `component_id`
    is the smallest `doc_id` in the connected component, and `is_first` marks that document and any
    rows with the same id and text. Null ids sort last, and ties are broken by text hash.
    """
    fingerprinted = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            simhash(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    fingerprints, metrics = materialize_with_metrics(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    edges = _find_near_duplicate_edges(
        fingerprints, metrics["rows"], radius, zone_size, tile_size
    )
    components = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(fingerprints, "fingerprint")
    )
    representatives = materialize(
        components.groupBy("component").agg(F.min("own").alias("first"))
    )
    groups = materialize(
        fingerprints.join(
            components.join(representatives, "component").drop("own"),
            "fingerprint",
            "left",
        ).select("fingerprint", coalesce("first", "own").alias("first"))
    )
    return fingerprinted.join(groups, "fingerprint").select(
        *fingerprinted.columns,
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    If several rows share the first id and text, ties are broken by their columns cast to a string.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)

    def build_join_key(text_hash: Column) -> Column:
        return concat_ws(":", "doc_id", text_hash).alias("key")

    representative_keys = groups.filter("is_first").select(
        build_join_key(groups.text_hash)
    )
    keyed = docs.select(struct("*").alias("document"), build_join_key(xxhash64("text")))
    dedup_window = Window.partitionBy("key").orderBy(
        col("document").dropFields("text").cast("string")
    )
    deduped = keyed.withColumn("repeat", row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return deduped.join(materialize(representative_keys), "key", "left_semi").select(
        "document.*"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    row_ids = lengths_to_segment_ids(n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        lengths = widths[row_ids[batch]]
        shingles = to_list_array(
            words.take(concat_ranges(starts[batch], lengths)),
            lengths_to_offsets(lengths),
        )
        hashes = hash_strings(pc.binary_join(shingles, " "))
        # Sum four 16-bit counters per uint64. Batches are small enough that none can overflow.
        bits = np.unpackbits(hashes.view(np.uint8)).astype(np.uint16).view(np.uint64)
        batch_rows, row_starts = np.unique(row_ids[batch], return_index=True)
        bit_counts[batch_rows] += np.add.reduceat(
            bits.reshape(-1, 16), row_starts
        ).view(np.uint16)
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64))


def _find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, radius: int, zone_size: int, tile_size: int
) -> DataFrame:
    """Return enough (`src`, `dst`) edges to connect all fingerprints that are within the radius."""
    tiles = _build_tiles(
        fingerprints, compute_num_chunks(count, zone_size), radius + 1, tile_size
    )
    tile_id = struct("ones", "part")
    join_keys = ["zone", "ones", "lane"]
    # Join in lanes of a few right-side tiles each to spread a skewed zone across multiple tasks.
    right = tiles.select(
        "zone", "ones", floor(tiles.part / _TILES_PER_LANE), tile_id, "members"
    )
    right = right.toDF(*join_keys, "right_place", "right")
    candidate_popcounts = explode(sequence(col("ones"), col("ones") + radius))
    tile_pairs = (
        tiles.select("zone", candidate_popcounts, tile_id, "members")
        .toDF("zone", "ones", "left_place", "left")
        .join(materialize(right.select(*join_keys).distinct()), ["zone", "ones"])
        .repartition(
            compute_num_tasks(fingerprints, count, _FINGERPRINTS_PER_TASK), *join_keys
        )
        .join(right, join_keys)
        .filter("left_place <= right_place")
        .select("left", "right")
    )
    return tile_pairs.mapInArrow(partial(_compare_tiles, radius), "src long, dst long")


def _build_tiles(
    fingerprints: DataFrame, n_zones: int, n_bands: int, tile_size: int
) -> DataFrame:
    """Group fingerprints into `members` by `zone` and popcount (`ones`), split by `part` to size."""
    fingerprint = col("fingerprint")
    band_bounds = pairwise(64 * band // n_bands for band in range(n_bands + 1))
    band_values = (
        shiftrightunsigned(shiftleft(fingerprint, start), 64 - end + start)
        for start, end in band_bounds
    )
    zone_ids = (
        pmod(xxhash64(value), n_zones) * n_bands + band
        for band, value in enumerate(band_values)
    )
    bucketed = fingerprints.select(
        fingerprint,
        explode(array(*zone_ids)).alias("zone"),
        bit_count(fingerprint).alias("ones"),
    )
    tile_counts = bucketed.groupBy("zone", "ones").agg(
        ceil(F.count("*") / tile_size).alias("parts")
    )
    return materialize(
        bucketed.join(materialize(tile_counts), ["zone", "ones"])
        .groupBy("zone", "ones", pmod(xxhash64(fingerprint), "parts").alias("part"))
        .agg(collect_list(fingerprint).alias("members"))
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for tile_pair in zip(batch["left"], batch["right"], strict=True):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            within_radius = (
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
            is_distinct = left[rows] != right[columns]
            if is_distinct.any():
                edges.append(
                    _reduce_to_star_edges(
                        left[rows[is_distinct]], right[columns[is_distinct]]
                    )
                )
        if edges:
            yield pa.record_batch(
                list(_reduce_to_star_edges(*np.hstack(edges))), names=["src", "dst"]
            )


def _reduce_to_star_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce edges to at most one outgoing edge per node, preserving the connected components."""
    nodes, edges = np.unique([src, dst], return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[np.stack([leaves, roots[leaves]])]
