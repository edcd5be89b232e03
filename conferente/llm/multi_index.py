"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of centroids identifies
the vector's cell. A query uses a heap to probe cells in order of the summed distances of its two
halves, until the number of candidates reaches the search depth. The candidates are then reranked
by exact cosine similarity.

Entries are ordered by cell and partitioned into equal-sized blocks, so a skewed cell spans many
blocks and is still searched in full. Queries are shuffled to the blocks that contain their cells.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from conferente.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from conferente.llm.batches import broadcast
from conferente.llm.tables import compute_num_tasks, materialize_with_metrics
from conferente.operators.ordering import top_n_per_group
from conferente.runtime.scratch import materialize

# The number of cells is at most the square of this value, which bounds the table of cell sizes.
MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 8
_KMEANS_ITERATIONS = 12
_VECTORS_PER_BATCH = 2048
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer with one codebook for each half of a unit vector."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, centroids: int) -> "Quantizer":
        """Cluster each half with k-means, using the first vectors as the initial centroids."""
        return cls(
            tuple(
                _fit_kmeans(half, centroids) for half in _normalize_and_split(vectors)
            )
        )

    @property
    def centroids(self) -> int:
        return len(self.codebooks[0])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, which encodes its pair of nearest centroids."""
        first_codes, second_codes = map(
            _assign_nearest_centroids, _normalize_and_split(vectors), self.codebooks
        )
        return first_codes * self.centroids + second_codes

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds the next cell of each started row."""
        first_dists, second_dists = (
            d[0]
            for d in map(
                _centroid_distances, _normalize_and_split(vector[None]), self.codebooks
            )
        )
        rows, columns = (
            np.argsort(d, kind="stable").tolist() for d in (first_dists, second_dists)
        )
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        size = len(rows)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * size + columns[j]
            if j == 0 and i + 1 < size:
                heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))
            if j + 1 < size:
                heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))


@dataclass(frozen=True)
class _CellDirectory:
    """Maps each cell to the offset range of its entries."""

    quantizer: Quantizer
    cell_offsets: np.ndarray
    block_size: int

    def visit(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells, nearest first, each with the number of entries visited before it."""
        n_visited = 0
        offsets = memoryview(self.cell_offsets)
        for cell in self.quantizer.traverse(vector):
            if size := offsets[cell + 1] - offsets[cell]:
                yield cell, n_visited
                n_visited += size


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and cosine `score` for each query's approximate top `k`.

    Both DataFrames need `vec_id` and `embedding` columns. The search depth is tuned on a sample of
    queries to reach `recall` relative to an exhaustive search. Ties are broken by the smaller id,
    and a query never matches its own id. Queries are deduplicated by id, keeping the smallest vector.

    Rows are ignored if their id is null, or if their vector is null, is all zeros, contains a null
    or non-finite value, or differs from the most common dimension.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts_df = valid_df.groupBy(
        F.size("embedding").alias("dimensions")
    ).count()
    most_common = dimension_counts_df.orderBy(desc("count"), "dimensions").first()
    if most_common is None:
        return _rank_top_k(
            vectors.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA), k
        ).drop("cell")
    has_expected_dimension = F.size("embedding") == most_common["dimensions"]
    index = MultiIndex(valid_df.filter(has_expected_dimension), most_common["count"])
    queries = _filter_valid_vectors(queries).filter(has_expected_dimension)
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    return index.search(queries, k, index.depth_for(recall, queries, k)).drop("cell")


class MultiIndex:
    """Inverted multi-index over `size` vectors, with codebooks fitted on `sample_size` of them."""

    def __init__(
        self,
        vectors: DataFrame,
        size: int,
        sample_size: int = 32_768,
        block_size: int = 4096,
    ):
        self.size, self._block_size = size, block_size
        spark = vectors.sparkSession
        sample = _to_scaled_matrix(
            _sample_vectors(vectors, size, sample_size).toArrow()["embedding"]
        )
        n_centroids = min(
            math.ceil((size / _ENTRIES_PER_CELL) ** 0.5), MAX_CENTROIDS, len(sample)
        )
        quantizer = Quantizer.fit(sample, n_centroids)
        quantizer_bc = broadcast(spark, quantizer)

        @arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantizer_bc.value.cells(_to_scaled_matrix(embeddings)))

        quantized_df = vectors.withColumn("cell", assign_cell("embedding"))
        quantized_df = materialize(
            quantized_df.withColumn("row", monotonically_increasing_id())
        )
        cell_counts = quantized_df.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(n_centroids**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"]
        directory = broadcast(
            spark, _CellDirectory(quantizer, lengths_to_offsets(cell_sizes), block_size)
        )

        @arrow_udf("long")
        def assign_block(cells: pa.Array, salts: pa.Array) -> pa.Array:
            offsets = directory.value.cell_offsets
            cells = cells.to_numpy()
            slots = offsets[cells] + salts.to_numpy() % (
                offsets[cells + 1] - offsets[cells]
            )
            return pa.array(slots // block_size)

        self._directory = directory
        self._entries = quantized_df.withColumn(
            "block", assign_block("cell", xxhash64("row"))
        )

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return each query's ranked top `k`, probing its nearest cells to cover `depth` entries."""
        probes, metrics = materialize_with_metrics(
            queries.repartition(
                compute_num_tasks(queries, queries.count(), _VECTORS_PER_BATCH),
                "vec_id",
            ).mapInArrow(
                partial(_select_probe_cells, self._directory, max(depth, k + 1)),
                "query_id long, query array<double>, block long, cells array<long>",
            )
        )
        # Replicate hot blocks and salt their queries so that every group fits in memory.
        replicas = ceil(count("*") / self._block_size).alias("copies")
        replicas = materialize(probes.groupBy("block").agg(replicas))
        probe_salt = "pmod(xxhash64(query_id), copies)"
        entry_salts = "explode(sequence(0, copies - 1))"
        n_tasks = compute_num_tasks(
            queries, max(metrics["rows"], self.size), 16 * self._block_size
        )
        probes, entries = (
            df.join(replicas.toDF("block", "copies"), "block")
            .withColumn("copy", expr(salt_expr))
            .repartition(n_tasks, "block", "copy")
            .groupBy("block", "copy")
            for df, salt_expr in ((probes, probe_salt), (self._entries, entry_salts))
        )
        candidates_df = probes.cogroup(entries).applyInArrow(
            lambda left, right: _rerank(left, right, k), _NEIGHBOURS_SCHEMA
        )
        return _rank_top_k(candidates_df, k)

    def depth_for(
        self, recall: float, queries: DataFrame, k: int, sample_size: int = 256
    ) -> int:
        """Estimate the search depth needed to reach `recall`, using a sample of the queries."""
        sample_df = materialize(queries.orderBy(xxhash64("vec_id")).limit(sample_size))
        ground_truth_df = self.search(sample_df, k, depth=self.size)
        true_cells_df = ground_truth_df.groupBy("query_id").agg(collect_list("cell"))
        targets_df = true_cells_df.toDF("vec_id", "cells").join(sample_df, "vec_id")
        depths = targets_df.mapInArrow(
            partial(_compute_probe_depths, self._directory), "depth long"
        ).toArrow()
        return (
            int(np.quantile(depths["depth"], recall, method="higher"))
            if len(depths)
            else 0
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda v: v != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _sample_vectors(vectors: DataFrame, size: int, sample_size: int) -> DataFrame:
    hash_bucket = pmod(xxhash64("vec_id"), lit(size))
    return (
        vectors.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_k_df.select(
        "query_id", top_k_df.position.alias("rank"), "vec_id", "score", "cell"
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two so that squaring can't overflow."""
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    values = values.reshape(len(embeddings), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / _l2_norms(vectors)[:, None], 2, axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's own squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(
        points, range(_VECTORS_PER_BATCH, len(points), _VECTORS_PER_BATCH)
    )
    return np.concatenate(
        [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=k)
        for means, values in zip(centroids.T, points.T, strict=True):
            np.divide(
                np.bincount(assignments, values, k),
                cluster_sizes,
                out=means,
                where=cluster_sizes > 0,
            )
    return centroids


def _select_probe_cells(
    directory: Broadcast, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and block, listing the cells to probe in that block."""
    offsets = directory.value.cell_offsets
    block_size = directory.value.block_size
    for batch in batches:
        for query_id, vector in zip(
            batch["vec_id"], _to_scaled_matrix(batch["embedding"]), strict=True
        ):
            visits = takewhile(
                lambda visit: visit[1] < depth, directory.value.visit(vector)
            )
            cells = np.sort([cell for cell, _ in visits])
            first_blocks = offsets[cells] // block_size
            n_blocks = (offsets[cells + 1] - 1) // block_size - first_blocks + 1
            blocks, counts = np.unique(
                concat_ranges(first_blocks, n_blocks), return_counts=True
            )
            yield pa.record_batch(
                {
                    "query_id": pa.repeat(query_id, len(blocks)),
                    "query": pa.repeat(pa.scalar(vector), len(blocks)),
                    "block": blocks,
                    "cells": to_list_array(
                        np.repeat(cells, n_blocks), lengths_to_offsets(counts)
                    ),
                }
            )


def _compute_probe_depths(
    directory: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum search depth at which each query probes each of its target cells."""
    for batch in batches:
        vectors = _to_scaled_matrix(batch["embedding"])
        for cells, vector in zip(batch["cells"].to_pylist(), vectors, strict=True):
            visits = (
                visit for visit in directory.value.visit(vector) if visit[0] in cells
            )
            entries_before = dict(islice(visits, len(set(cells))))
            yield pa.record_batch(
                {"depth": [entries_before[cell] + 1 for cell in cells]}
            )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` entries by exact cosine among its probed cells in one block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    entries = entries.sort_by("cell")
    vec_ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    if len(probes) and len(entries):
        vectors = _to_scaled_matrix(entries["embedding"])
        queries = _to_scaled_matrix(probes["query"])
        norms = _l2_norms(vectors)
        query_norms = _l2_norms(queries)
        for probe_index, probe_cells in enumerate(probes["cells"]):
            starts, ends = (
                cells.searchsorted(probe_cells.values, side)
                for side in ("left", "right")
            )
            rows = concat_ranges(starts, ends - starts)
            # Unlike matmul, einsum gives identical vectors identical scores regardless of position.
            dot_products = np.einsum(
                "ij,j->i", vectors.take(rows, axis=0), queries[probe_index]
            )
            scores = dot_products / (norms[rows] * query_norms[probe_index])
            candidates = np.flatnonzero(
                vec_ids[rows] != probes["query_id"][probe_index].as_py()
            )
            if len(candidates) > k:
                candidates = candidates[
                    scores[candidates] >= np.partition(scores[candidates], -k)[-k]
                ]
            top_k = candidates[
                np.lexsort((vec_ids[rows[candidates]], -scores[candidates]))[:k]
            ]
            results.append(
                (np.full(len(top_k), probe_index), rows[top_k], scores[top_k])
            )
    probe_indices, rows, scores = map(np.concatenate, zip(*results, strict=True))
    query_ids = probes["query_id"].take(probe_indices)
    return pa.table(
        dict(query_id=query_ids, vec_id=vec_ids[rows], score=scores, cell=cells[rows])
    )
