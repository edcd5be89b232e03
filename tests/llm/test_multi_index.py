import math

import numpy as np
import pytest

from conferente.llm import queries
from conferente.llm.multi_index import MultiIndex, Quantizer, find_nearest_neighbours
from conferente.runtime.frames import literal_frame
from tests.llm.corpora import read_stored_rows, to_tuples


def make_vectors_df(spark, rows):
    df = literal_frame(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'extra' AS cell", "'extra' AS score")


def rank_by_cosine_similarity(rows):
    """Yield each query id with all other rows as `(id, cosine similarity)`, nearest first."""
    ids = np.array([i for i, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query in np.flatnonzero(ids % 50 == 0):
        scores = (matrix * matrix[query]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        yield ids[query], [(ids[row], scores[row]) for row in order if row != query]


def test_recall_and_exact_scores(spark, small_dir):
    expected = dict(
        rank_by_cosine_similarity(
            read_stored_rows(small_dir, "embeddings", ("vec_id", "embedding"))
        )
    )
    result = queries.embedding_neighbours(spark, small_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = to_tuples(result)
    assert sorted(row[:2] for row in actual) == [
        (q, r) for q in sorted(expected) for r in range(1, 6)
    ]
    assert all(
        score == pytest.approx(dict(expected[q])[i], abs=1e-14)
        for q, _, i, score in actual
    )
    assert np.mean([i in dict(expected[q][:5]) for q, _, i, _ in actual]) >= 0.9


def test_clustered_data_needs_low_search_depth_and_skewed_cell_is_fully_scanned(
    spark, like_a_cluster
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 9))[rng.integers(40, size=3000)]
    matrix += 0.1 * rng.normal(size=matrix.shape)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = make_vectors_df(spark, rows).select("vec_id", "embedding")
    index = MultiIndex(vectors, 3000, 500, block_size=16)
    query_vectors = vectors.filter("vec_id % 50 = 0")
    depth = index.depth_for(0.95, query_vectors, 5, sample_size=40)
    assert depth < 300
    actual = {
        (q, rank): i
        for q, rank, i, *_ in to_tuples(index.search(query_vectors, 5, depth))
    }
    expected = {
        (q, rank): i
        for q, neighbours in rank_by_cosine_similarity(rows)
        for rank, (i, _) in enumerate(neighbours[:5], 1)
    }
    assert [actual[150, rank] for rank in range(1, 6)] == [0, 3, 6, 9, 12]
    pairs = [{(q, i) for (q, _), i in ranked.items()} for ranked in (actual, expected)]
    assert len(pairs[0] & pairs[1]) >= 0.9 * len(expected)


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    quantizer = Quantizer.fit(rng.normal(size=(200, 6)), 7)
    vector = rng.normal(size=6)
    centroids = [
        np.append(a, b) for a in quantizer.codebooks[0] for b in quantizer.codebooks[1]
    ]
    distances = np.linalg.norm(centroids - vector / np.linalg.norm(vector), axis=1)
    assert list(quantizer.traverse(vector)) == np.argsort(distances).tolist()


def test_invalid_vectors_are_ignored(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0])]
    rows += [
        (1, [0.0, -2.0]),
        (None, [1.0, 0.0]),
        *((50 * n, v) for n, v in enumerate(invalid, 1)),
    ]
    vectors = make_vectors_df(spark, rows)
    result = find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
    assert sorted(to_tuples(result)) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 0.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0, 2.0]), (2, [2.0, 1.0])]])
def test_result_is_empty_without_vectors_candidates_or_queries(spark, rows):
    vectors = make_vectors_df(spark, rows)
    result = find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and not result.collect()
    )
