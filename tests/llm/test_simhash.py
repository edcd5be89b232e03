import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from conferente.llm import queries, simhash
from tests.llm.corpora import (
    ascii_lower_words,
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    read_stored_rows,
    to_tuples,
)
from tests.support.plans import get_physical_plan


def compute_simhash(text):
    words = ascii_lower_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius=3):
    """Map each fingerprint to its connected component id by comparing all pairs."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for current in members:
            neighbours = {
                other for other in unvisited if (current ^ other).bit_count() <= radius
            }
            unvisited -= neighbours
            members += neighbours
        components |= dict.fromkeys(members, members[0])
    return components


def assign_cluster_ids(rows, radius=3):
    components = brute_force_components([value for _, value in rows], radius)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(components[value])) for doc_id, value in rows
    ]


def test_fingerprints_and_components_match_reference(spark, corpus):
    rows = assign_cluster_ids(
        [(i, compute_simhash(text)) for i, text in read_stored_rows(corpus)]
    )
    expected = Counter(
        (doc_id, f"{value:016x}", cluster_id) for doc_id, value, cluster_id in rows
    )
    assert to_multiset(queries.simhash_dedup(spark, corpus)) == expected


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_small_tiles_and_many_zones_match_brute_force(
    spark, like_a_cluster, monkeypatch, radius
):
    rng = random.Random(radius)
    values = [0, 2**64 - 1]
    for _ in range(600):
        value = rng.choice(values[-20:]) if rng.random() < 0.9 else rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(0, 6))
        values.append(value ^ sum(1 << bit for bit in flipped_bits))
    monkeypatch.setattr(simhash, "_TILES_PER_LANE", 2)
    monkeypatch.setattr(simhash, "simhash", lambda text, _: text.cast("long"))
    docs = make_documents_df(
        spark, [(i, str(v - (v >> 63 << 64))) for i, v in enumerate(values)]
    )
    groups = simhash.find_near_duplicate_groups(
        docs, radius=radius, zone_size=100, tile_size=4
    )
    expected = assign_cluster_ids(list(enumerate(values)), radius)
    assert dict(to_tuples(groups.select("doc_id", "component_id"))) == {
        r[0]: r[2] for r in expected
    }


def test_long_text_does_not_overflow_bit_counters(spark):
    text = "the same three " * 30_000
    (value,) = (
        make_documents_df(spark, [(1, text)])
        .select(simhash.simhash(col("text")))
        .first()
    )
    assert value % 2**64 == compute_simhash(text)


def test_dedup_keeps_one_row_per_group_with_one_shuffle_per_side(spark, like_a_cluster):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and get_physical_plan(deduped_df).count("Exchange") == 2
    )
    groups = assign_cluster_ids(
        [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    )
    components = brute_force_components(value for _, value, _ in groups)
    actual = Counter(
        (components[compute_simhash(row.text)], row.doc_id)
        for row in deduped_df.collect()
    )
    assert actual == Counter(
        {(components[value], cluster_id) for _, value, cluster_id in groups}
    )
