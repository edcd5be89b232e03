from collections import Counter
from itertools import pairwise, permutations
from random import Random
from unittest.mock import patch

import pytest

from conferente.analytics.network import supplier_importance
from conferente.operators import graph
from conferente.plain_sql import render_statement
from conferente.runtime.frames import literal_frame
from tests.support.compare import collect_rows
from tests.support.tables import run_sql


def make_edges_df(spark, edges):
    return literal_frame(spark, edges, "src int, dst int")


def test_connected_components_of_long_chain_hub_and_pair(spark, like_a_cluster):
    chain = Random(3).sample(range(300), 300)
    hub_edges = [(1_500, spoke) for spoke in range(1_000, 1_400)]
    edges = [
        *pairwise(chain),
        *hub_edges,
        (2_001, 2_000),
        (2_000, 2_001),
        (2_000, 2_000),
    ]
    expected = dict.fromkeys(chain, 0) | {2_000: 2_000, 2_001: 2_000}
    expected |= {node: 1_000 for edge in hub_edges for node in edge}
    actual = graph.connected_components(make_edges_df(spark, edges)).collect()
    assert sorted(actual) == sorted(expected.items())


def test_nearest_sources_minimizes_hops_and_breaks_ties_by_smallest_source(spark):
    edges = [
        (1, 3),
        (2, 3),
        (2, 4),
        (3, 4),
        (4, 5),
        (3, 5),
        (5, 6),
        (6, 2),
        (7, 1),
        (5, 5),
        (1, 2),
    ]
    sources_df = literal_frame(spark, [(1,), (2,), (9,)], "node int")
    actual = graph.find_nearest_sources(
        make_edges_df(spark, edges), sources_df
    ).collect()
    assert sorted(actual) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 1, 2),
        (5, 2, 1),
        (6, 3, 1),
        (9, 0, 9),
    ]


def test_nearest_sources_traverses_long_chain_in_few_iterations(spark):
    sources_df = literal_frame(spark, [(0,)], "node int")
    with patch.object(
        graph, "materialize_measured", wraps=graph.materialize_measured
    ) as materialize_spy:
        actual = graph.find_nearest_sources(
            make_edges_df(spark, pairwise(range(41))), sources_df
        ).collect()
    assert sorted(actual) == [(node, node, 0) for node in range(41)]
    assert materialize_spy.call_count <= 8


def test_nearest_sources_matches_reference_bfs_with_salted_hubs_and_cycles(
    spark, like_a_cluster
):
    rng = Random(6)
    edges = [
        (rng.choice([5, n]), rng.randrange(150)) for n in range(150) for _ in range(4)
    ]
    queue = [(0, 0, 0), (1, 0, 1)]
    for node, hops, source in queue:
        unvisited = {dst for src, dst in edges if src == node} - {
            row[0] for row in queue
        }
        queue += [(dst, hops + 1, source) for dst in unvisited]
    sources_df = literal_frame(spark, [(0,), (1,)], "node int")
    actual = graph.find_nearest_sources(
        make_edges_df(spark, edges), sources_df, edges_per_task=10
    ).collect()
    assert sorted(actual) == sorted(queue) and len(queue) > 50


def test_directed_triangles_match_brute_force(spark, like_a_cluster):
    rng = Random(5)
    edges = {
        (month, a, b)
        for month in (1, 2)
        for a, b in permutations(range(14), 2)
        if 7 in (a, b) or rng.random() < 0.2
    }
    expected = [
        (month, sorted([(a, b), (b, c), (c, a)]))
        for month in (1, 2)
        for a, b, c in permutations(range(14), 3)
        if a < min(b, c) and {(month, a, b), (month, b, c), (month, c, a)} <= edges
    ]
    edges_df = literal_frame(spark, edges, "month int, src int, dst int")
    triangles = graph.find_directed_triangles(edges_df, "month").collect()
    actual = [
        (row.month, sorted((edge.src, edge.dst) for edge in row.edges))
        for row in triangles
    ]
    assert sorted(actual) == sorted(expected)


def test_salting_does_not_change_page_rank_scores(spark, like_a_cluster):
    spokes = range(1, 60)
    edges = [(0, spoke, spoke) for spoke in spokes] + [
        (spoke, 0, 1) for spoke in spokes[::2]
    ]
    edges_df = literal_frame(spark, edges, "src int, dst int, weight int")
    salted_df = graph.page_rank(edges_df, iterations=3, damping=0.85, edges_per_task=10)
    unsalted_df = graph.page_rank(edges_df, iterations=3, damping=0.85)
    assert dict(salted_df.collect()) == pytest.approx(
        dict(unsalted_df.collect()), rel=1e-12
    )


def test_supplier_importance_matches_reference_page_rank(spark, awkward_dir):
    edges = [
        tuple(row.values())
        for row in run_sql(awkward_dir, render_statement("trading_pairs"))
    ]
    companies = {company for seller, buyer, _ in edges for company in (seller, buyer)}
    invoices_by_buyer = Counter()
    for _, buyer, invoice_count in edges:
        invoices_by_buyer[buyer] += invoice_count
    scores = dict.fromkeys(companies, 1 / len(companies))
    for _ in range(20):
        dangling_mass = sum(
            scores[company] for company in companies if not invoices_by_buyer[company]
        )
        contributions = dict.fromkeys(companies, dangling_mass / len(companies))
        for seller, buyer, invoice_count in edges:
            contributions[seller] += (
                scores[buyer] * invoice_count / invoices_by_buyer[buyer]
            )
        scores = {
            company: 0.15 / len(companies) + 0.85 * total
            for company, total in contributions.items()
        }

    rows = collect_rows(supplier_importance(spark, awkward_dir))
    assert len(rows) == len(companies)
    assert {row["cnpj"]: row["score"] for row in rows} == pytest.approx(
        scores, rel=1e-12
    )
    customer_counts = Counter({row["cnpj"]: row["customers"] for row in rows})
    assert customer_counts == Counter(seller for seller, _, _ in edges)
