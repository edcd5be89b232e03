"""Graph algorithms on an edge DataFrame with `src` and `dst` columns.

No step collects a node's adjacency list. Values are propagated by joins, which adaptive query
execution splits on high-degree nodes, and combined by aggregations, which partially aggregate
before the shuffle. Every iteration is materialized, so lineage stays short and losing an executor
costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from conferente.operators.joins import ROWS_PER_TASK
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize, materialize_measured

_MAX_FRONTIERS_IN_PLAN = 8
_MAX_HOPS_IN_PLAN = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`: the smallest connected node, ignoring direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node. The
    number of iterations is logarithmic in the length of a chain, and the edge count never grows.
    """
    # Orient every edge from the larger node to the smaller one.
    oriented_columns = [
        greatest("src", "dst").alias("src"),
        least("src", "dst").alias("dst"),
    ]
    links = materialize(
        edges.filter(edges.src != edges.dst).select(*oriented_columns).distinct()
    )
    while True:
        endpoints = array(
            struct(links.src.alias("node"), links.dst.alias("smaller")),
            struct(links.dst.alias("node"), lit(None).alias("smaller")),
        )
        is_centre_or_leaf = (count("smaller") == 0) | (count("*") == 1)
        nodes, metrics = materialize_measured(
            links.select(inline(endpoints))
            .groupBy("node")
            .agg(
                coalesce(F.min("smaller"), "node").alias("component"),
                is_centre_or_leaf.alias("settled"),
            ),
            unsettled=count_if(~col("settled")),
        )
        if not metrics["unsettled"]:
            return nodes.drop("settled")
        large_star = links.join(nodes, links.dst == nodes.node)
        links = _small_star(
            materialize(large_star.select("src", nodes.component.alias("dst")))
        )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    min_neighbours = materialize(
        links.groupBy("src").agg(F.min("dst").alias("smallest"))
    )
    neighbour_links = (
        links.join(min_neighbours, "src")
        .filter("dst != smallest")
        .select("dst", "smallest")
    )
    return materialize(
        min_neighbours.union(neighbour_links).toDF("src", "dst").distinct()
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each `node` and its PageRank `score` after a fixed number of iterations.

    Edges need a `weight` column. A dangling node distributes its score across all nodes, so the
    scores sum to 1. Edges are partitioned once, with high-degree nodes salted; after that only
    scores are shuffled.
    """
    nodes, metrics = materialize_measured(
        union_all([edges.select("src", "weight"), edges.select(edges.dst.alias("src"))])
        .groupBy("src")
        .agg(F.sum("weight").alias("total"), (count("weight") + 1).alias("links"))
        .withColumn("salts", ceil(col("links") / edges_per_task)),
        size=count("*"),
        links=F.sum("links"),
    )
    num_nodes = max(metrics["size"], 1)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, (metrics["links"] or 0) // edges_per_task)
    normalized_edges = edges.join(nodes, "src").selectExpr(
        "src", "dst", "pmod(xxhash64(dst), salts) AS salt", "weight / total AS share"
    )
    # A zero-weight self-loop keeps each node, and its salt count, in every iteration.
    self_loops = nodes.selectExpr(
        "src", "src AS dst", "0 AS salt", "0 AS share", "salts"
    )
    join_keys = ["src", "salt"]
    links = (
        union_all([normalized_edges, self_loops])
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    links.persist()
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    try:
        for _ in range(iterations):
            salted_scores = scores.selectExpr(
                "src", "score", "explode(sequence(0, salts - 1)) AS salt"
            )
            contributions, metrics = materialize_measured(
                links.join(salted_scores, join_keys)
                .groupBy(links.dst.alias("src"))
                .agg(
                    expr("sum(score * share) AS received"),
                    F.max("salts").alias("salts"),
                ),
                along_edges=F.sum("received"),
            )
            # Distribute the remaining mass (teleportation and dangling nodes) uniformly.
            base_score = (1 - damping * (metrics["along_edges"] or 0)) / num_nodes
            scores = contributions.withColumn(
                "score", contributions.received * damping + base_score
            )
    finally:
        links.unpersist()
    return scores.select(scores.src.alias("node"), "score")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Run a multi-source breadth-first search from the `node` column of `sources`.

    Returns each reachable `node`, its distance in `hops` and its nearest `source`, with ties going
    to the smallest. Edges are partitioned once, with high-degree nodes salted, and each iteration
    expands several hops.
    """
    edges, metrics = materialize_measured(
        edges.select("src", "dst").distinct(), size=count("*")
    )
    num_salts = ceil(count("*") / edges_per_task).alias("salts")
    salt_counts = materialize(edges.groupBy(edges.src.alias("node")).agg(num_salts))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["size"] // edges_per_task)
    join_keys = ["node", "salt"]
    links = (
        edges.join(salt_counts.toDF("src", "salts"), "src")
        .join(salt_counts.toDF("dst", "dst_salts"), "dst", "left")
        .selectExpr(
            "src AS node", "pmod(xxhash64(dst), salts) AS salt", "dst", "dst_salts"
        )
    )
    links = (
        materialize(links)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    frontier = sources.selectExpr("node", "0 AS hops", "node AS source").join(
        salt_counts, "node", "left"
    )
    visited, depth = [frontier := materialize(frontier)], 0
    links.persist()
    try:
        while True:
            for _ in range(min(depth + 2, _MAX_HOPS_IN_PLAN)):
                frontier, depth = _expand_frontier(frontier, links, depth), depth + 1
            new_nodes, metrics = materialize_measured(
                frontier.join(union_all(visited), "node", "left_anti"),
                farthest=count_if(col("hops") == depth),
            )
            visited.append(new_nodes)
            if not metrics["farthest"]:
                return union_all(visited).drop("salts")
            frontier = new_nodes.filter(new_nodes.hops == depth)
            if len(visited) > _MAX_FRONTIERS_IN_PLAN:
                visited = [materialize(union_all(visited))]
    finally:
        links.unpersist()


def _expand_frontier(frontier: DataFrame, links: DataFrame, depth: int) -> DataFrame:
    """Return the nodes in `frontier` plus the neighbours of those at distance `depth`."""
    exploded_salt = expr(
        f"explode_outer(if(hops = {depth}, sequence(0, salts - 1), NULL))"
    )
    node_struct = "struct(node, hops, source, salts)"
    neighbour_struct = (
        "struct(dst AS node, hops + 1 AS hops, source, dst_salts AS salts)"
    )
    return (
        frontier.withColumn("salt", exploded_salt)
        .join(links, ["node", "salt"], "left")
        .selectExpr(f"inline(array({node_struct}, {neighbour_struct}))")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min(struct("hops", "source", "salts")).alias("nearest"))
        .select("node", "nearest.*")
    )


def find_directed_triangles(edges: DataFrame, scope: str) -> DataFrame:
    """Return each directed 3-cycle within a `scope` once, with its edge rows in the array `edges`.

    Edges must be distinct within a scope and must not be self-loops. A cycle is only built at its
    lowest-degree node, from one incoming and one outgoing edge shared with higher-degree nodes.
    Hubs are therefore never the middle of a path, and no node has more than sqrt(2 * edges)
    higher-degree neighbours.
    """
    edges = materialize(edges)
    degrees = materialize(
        edges.select(scope, explode(array("src", "dst")).alias("node"))
        .groupBy(scope, "node")
        .count()
    )
    ranked = edges.select(scope, "src", "dst", struct("*").alias("edge"))
    for endpoint in ("src", "dst"):
        ranked = ranked.join(
            degrees.toDF(scope, endpoint, f"{endpoint}_degree"), [scope, endpoint]
        )
    rank_expr = "named_struct('degree', {0}_degree, 'node', {0})".format
    ranked = materialize(
        ranked.withColumn("rises", expr(f"{rank_expr('src')} < {rank_expr('dst')}"))
    )

    def alias_edges(
        df: DataFrame, src_alias: str, dst_alias: str, edge_alias: str
    ) -> DataFrame:
        return df.select(scope, "src", "dst", "edge").toDF(
            scope, src_alias, dst_alias, edge_alias
        )

    return (
        alias_edges(ranked.filter(~ranked.rises), "first", "pivot", "inward")
        .join(
            alias_edges(ranked.filter(ranked.rises), "pivot", "last", "outward"),
            [scope, "pivot"],
        )
        .join(alias_edges(ranked, "last", "first", "closing"), [scope, "last", "first"])
        .select(scope, array("inward", "outward", "closing").alias("edges"))
    )
