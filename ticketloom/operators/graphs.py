"""Distributed connected components, shortest paths and chain roots, for graphs and chains of any size.

Edges are undirected and have the columns ``a`` and ``b``. Graphs are partitioned by edge rather than by node, so
high-degree nodes do not cause skew. Every iteration is written to the shared checkpoint directory, and the
algorithms run until convergence.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    expr,
    lit,
    struct,
)

from ticketloom.operators.graph_tasks import merge_locally
from ticketloom.operators.relational import (
    broadcast_if_small,
    in_full_tasks,
    join_lookup,
)
from ticketloom.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    checkpoint_iteration,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash, so the graph shrinks by a constant factor per iteration and finished components drop out. Each task
    treats all nodes connected by its local edges as neighbours, which eliminates most iterations.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges, metrics = materialize_with_metrics(edges, {"rows": "count(*)"})
    level_mappings = []
    max_nodes = 2 * metrics["rows"]
    for level in count():
        edges = in_full_tasks(edges.distinct(), metrics["rows"])
        prioritized = edges.selectExpr(
            "*",
            *(f"xxhash64({level}, {column}) AS {column}_priority" for column in "ab"),
        )
        local_roots = prioritized.mapInArrow(
            merge_locally, f"node {node_type}, root {node_type}"
        )
        local_roots, metrics = materialize_with_metrics(
            local_roots, {"rows": "count(*)"}
        )
        mapping = local_roots.groupBy("node").agg(
            expr(f"min_by(root, xxhash64({level}, root)) AS component"),
            expr("min(root) != max(root) AS is_torn"),
        )
        mapping, conflicts = checkpoint_iteration(
            in_full_tasks(mapping, metrics["rows"]), {"torn": "count_if(is_torn)"}
        )
        level_mappings.append(mapping.drop("is_torn"))
        if not conflicts["torn"]:
            break
        edges = join_lookup(local_roots, level_mappings[-1].toDF("node", "a"), ["node"])
        edges = join_lookup(
            edges, level_mappings[-1].toDF("root", "b"), ["root"]
        ).filter("a != b")
        edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")

    labels = level_mappings.pop()
    for level_mapping in reversed(level_mappings):
        labels = join_lookup(
            level_mapping, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = labels.selectExpr("node", "coalesce(merged, component) AS component")
    return materialize(in_full_tasks(labels, max_nodes)) if level_mappings else labels


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (the lowest on ties) and the ``distance`` in edges.

    ``sources`` has a ``node`` and a bigint ``source``. Chains are first contracted into weighted edges by pointer
    jumping. Each iteration then propagates only the labels updated by the previous one, so the iteration count
    depends on the number of branching nodes on a shortest path, not its length. Only updated labels are written.
    """
    sources = materialize(sources)
    contracted_edges = materialize(_contract_chains(edges, sources))

    def select_nearest(labels: DataFrame) -> DataFrame:
        best = labels.groupBy("node").agg(
            F.min(struct(*labels.drop("node").columns)).alias("best")
        )
        return best.select("node", "best.*")

    frontier = select_nearest(sources.selectExpr("node", "0L AS distance", "source"))
    visited = []
    checkpointer = IterationCheckpointer()
    while True:
        frontier, metrics = checkpoint_iteration(frontier, {"rows": "count(*)"})
        visited.append(frontier)
        labels = reduce(DataFrame.union, visited)
        if not metrics["rows"]:
            return select_nearest(labels)
        frontier_lookup = broadcast_if_small(
            frontier.withColumnRenamed("node", "fork"), metrics["rows"]
        )
        frontier_edges = join_lookup(contracted_edges, frontier_lookup, ["fork"])
        candidates = select_nearest(
            frontier_edges.selectExpr("node", "distance + length AS distance", "source")
        )
        candidates, metrics = checkpointer.write(candidates, {"rows": "count(*)"})
        existing = labels.join(
            broadcast_if_small(candidates.select("node"), metrics["rows"]),
            "node",
            "left_semi",
        )
        combined = existing.withColumn("is_new", lit(False)).union(
            candidates.withColumn("is_new", lit(True))
        )
        frontier = select_nearest(combined).filter("is_new").drop("is_new")


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """For each ``node`` with a ``parent``, return the ``root`` of its chain and the number of ``hops`` to it.

    Nodes whose chain leads to a cycle are dropped. Pointer jumping doubles the distance covered in each iteration,
    so a chain of length n takes about log2(n) iterations.
    """
    pointers = parents.selectExpr(
        "node", "parent AS root", "1 AS hops", "true AS is_open"
    )
    checkpointer = IterationCheckpointer()
    previous_open_count = None
    while True:
        pointers, metrics = checkpointer.write(pointers, {"open": "count_if(is_open)"})
        if metrics["open"] in (0, previous_open_count):
            return pointers.filter("NOT is_open").drop("is_open")
        previous_open_count = metrics["open"]
        next_pointers = pointers.selectExpr(
            "node AS root", "struct(root, hops, is_open) AS onward"
        )
        updated_pointers = join_lookup(
            pointers.filter("is_open"), next_pointers, ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.is_open, false) AS is_open",
        )
        pointers = updated_pointers.union(pointers.filter("NOT is_open")).hint(
            "rebalance"
        )


def _contract_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Follow each edge from a ``node`` to the first branching or source node (``fork``), with the path ``length``.

    Edges into non-source leaves cannot lead to a source, so they are dropped and do not count as branches.
    """
    arcs = materialize(
        edges.filter("a != b")
        .selectExpr("inline(array((a, b), (b AS a, a AS b)))")
        .distinct()
    )
    source_nodes = sources.selectExpr("node AS b")
    leaf_nodes = (
        arcs.groupBy("b")
        .count()
        .filter("count = 1")
        .join(source_nodes, "b", "left_anti")
        .select("b")
    )
    arcs = materialize(join_lookup(arcs, leaf_nodes, ["b"], "left_anti"))
    chain_nodes = (
        arcs.selectExpr("a AS b", "b AS beyond")
        .groupBy("b")
        .agg(
            F.count("*").alias("count"),
            array_distinct(array(F.min("beyond"), F.max("beyond"))).alias("exits"),
        )
        .filter("count <= 2")
        .join(source_nodes, "b", "left_anti")
    )
    arc_successors = (
        join_lookup(arcs, chain_nodes, ["b"])
        .withColumn("onward", array_remove("exits", col("a")))
        .filter("size(onward) = 1")
        .selectExpr("(a, b) AS node", "(b AS a, onward[0] AS b) AS parent")
    )
    paths = arcs.selectExpr("(a, b) AS node").join(
        find_chain_roots(arc_successors), "node", "left"
    )
    return paths.selectExpr(
        "node.a AS node",
        "coalesce(root, node).b AS fork",
        "1 + coalesce(hops, 0) AS length",
    )
