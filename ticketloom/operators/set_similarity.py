"""Exact set similarity search using prefix filtering. A match is always found if one exists.

Two similar sets must share one of their rarest few items, so those items serve as blocking keys. In a large block,
each query set is compared with only a shortlist of candidates. If none matches, the block is split by the next
item that could be shared, and the process repeats. In the worst case a match is found under the key made of all
its shared items, because that key's shortlist starts with the smallest set containing them.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, count_if, desc, expr, size

from ticketloom.operators.relational import (
    first_row_per_group,
    join_lookup,
    top_n_per_group,
)
from ticketloom.sources.scratch import materialize, checkpoint_iteration

SHORTLIST_SIZE = 32


def find_similar_sets(
    members: DataFrame, threshold: float, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return each query ``id`` with a ``match_id`` whose Jaccard ``similarity`` meets ``threshold``, or nulls if none.

    ``members`` has distinct (``id``, ``item``) pairs and ``is_seeker``: true for query sets, false for candidates.
    """
    members = materialize(members)
    sizes = materialize(
        members.groupBy("id", "is_seeker").agg(F.count("*").alias("size"))
    )
    sets = materialize(_sets_with_shared_items(members, sizes, threshold))
    distinct_sets = sets.groupBy("is_seeker", "items", "size").agg(
        F.min("id").alias("id")
    )
    matches = _search(distinct_sets, threshold, shortlist_size).drop("id")
    matched = join_lookup(sets.filter("is_seeker"), matches, ["items", "size"]).select(
        "id", "match_id", "similarity"
    )
    return sizes.filter("is_seeker").select("id").join(matched, "id", "left")


def _sets_with_shared_items(
    members: DataFrame, sizes: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's full ``size`` and its ``items`` that occur in both queries and candidates, rarest first."""
    item_counts = (
        members.groupBy("item")
        .agg(F.count("*").alias("uses"), count_if("is_seeker").alias("sought"))
        .filter("sought BETWEEN 1 AND uses - 1")
    )
    # Drop sets that are too large to match anything on the other side before collecting their items into arrays.
    max_overlap = sizes.selectExpr(
        "least(max(IF(is_seeker, size, 0)), max(IF(is_seeker, 0, size)))"
    ).scalar()
    eligible_sets = sizes.filter(expr(f"size * {threshold}") <= max_overlap).drop(
        "is_seeker"
    )
    return (
        join_lookup(join_lookup(members, item_counts, ["item"]), eligible_sets, ["id"])
        .groupBy("id", "is_seeker", "size")
        .agg(expr("sort_array(collect_list(struct(uses, item))).item AS items"))
    )


def _search(sets: DataFrame, threshold: float, shortlist_size: int) -> DataFrame:
    """Match query sets to candidates, extending the prefix keys by one item per iteration.

    Each probe row holds a set, a prefix ``key``, its offset in the items (``passed``) and the minimum overlap
    required for a match (``needed``).
    """
    probes = sets.selectExpr(
        "*", "'' AS key", "0 AS passed", f"int(ceil(size * {threshold})) AS needed"
    )
    matches = []
    for prefix_length in count(1):
        probes = materialize(_extend_prefix_keys(probes, prefix_length))
        queries = probes.filter("is_seeker")
        candidates = probes.filter("NOT is_seeker")
        shortlist = materialize(
            top_n_per_group(
                candidates, ["key"], ["size", "id"], shortlist_size, "place"
            )
        )
        matches.append(materialize(_best_matches(queries, shortlist, threshold)))

        saturated_keys = _min_size_by_key(shortlist).filter(f"sets = {shortlist_size}")
        unmatched = _key_probe_sets(queries, saturated_keys, threshold).join(
            matches[-1], "id", "left_anti"
        )
        unmatched, metrics = checkpoint_iteration(unmatched, {"rows": "count(*)"})
        if not metrics["rows"]:
            return reduce(DataFrame.union, matches)
        probes = unmatched.unionByName(
            _key_probe_sets(candidates, _min_size_by_key(unmatched), threshold)
        )


def _extend_prefix_keys(probes: DataFrame, prefix_length: int) -> DataFrame:
    """Extend each key with every subsequent item that leaves enough remaining items to reach the minimum overlap."""
    next_items_sql = f"slice(items, passed + 1, greatest(size(items) - needed + {prefix_length} - passed, 0))"
    return (
        probes.selectExpr("*", f"posexplode({next_items_sql}) AS (skipped, item)")
        .withColumns(
            {
                "key": expr("md5(key || string(item))"),
                "passed": expr("passed + skipped + 1"),
            }
        )
        .drop("skipped", "item")
    )


def _best_matches(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    candidates = candidates.selectExpr(
        "key", "id AS match_id", "items AS offered", "size AS offer_size"
    )
    scored = (
        join_lookup(queries, candidates, ["key"])
        .withColumn("shared", size(array_intersect("items", "offered")))
        .filter(f"shared * (1 + {threshold}) >= (size + offer_size) * {threshold}")
        .selectExpr(
            "id",
            "items",
            "size",
            "match_id",
            "shared / (size + offer_size - shared) AS similarity",
        )
    )
    return first_row_per_group(scored, ["id"], [desc("similarity"), "match_id"])


def _min_size_by_key(probes: DataFrame) -> DataFrame:
    return probes.groupBy("key").agg(
        F.min("size").alias("smallest"), F.count("*").alias("sets")
    )


def _key_probe_sets(
    probes: DataFrame, key_stats: DataFrame, threshold: float
) -> DataFrame:
    """Keep probes with a key in ``key_stats`` and tighten their minimum overlap using the other side's smallest set."""
    min_overlap_sql = f"greatest(needed, int(ceil((size + smallest) * {threshold} / (1 + {threshold}))))"
    return (
        join_lookup(probes, key_stats, ["key"])
        .withColumn("needed", expr(min_overlap_sql))
        .drop("smallest", "sets")
    )
