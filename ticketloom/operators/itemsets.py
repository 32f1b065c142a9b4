"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so two baskets that share 40 items would make it enumerate 2^40 itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr

from ticketloom.operators.relational import join_lookup
from ticketloom.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the itemsets in at least ``min_baskets`` baskets, as sorted ``items`` with a ``baskets`` support count.

    ``basket_items`` must contain distinct (``basket``, ``item``) pairs. Itemsets grow by one item per iteration. Each
    intermediate row holds a frequent ``prefix`` and a ``tail`` of the basket's remaining candidate items; only
    frequent items are collected into arrays. Items are sorted by ascending support, so the tails of different
    baskets quickly become identical and can be aggregated.
    """
    item_counts = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(f"baskets >= {min_baskets}")
    )
    itemsets_by_size = [item_counts.selectExpr("array(item) AS items", "baskets")]
    tails = (
        join_lookup(basket_items, item_counts, ["item"])
        .groupBy("basket")
        .agg(expr("sort_array(collect_list(struct(baskets, item))).item AS tail"))
        .selectExpr("slice(tail, 1, 0) AS prefix", "tail", "1L AS baskets")
    )
    for _ in range(1, max_size):
        tails = materialize(_extend_prefixes(tails))
        extensions = materialize(
            tails.selectExpr("prefix", "explode(tail) AS item", "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(f"baskets >= {min_baskets}")
        )
        itemsets_by_size.append(
            extensions.selectExpr(
                "sort_array(array_append(prefix, item)) AS items", "baskets"
            )
        )
        frequent_by_prefix = extensions.groupBy("prefix").agg(
            collect_list("item").alias("frequent")
        )
        tails = join_lookup(tails, frequent_by_prefix, ["prefix"]).selectExpr(
            "prefix",
            "filter(tail, item -> array_contains(frequent, item)) AS tail",
            "baskets",
        )
    return reduce(DataFrame.union, itemsets_by_size)


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Extend each prefix with each tail item except the last, keeping the items after it as the new tail."""
    return (
        tails.selectExpr(
            "*",
            "posexplode(slice(tail, 1, greatest(size(tail) - 1, 0))) AS (place, item)",
        )
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, place + 2, size(tail)) AS tail",
            "baskets",
        )
        .groupBy("prefix", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )
