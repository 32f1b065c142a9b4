"""MinHash LSH matching for sets that are too large to key by combinations of their items.

Every set gets a fixed number of band keys regardless of its size, each built from two MinHash values. Two sets share
a band key with probability equal to their squared Jaccard similarity (Broder, 1997). Keys are computed as aggregates,
so a set's items are collected into an array only if it collides with a set on the other side. All colliding query and
candidate sets are compared exactly: large buckets are split into bounded tiles, each returning at most one row per
query set.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from ticketloom.operators.relational import first_row_per_group, join_lookup
from ticketloom.sources.scratch import materialize

RECALL = 0.999
SETS_PER_BLOCK = 1024
# A set with more items than this counts as multiple sets when sizing blocks.
_ITEMS_PER_SET = 32


def match_wide_sets(
    members: DataFrame,
    threshold: float,
    recall: float = RECALL,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each query ``id`` with a ``match_id`` whose exact Jaccard ``similarity`` meets ``threshold``, or nulls.

    ``members`` has distinct (``id``, ``item``) pairs and ``is_seeker``: true for query sets, false for candidates.
    A match exactly at the threshold is found with probability ``recall``, and closer matches with higher probability.
    """
    fingerprint = struct(
        count("*").alias("size"), bit_xor(xxhash64("item")).alias("hash")
    )
    band_keys = _lsh_band_keys(threshold, recall)
    sets = materialize(
        members.groupBy("id", "is_seeker").agg(
            fingerprint.alias("contents"), band_keys.alias("keys")
        )
    )
    distinct_sets = first_row_per_group(sets, ["is_seeker", "contents"], ["id"])
    assignments = materialize(
        _assign_tiles(
            distinct_sets.withColumn("key", explode("keys")).drop("keys"), block_sets
        )
    )

    assigned_members = join_lookup(members, assignments.select("id").distinct(), ["id"])
    item_arrays = assigned_members.groupBy("id").agg(
        collect_list("item").alias("items")
    )
    tiles = join_lookup(assignments, item_arrays, ["id"]).groupBy(
        "key", "seeker_block", "offer_block"
    )
    schema = sets.selectExpr("contents", "id AS match_id", "0D AS similarity").schema
    tile_matches = tiles.applyInArrow(
        lambda tile: _best_matches_in_tile(tile, threshold), schema
    )
    best_matches = first_row_per_group(
        tile_matches, ["contents"], [desc("similarity"), "match_id"]
    )
    return join_lookup(
        sets.filter("is_seeker"), best_matches, ["contents"], "left"
    ).select("id", "match_id", "similarity")


def _lsh_band_keys(threshold: float, recall: float) -> Column:
    def minhash(band: int, hash_index: int) -> Column:
        return F.min(xxhash64(lit(band), lit(hash_index), "item"))

    num_bands = (
        math.ceil(math.log(1 - recall, 1 - threshold**2)) if threshold < 1 else 1
    )
    return array(
        *(xxhash64(minhash(band, 0), minhash(band, 1)) for band in range(num_bands))
    )


def _assign_tiles(keyed_sets: DataFrame, block_sets: int) -> DataFrame:
    """Assign sets to (query block, candidate block) tiles for each band key present on both sides.

    Each set is hashed to one block on its own side and replicated across all blocks of the other side.
    """

    def count_blocks(side_filter: str) -> Column:
        weight_sql = (
            f"sum(IF({side_filter}, ceil(contents.size / {_ITEMS_PER_SET}), 0))"
        )
        return expr(
            f"least(ceil({weight_sql} / {block_sets}), count_if({side_filter}))"
        )

    buckets = keyed_sets.groupBy("key").agg(
        count_blocks("is_seeker").alias("seeking"),
        count_blocks("NOT is_seeker").alias("offered"),
    )
    return (
        join_lookup(keyed_sets, buckets.filter("seeking > 0 AND offered > 0"), ["key"])
        .withColumn(
            "partner", expr("explode(sequence(0, IF(is_seeker, offered, seeking) - 1))")
        )
        .selectExpr(
            *keyed_sets.columns,
            "IF(is_seeker, pmod(xxhash64(id), seeking), partner) AS seeker_block",
            "IF(is_seeker, partner, pmod(xxhash64(id), offered)) AS offer_block",
        )
    )


def _best_matches_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each query set's most similar candidate, if it meets ``threshold``. Ties are broken by lowest id."""
    tile = tile.sort_by("id")
    is_query = tile["is_seeker"].to_numpy()
    similarities = _jaccard_matrix(tile["items"].combine_chunks(), is_query)
    query_indices = np.flatnonzero(similarities.max(axis=1, initial=0) >= threshold)
    candidate_indices = (
        similarities[query_indices].argmax(axis=1)
        if len(query_indices)
        else query_indices
    )
    return pa.table(
        {
            "contents": tile["contents"].filter(is_query).take(query_indices),
            "match_id": tile["id"].filter(~is_query).take(candidate_indices),
            "similarity": similarities[query_indices, candidate_indices],
        }
    )


def _jaccard_matrix(sets: pa.ListArray, is_query: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity matrix, with one row per query set and one column per candidate."""
    item_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    set_indices = sets.value_parent_indices().to_numpy()
    shared_items = np.intersect1d(
        item_ids[is_query[set_indices]], item_ids[~is_query[set_indices]]
    )
    is_shared = np.isin(item_ids, shared_items)
    membership = np.zeros((len(sets), len(shared_items)), np.float32)
    membership[
        set_indices[is_shared], np.searchsorted(shared_items, item_ids[is_shared])
    ] = 1
    overlap = (membership[is_query] @ membership[~is_query].T).astype(float)
    sizes = sets.value_lengths().to_numpy()
    return overlap / (sizes[is_query, None] + sizes[~is_query] - overlap)
