"""Jaccard similarity self-join on word shingles, using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Exact duplicates are collapsed, and each distinct text gets a sketch of sampled shingles.
2. Each run partitions the texts recursively. A bucket samples its own sketch positions, and texts with the same shingle
   at a position go to the same child bucket. Small buckets are compared by brute force. A large bucket is dense
   (``is_crowd``) if its children would hold more pairs than it does, and is then passed to step 4 without splitting.
3. Buckets emit only enough edges to group their candidates into connected components. Small ones are compared exactly.
4. A large component has a centroid: the shingles found in most of its texts. Core texts, those within half the allowed
   distance of the centroid, are all linked by the triangle inequality and are counted without being compared. Near
   texts are compared with all others. Far texts are partitioned further as in step 2, this time on the shingles in
   which they deviate from the centroid, and are compared only where a bucket finds a candidate.

Links rest on exact similarities, so there are no false positives. Large buckets are hash-partitioned into parts and
large components into blocks, which bounds the work per task. Each pair is counted in the one tile formed by its two
blocks, and is emitted as a row only by ``find_similar_pairs``. As a result, pages that share a template and long chains
of gradually changing texts take linear work.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from ticketloom.llm import shingles
from ticketloom.llm.arrays import map_texts
from ticketloom.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    indexes,
    join_salted,
    sanitize_text,
    with_struct_fields,
)
from ticketloom.llm.shingles import SKETCH_SIZE, TOKEN_BYTES
from ticketloom.operators.graphs import connected_components
from ticketloom.operators.relational import (
    materialize_and_broadcast_if_small,
    broadcast_if_small,
    in_full_tasks,
    join_lookup,
)
from ticketloom.sources.scratch import materialize, materialize_with_metrics
from ticketloom.sources.tables import open_table

_SKETCH_SLICE_BYTES = 256 << 10
_SKETCHES_PER_TASK = 20_000
_TEXT_BYTES_PER_TASK = 32 << 20

# The zones of a component, in block order. All texts in a small component are treated as near.
_NEAR, _CORE, _FAR = range(3)
# If two far texts are linked, their deviations from the centroid are at least this similar.
_DEVIATION_THRESHOLD = 0.2


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings: match criteria, target recall at the threshold, and per-task size limits."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_texts: int = 512
    block_texts: int = 512
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    @property
    def branches(self) -> int:
        """Positions sampled per split, chosen so that a linked pair shares more than one child bucket on average."""
        return math.ceil(1.5 / self.threshold)

    @property
    def runs(self) -> int:
        """Runs needed for the target recall. At any depth, a run misses a pair only if no shared path survives."""
        extinction_prob = 0.0
        for _ in range(200):
            extinction_prob = (
                1 - self.threshold * (1 - extinction_prob)
            ) ** self.branches
        return (
            math.ceil(math.log((1 - self.recall) / 2, extinction_prob))
            if extinction_prob
            else 1
        )

    @property
    def least_agreement(self) -> float:
        """Minimum sketch similarity for a candidate pair. Uses the other half of the false negative budget."""
        similarity, miss_prob = self.threshold, 0.0
        for k in range(SKETCH_SIZE):
            miss_prob += (
                math.comb(SKETCH_SIZE, k)
                * similarity**k
                * (1 - similarity) ** (SKETCH_SIZE - k)
            )
            if miss_prob > (1 - self.recall) / 2:
                return k / SKETCH_SIZE
        return 1.0

    def zone(self, closeness: Column) -> Column:
        """Assign a zone by similarity to the centroid. Linked texts differ in up to ``max_diff`` of their shingles."""
        max_diff, max_deviation_diff = (
            (1 - t) / (1 + t) for t in (self.threshold, _DEVIATION_THRESHOLD)
        )
        is_far = 1 - closeness >= max_diff / max_deviation_diff
        return (
            when(closeness > (1 + self.threshold) / 2, _CORE)
            .when(is_far, _FAR)
            .otherwise(_NEAR)
        )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``class_id``, ``n_links``, ``class_size`` and ``is_first`` for each row of ``docs``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two rows are linked if the Jaccard similarity
    of their shingle sets meets the threshold, and a class is a connected component of these links. It takes the id of
    its first document, the one with the lowest id; nulls sort first, and the text hash breaks ties.

    A text with too few words is a single shingle, and long texts are not truncated. Null, empty and blank texts are
    linked to each other. Duplicate rows count like any other exact duplicates. Empty input gives empty output, and
    other columns are ignored.
    """
    rows, texts = _distinct_texts(docs, settings)
    candidates = _find_candidates(docs, texts, settings, skip_cores=True)
    cores = candidates.filter(col("zone") == _CORE)
    core_counts = cores.selectExpr(
        "node", "core_copies - copies AS links", "core_leader AS leader"
    )
    tile_counts = _tiles(candidates).applyInArrow(
        lambda tile: _count_links(tile, settings), core_counts.schema
    )
    link_counts = _materialize_small(tile_counts.union(core_counts))
    components = connected_components(
        link_counts.filter("node != leader").selectExpr("node AS a", "leader AS b")
    )

    links = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    members = (
        texts.select("node", "first", "copies")
        .join(links, "node", "left")
        .filter("copies > 1 OR links > 0")
    )
    members = _materialize_small(
        members.withColumn("component", coalesce("component", "node"))
    )
    classes = members.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    members = join_salted(members, classes, "component", "node")
    assigned = join_salted(
        rows.drop("sketch", "bytes"), members, "node", "doc_id", "left"
    )
    row_key = struct(*DOCUMENT_KEY)
    canonical_key = coalesce("head", row_key)
    return assigned.select(
        *DOCUMENT_KEY,
        canonical_key["doc_id"].alias("class_id"),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        expr("coalesce(class_size, 1) AS class_size"),
        (canonical_key == row_key).alias("is_first"),
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for each linked pair of distinct texts.

    Texts of any length, including null and empty ones, are linked as in ``similarity_classes``. Duplicate texts and
    rows collapse into one text with their lowest id. Empty input gives empty output, and other columns are ignored.
    """
    _, texts = _distinct_texts(docs, settings)
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"left_id {id_type}, right_id {id_type}, similarity double"
    tiles = _tiles(_find_candidates(docs, texts, settings, skip_cores=False))
    return tiles.applyInArrow(lambda tile: _list_links(tile, settings), schema)


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the first document of each class, unchanged, and only once even if its row is duplicated."""
    duplicates = (
        classes.filter("class_size > 1").groupBy(*DOCUMENT_KEY, "is_first").count()
    )
    duplicates = _materialize_small(duplicates.filter("count > 1 OR NOT is_first"))
    joined, match_col = join_document_results(
        docs, materialize_and_broadcast_if_small(duplicates.select(*DOCUMENT_KEY))
    )
    repeated, key = join_document_results(
        docs,
        materialize_and_broadcast_if_small(
            duplicates.filter("is_first").select(*DOCUMENT_KEY)
        ),
        "inner",
    )
    return (
        joined.filter(col(match_col).isNull())
        .drop(match_col)
        .union(repeated.dropDuplicates([key]).drop(key))
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents directly similar to it."""
    return similarity_classes(open_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def _distinct_texts(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their text hash as ``node``, and each node's ``first`` row, ``copies`` and ``sketch``."""
    text = sanitize_text()
    sketch_fn = partial(shingles.sketch_texts, shingle_words=settings.shingle_words)
    sketch = map_texts(text, lambda: sketch_fn, "binary", _SKETCH_SLICE_BYTES)
    hashed = docs.select(
        *document_key(),
        unhex(md5(text)).alias("node"),
        octet_length(text).alias("bytes"),
        sketch.alias("sketch"),
    )
    rows = materialize(hashed)
    texts = rows.groupBy("node").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("first"),
        F.count("*").alias("copies"),
        first("bytes").alias("bytes"),
        first("sketch").alias("sketch"),
    )
    return rows, materialize(texts)


def _build_candidate_edges(
    sketches: DataFrame, settings: JoinSettings, by_deviation: bool = False
) -> DataFrame:
    """Build edges from ``a`` to ``b`` that connect a bucket's candidates, or all members of a dense one (``is_crowd``).

    All runs are processed together. With ``by_deviation``, a node includes its ``block``, and its sketch is its
    deviation sketch followed by its text sketch. It then gets an edge into every block in which it has a candidate.
    """
    path_settings = (
        replace(settings, threshold=_DEVIATION_THRESHOLD) if by_deviation else settings
    )

    def split_buckets(members: DataFrame) -> DataFrame:
        seeds = [
            xxhash64("path", lit(branch)) for branch in range(path_settings.branches)
        ]
        tokens = [
            substring("sketch", pmod(seed, SKETCH_SIZE) * TOKEN_BYTES + 1, TOKEN_BYTES)
            for seed in seeds
        ]
        return members.select(
            explode(array(*map(xxhash64, seeds, tokens))).alias("path"),
            "node",
            "sketch",
        )

    def compare(buckets: pa.Array, blocks: pa.Array) -> pa.Array:
        return shingles.compare_sketches(
            buckets, blocks if by_deviation else None, settings.least_agreement
        )

    compare_udf = arrow_udf(
        compare, "members array<bigint>, partners array<bigint>, mean_similarity double"
    )
    comparison = compare_udf(
        col("members.sketch"), expr("members.node.block" if by_deviation else "0")
    )
    roots = sketches.withColumn(
        "path", explode(sequence(lit(1), lit(path_settings.runs)))
    )
    # Most texts land in singleton buckets after the first split, so avoid shuffling their sketches.
    first_level = split_buckets(roots).drop("sketch")
    shared_paths = (
        first_level.groupBy("path").count().filter("count > 1").select("path")
    )
    members = join_salted(first_level, shared_paths, "path", "node").join(
        sketches, "node"
    )
    members, metrics = materialize_with_metrics(members, {"members": "count(*)"})
    num_rows, edges = metrics["members"], []
    while num_rows:
        members = in_full_tasks(members, num_rows, _SKETCHES_PER_TASK)
        num_parts = ceil(F.count("*") / settings.bucket_texts).alias("n_parts")
        large_buckets = in_full_tasks(
            members.groupBy("path").agg(num_parts).filter("n_parts > 1"), num_rows
        )
        parts = (
            join_lookup(
                members,
                broadcast_if_small(large_buckets, num_rows // settings.bucket_texts),
                ["path"],
                "left",
            )
            .groupBy("path", pmod(xxhash64("node", "path"), "n_parts").alias("part"))
            .agg(sort_array(collect_list(struct("node", "sketch"))).alias("members"))
            .filter("size(members) > 1 OR part IS NOT NULL")
        )
        parts = in_full_tasks(parts, num_rows, _SKETCHES_PER_TASK).withColumn(
            "compared", comparison
        )
        to_edge = "(a, b) -> struct(members[int(a)].node AS a, members[int(b)].node AS b, false AS is_crowd)"
        parts = parts.selectExpr(
            "path",
            "compared.mean_similarity",
            f"zip_with(compared.members, compared.partners, {to_edge}) AS edges",
            "IF(part IS NULL, array(), members) AS members",
        )
        parts, metrics = materialize_with_metrics(
            parts, {"in_large_buckets": "sum(size(members))"}
        )
        edges.append(parts.select(inline("edges")))
        if not metrics["in_large_buckets"]:
            break

        large_buckets = parts.filter("size(members) > 0")
        is_dense = avg("mean_similarity") * path_settings.branches >= 1
        hubs = large_buckets.groupBy("path").agg(
            when(is_dense, expr("min(members[0].node)")).alias("hub")
        )
        hubs = broadcast_if_small(
            in_full_tasks(hubs, num_rows), num_rows // settings.bucket_texts
        )
        large_buckets = join_lookup(large_buckets, hubs, ["path"]).select(
            "path", "hub", inline("members")
        )
        large_buckets, metrics = materialize_with_metrics(
            large_buckets, {"to_split": "count_if(hub IS NULL)"}
        )
        edges.append(
            large_buckets.filter("hub IS NOT NULL").select("node", "hub", lit(True))
        )
        members, num_rows = (
            split_buckets(large_buckets.filter("hub IS NULL")),
            metrics["to_split"] * path_settings.branches,
        )
    empty_edges = sketches.selectExpr(
        "node AS a", "node AS b", "false AS is_crowd"
    ).limit(0)
    return reduce(DataFrame.union, edges, empty_edges).filter("a != b OR is_crowd")


def _find_candidates(
    docs: DataFrame, texts: DataFrame, settings: JoinSettings, skip_cores: bool
) -> DataFrame:
    """Return each candidate ``text`` with its ``component`` and ``partners``, the blocks to compare it against."""
    components = connected_components(
        _build_candidate_edges(texts.select("node", "sketch"), settings).drop(
            "is_crowd"
        )
    )
    members = _materialize_small(
        texts.drop("sketch").join(components, "node")
    ).withColumn("zone", lit(_NEAR))
    assignments = _assign_blocks(members, settings).select("first.*", "*").drop("first")
    candidates, result_col = join_document_results(
        docs.select("doc_id", "text"),
        materialize_and_broadcast_if_small(assignments),
        "inner",
    )
    candidates = candidates.select(
        f"{result_col}.*", sanitize_text().alias("text")
    ).dropDuplicates(["node"])
    metric_exprs = {
        "bytes": "coalesce(sum(bytes), 0)",
        "in_large": "count_if(near_blocks > 1)",
    }
    candidates, metrics = materialize_with_metrics(candidates, metric_exprs)
    resize_partitions = partial(
        in_full_tasks, at_most=metrics["bytes"], rows_per_task=_TEXT_BYTES_PER_TASK
    )
    small_components = (
        resize_partitions(candidates)
        .filter("near_blocks = 1")
        .withColumn("partners", array("block"))
    )
    if not metrics["in_large"]:
        return small_components

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = shingles.majority_shingles(
            block["text"].combine_chunks(), settings.shingle_words
        )
        return pa.table({"component": block["component"][:1], "centre": [centroid]})

    def compare(batch_texts: pa.Array, batch_centroids: pa.Array) -> pa.Array:
        return shingles.compare_to_centroids(
            batch_texts, batch_centroids, settings.shingle_words
        )

    large_components = resize_partitions(candidates).filter("near_blocks > 1")
    centroids = (
        large_components.filter("block = 0")
        .groupBy("component")
        .applyInArrow(compute_centroid, "component binary, centre binary")
    )
    with_centroids = resize_partitions(
        join_salted(
            large_components,
            in_full_tasks(centroids, metrics["in_large"]),
            "component",
            "node",
            "left",
        )
    )
    comparison = arrow_udf(compare, "closeness double, deviation binary")(
        "text", coalesce("centre", lit(b""))
    )
    zone = settings.zone(col("closeness"))
    zone = zone if skip_cores else when(zone == _CORE, _NEAR).otherwise(zone)
    zoned = with_struct_fields(with_centroids, comparison).withColumn("zone", zone)
    zoned = materialize(
        zoned.select(*DOCUMENT_KEY, *members.drop("first").columns, "text", "deviation")
    )
    zoned, metrics = materialize_with_metrics(
        resize_partitions(_assign_blocks(zoned, settings)),
        {"apart": "any(far_blocks > 1)"},
    )

    # Near texts are compared with all blocks. Core texts skip core blocks; far texts skip far blocks with no candidate.
    needs_split = expr(f"zone = {_FAR} AND far_blocks > 1")
    near, core, far = (
        col(f"{zone_name}_blocks") for zone_name in ("near", "core", "far")
    )
    all_blocks = indexes(near + core + far)
    non_core_blocks = F.filter(
        all_blocks, lambda block: (block < near) | (block >= near + core)
    )
    partners = when(col("zone") == _CORE, non_core_blocks).otherwise(all_blocks)
    results = [
        small_components,
        zoned.filter(~needs_split).withColumn("partners", partners),
    ]
    if metrics["apart"]:
        far_texts = zoned.filter(needs_split).join(
            _find_candidate_blocks(zoned.filter(needs_split), texts, settings),
            "node",
            "left",
        )
        partners = concat(indexes(near + core), coalesce("met", array()))
        results.append(
            far_texts.withColumn(
                "partners", when(col("is_crowd"), all_blocks).otherwise(partners)
            )
        )
    return reduce(
        DataFrame.union, (df.select(*small_components.columns) for df in results)
    )


def _find_candidate_blocks(
    far_texts: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the blocks where a far text has a candidate (``met``) and whether it has a dense bucket (``is_crowd``)."""
    sketches = far_texts.drop("text").join(texts.select("node", "sketch"), "node")
    sketches = _materialize_small(
        sketches.selectExpr(
            "struct(node, component, block) AS node", "deviation || sketch AS sketch"
        )
    )
    edges = _build_candidate_edges(sketches, settings, by_deviation=True).filter(
        "a.component = b.component OR is_crowd"
    )
    blocks = edges.groupBy("a.node").agg(
        collect_set("b.block").alias("met"), bool_or("is_crowd").alias("is_crowd")
    )
    return _materialize_small(blocks)


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each member to a ``block`` and add its component's statistics."""

    def count_blocks(zone: int) -> Column:
        count = count_if(col("zone") == zone)
        size = F.sum(when(col("zone") == zone, col("bytes")))
        return least(
            ceil(greatest(count / settings.block_texts, size / settings.block_bytes)),
            count,
        ).cast("int")

    component_stats = members.groupBy("component").agg(
        count_blocks(_NEAR).alias("near_blocks"),
        count_blocks(_CORE).alias("core_blocks"),
        count_blocks(_FAR).alias("far_blocks"),
        expr(f"sum(IF(zone = {_CORE}, copies, NULL)) AS core_copies"),
        expr(f"min(IF(zone = {_CORE}, node, NULL)) AS core_leader"),
    )
    offsets = "array(0, near_blocks, near_blocks + core_blocks)"
    counts = "array(near_blocks, core_blocks, far_blocks)"
    block = expr(f"{offsets}[zone] + pmod(hash(node), {counts}[zone])")
    return join_salted(members, component_stats, "component", "node").withColumn(
        "block", block
    )


def _tiles(candidates: DataFrame) -> GroupedData:
    """Group texts into tiles (block pairs), replicating each text once per partner block."""
    return (
        candidates.selectExpr(
            "component",
            "doc_id",
            "node",
            "copies",
            "text",
            "block",
            "explode(partners) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("component", "low", "high")
    )


def _materialize_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is usually much smaller than the corpus, and size its partitions by row count."""
    rows, metrics = materialize_with_metrics(rows, {"rows": "count(*)"})
    return in_full_tasks(rows, metrics["rows"])


def _tile_similarities(tile: pa.Table, settings: JoinSettings) -> np.ndarray:
    """Compute the Jaccard similarity matrix, with zeros for pairs that do not belong to this tile."""
    blocks = tile["block"].to_numpy()
    mask = (
        ~np.eye(len(blocks), dtype=bool)
        if tile["low"][0] == tile["high"][0]
        else blocks[:, None] != blocks
    )
    return mask * shingles.jaccard_matrix(
        tile["text"].combine_chunks(), settings.shingle_words
    )


def _count_links(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    adjacency = _tile_similarities(tile, settings) >= settings.threshold
    nodes = tile["node"]
    leaders = shingles.label_components(adjacency)
    counts = pa.table(
        {
            "node": nodes,
            "links": adjacency @ tile["copies"].to_numpy(),
            "leader": nodes.take(leaders),
        }
    )
    return counts.filter(adjacency.any(axis=1))


def _list_links(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    tile = tile.sort_by("doc_id", null_placement="at_start")
    similarities = np.triu(_tile_similarities(tile, settings))
    left, right = np.nonzero(similarities >= settings.threshold)
    ids = tile["doc_id"]
    return pa.table(
        {
            "left_id": ids.take(left),
            "right_id": ids.take(right),
            "similarity": similarities[left, right],
        }
    )
