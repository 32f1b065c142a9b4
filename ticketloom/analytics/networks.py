"""Graph analysis of businesses connected by shared users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64

from ticketloom.operators.graphs import connected_components, nearest_sources
from ticketloom.operators.relational import join_lookup
from ticketloom.operators.segments import rank_vips
from ticketloom.settings import DEFAULT_RULES, SegmentRules
from ticketloom.sources.schemas import WAREHOUSE_TABLES
from ticketloom.sources.scratch import materialize
from ticketloom.sources.tables import read_tables


def known_memberships(
    businesses: DataFrame, users: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return distinct business-user pairs with both ids in the dimension tables, including soft-deleted records."""
    pairs = memberships.select("business_id", "user_id").distinct()
    pairs = pairs.join(businesses.selectExpr("entity_id AS business_id"), "business_id")
    return materialize(pairs.join(users.selectExpr("entity_id AS user_id"), "user_id"))


def group_businesses(businesses: DataFrame, links: DataFrame) -> DataFrame:
    """Label each business with the lowest id, size and user count of its connected component of shared users."""
    # Linking each user's businesses to the one with the lowest id yields the same components as linking all pairs.
    user_hubs = links.groupBy("user_id").agg(F.min("business_id").alias("home"))
    edges = join_lookup(links, user_hubs, ["user_id"]).filter("home != business_id")
    components = connected_components(edges.selectExpr("home AS a", "business_id AS b"))
    business_components = (
        businesses.selectExpr("entity_id AS node")
        .join(components, "node", "left")
        .selectExpr("node AS business_id", "coalesce(component, node) AS component")
    )
    user_counts = user_hubs.groupBy(col("home").alias("business_id")).agg(
        count("*").alias("users")
    )
    group_stats = (
        business_components.join(user_counts, "business_id", "left")
        .groupBy("component")
        .agg(
            F.min("business_id").alias("group_id"),
            count("*").alias("group_size"),
            expr("coalesce(sum(users), 0) AS group_users"),
        )
    )
    return join_lookup(business_components, group_stats, ["component"]).drop(
        "component"
    )


def measure_vip_distance(links: DataFrame, vips: DataFrame) -> DataFrame:
    """Return the nearest VIP and its distance in ``hops`` for each connected business, breaking ties by lowest id."""
    # Keep users as nodes (a bipartite graph), so a user's edge count is linear rather than quadratic in businesses.
    # Deduplicate users with identical business sets, as the extra branches would prevent path contraction.
    fingerprint = (
        bit_xor(xxhash64("business_id", lit(salt))).alias(salt)
        for salt in ("high", "low")
    )
    business_sets = (
        links.groupBy("user_id")
        .agg(count("*").alias("count"), *fingerprint)
        .filter("count > 1")
    )
    shared_users = (
        business_sets.groupBy("count", "high", "low")
        .agg(F.min("user_id").alias("user_id"))
        .select("user_id")
    )
    edges = join_lookup(links, shared_users, ["user_id"], "left_semi").selectExpr(
        "concat('b', business_id) AS a", "concat('u', user_id) AS b"
    )
    sources = vips.selectExpr(
        "concat('b', business_id) AS node", "business_id AS source"
    )
    return (
        nearest_sources(edges, sources)
        .filter("startswith(node, 'b')")
        .selectExpr(
            "bigint(substr(node, 2)) AS business_id",
            "int(distance DIV 2) AS hops",
            "source AS nearest_vip_id",
        )
    )


def linked_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses that share users, directly or transitively, to find duplicate accounts and merchant groups."""
    businesses, users, memberships = read_tables(
        spark, data_dir, "dim_businesses", "dim_users", "bridge_business_users"
    )
    return group_businesses(
        businesses, known_memberships(businesses, users, memberships)
    )


def vip_link_distance(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Report businesses connected to a VIP through shared users, so their tickets can get the same level of support."""
    orders, businesses, users, memberships = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES
    )
    return measure_vip_distance(
        known_memberships(businesses, users, memberships),
        rank_vips(orders, businesses, rules),
    )
