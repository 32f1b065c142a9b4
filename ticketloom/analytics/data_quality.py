"""Data quality checks for the warehouse, ticket listings and legacy reports, where errors silently distort results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_list, count, count_if, sort_array

from ticketloom.functions.emails import is_valid_email
from ticketloom.functions.labels import split_tag_names
from ticketloom.functions.text import folded
from ticketloom.operators.contacts import member_emails
from ticketloom.operators.listings import deduplicate_listings
from ticketloom.operators.relational import (
    materialize_and_broadcast_if_small,
    join_lookup,
)
from ticketloom.operators.report_records import parse_records, sound_records
from ticketloom.operators.segments import segment_businesses
from ticketloom.settings import DEFAULT_RULES, SegmentRules
from ticketloom.sources.schemas import WAREHOUSE_TABLES
from ticketloom.sources.store import open_store
from ticketloom.sources.tables import read_table, read_tables

# Integrity check names, keyed by warehouse table.
INTEGRITY_CHECKS = {
    "fct_orders": (
        "order_unknown_business",
        "order_repeated",
        "order_status_variant",
        "paid_order_incomplete",
    ),
    "dim_businesses": (
        "business_null_status",
        "business_success_undated",
        "business_bad_email",
    ),
    "dim_users": ("user_bad_email", "user_shared_email"),
    "bridge_business_users": (
        "membership_unknown_business",
        "membership_unknown_user",
        "membership_repeated",
    ),
}

_STALE_REASON = """
    CASE WHEN business_id IS NULL THEN 'no_business'
         WHEN business_known IS NULL THEN 'unknown_business'
         WHEN current_type IS NULL THEN 'no_segment'
         ELSE 'moved' END
"""


def find_integrity_violations(
    orders: DataFrame, businesses: DataFrame, users: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each violation as a JSON ``record`` per failed check, with the number of ``failed_rows`` it represents."""
    business_checks = {
        "business_null_status": "verification_status IS NULL",
        "business_success_undated": "verification_status = 'success' AND verification_success_at IS NULL",
        "business_bad_email": "NOT _valid_email",
    }
    return (
        _find_order_violations(orders, businesses)
        .union(
            _select_failing_rows(
                businesses.withColumn("_valid_email", is_valid_email("entity_email")),
                business_checks,
            )
        )
        .union(_find_user_violations(users))
        .union(_find_membership_violations(memberships, businesses, users))
    )


def count_integrity_violations(
    violations: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check with its checked and failed row counts."""
    checked_counts = (
        tables[table]
        .selectExpr("count(*) AS checked_rows")
        .selectExpr(f"explode(array{checks}) AS check_name", "checked_rows")
        for table, checks in INTEGRITY_CHECKS.items()
    )
    failed_counts = violations.groupBy("check_name").agg(
        F.sum("failed_rows").alias("failed_rows")
    )
    return (
        reduce(DataFrame.union, checked_counts)
        .join(failed_counts, "check_name", "left")
        .fillna(0)
    )


def find_shared_emails(
    businesses: DataFrame, users: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return normalized emails shared by multiple known businesses, as either a main or a member address."""
    main_emails = businesses.selectExpr(
        "entity_id AS business_id", "entity_email AS email", "true AS is_main"
    )
    pairs = memberships.select("business_id", "user_id").distinct()
    members = join_lookup(
        member_emails(users, pairs),
        main_emails.select("business_id"),
        ["business_id"],
        "left_semi",
    )
    return (
        main_emails.union(members.selectExpr("business_id", "user_email", "false"))
        .groupBy(folded("email").alias("email"), "business_id")
        .agg(bool_or("is_main").alias("is_main"))
        .filter("email != ''")
        .groupBy("email")
        .agg(
            count("*").alias("business_count"),
            count_if("is_main").alias("main_email_count"),
            sort_array(collect_list("business_id")).alias("business_ids"),
        )
        .filter("business_count > 1")
    )


def find_stale_listings(
    metadata: DataFrame, businesses: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return tickets whose listed segment differs from their business's current segment, with the reason."""
    current_segments = businesses.selectExpr(
        "entity_id AS business_id", "true AS business_known"
    ).join(
        segments.selectExpr("business_id", "type AS current_type"),
        "business_id",
        "left",
    )
    return (
        join_lookup(
            deduplicate_listings(metadata), current_segments, ["business_id"], "left"
        )
        .filter("current_type IS DISTINCT FROM business_type")
        .selectExpr(
            "ticket_id",
            "business_id",
            "business_type AS listed_type",
            "current_type",
            f"{_STALE_REASON} AS reason",
        )
    )


def reconcile_tags(final_report: DataFrame) -> DataFrame:
    """Count the distinct tag sets across each ticket's rows and compute their union and intersection."""
    tag_set = sort_array(split_tag_names("subcategory")).alias("tags")
    # Attribute each set's counts to its first tag only, so summing over the exploded tags does not double count.
    return (
        final_report.groupBy("ticket_id", tag_set)
        .agg(count("*").alias("records"))
        .selectExpr("ticket_id", "records", "posexplode_outer(tags) AS (place, tag)")
        .groupBy("ticket_id", "tag")
        .agg(
            count("*").alias("sets"),
            F.expr("count_if(coalesce(place, 0) = 0) AS variants"),
            F.expr("sum(IF(coalesce(place, 0) = 0, records, 0)) AS records"),
        )
        .groupBy("ticket_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("variants").alias("variants"),
            F.expr(
                "sort_array(collect_list(struct(tag, sets)) FILTER (WHERE tag IS NOT NULL)) AS tags"
            ),
        )
        .selectExpr(
            "ticket_id",
            "record_count",
            "variants",
            "variants > 1 AS conflicting",
            "tags.tag AS all_tags",
            "filter(tags, entry -> entry.sets = variants).tag AS agreed_tags",
        )
    )


def warehouse_integrity_checks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count the warehouse integrity violations that would distort the directory, and write the failing rows."""
    tables = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    with open_store(spark, output_dir, "integrity").commit("checks") as commit:
        commit.overwrite("faults", find_integrity_violations(*tables))
    return count_integrity_violations(
        commit.written("faults"), dict(zip(WAREHOUSE_TABLES, tables))
    )


def shared_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contact emails that map to multiple businesses, making ticket attribution ambiguous."""
    return find_shared_emails(
        *read_tables(
            spark, data_dir, "dim_businesses", "dim_users", "bridge_business_users"
        )
    )


def stale_ticket_segments(
    spark: SparkSession, data_dir: str, *, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Report tickets whose manually maintained listing no longer matches the directory."""
    metadata, orders, businesses = read_tables(
        spark, data_dir, "ticket_metadata", "fct_orders", "dim_businesses"
    )
    return find_stale_listings(
        metadata, businesses, segment_businesses(orders, businesses, rules)
    )


def report_tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tickets with conflicting tags in a legacy final report that was tagged row by row."""
    return reconcile_tags(
        sound_records(parse_records(read_table(spark, data_dir, "report_records")))
    )


def _find_order_violations(orders: DataFrame, businesses: DataFrame) -> DataFrame:
    """Check orders, shuffling only ids: order ids to find duplicates and business ids to find the few unknown ones."""
    unknown_ids = (
        orders.select("entity_id").distinct().join(businesses, "entity_id", "left_anti")
    )
    unknown_ids = materialize_and_broadcast_if_small(
        unknown_ids.selectExpr("entity_id", "true AS _unknown")
    )
    enriched_orders = join_lookup(
        orders, unknown_ids, ["entity_id"], "left"
    ).withColumn("_status", folded("status"))
    checks = {
        "order_unknown_business": "entity_id IS NULL OR _unknown",
        "order_status_variant": "status != 'paid' AND _status = 'paid'",
        "paid_order_incomplete": "status = 'paid' AND (created_at IS NULL OR pay_amount_eur IS NULL)",
    }
    id_counts = orders.groupBy("order_id").agg(count("*").alias("_copies"))
    return _select_failing_rows(enriched_orders, checks).union(
        _select_failing_rows(id_counts, {"order_repeated": "_copies - 1"})
    )


def _find_user_violations(users: DataFrame) -> DataFrame:
    users = users.withColumns(
        {
            "_email": folded("entity_email"),
            "_valid_email": is_valid_email("entity_email"),
        }
    )
    shared_emails = (
        users.filter("_email != ''")
        .groupBy("_email")
        .agg(F.expr("count(*) > 1 AS _shared"))
        .filter("_shared")
    )
    checks = {"user_bad_email": "NOT _valid_email", "user_shared_email": "_shared"}
    return _select_failing_rows(
        join_lookup(users, shared_emails, ["_email"], "left"), checks
    )


def _find_membership_violations(
    memberships: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    enriched_memberships = (
        memberships.groupBy(*memberships.columns)
        .agg(count("*").alias("_copies"))
        .join(
            users.selectExpr("entity_id AS user_id", "true AS _known_user"),
            "user_id",
            "left",
        )
        .join(
            businesses.selectExpr(
                "entity_id AS business_id", "true AS _known_business"
            ),
            "business_id",
            "left",
        )
    )
    checks = {
        "membership_unknown_business": "IF(_known_business, 0, _copies)",
        "membership_unknown_user": "IF(_known_user, 0, _copies)",
        "membership_repeated": "_copies - 1",
    }
    return _select_failing_rows(enriched_memberships, checks)


def _select_failing_rows(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return one JSON record per input row and failed check, omitting columns prefixed with '_'.

    Each check is a SQL expression: either a failure predicate or a count of failed rows.
    """
    count_exprs = {name: f"bigint({check})" for name, check in checks.items()}
    map_entries = ", ".join(f"'{name}', {expr}" for name, expr in count_exprs.items())
    record_columns = ", ".join(
        column for column in df.columns if not column.startswith("_")
    )
    return (
        df.filter(" OR ".join(f"{expr} > 0" for expr in count_exprs.values()))
        .selectExpr(
            f"to_json(struct({record_columns})) AS record",
            f"explode(map({map_entries})) AS (check_name, failed_rows)",
        )
        .filter("failed_rows > 0")
    )
