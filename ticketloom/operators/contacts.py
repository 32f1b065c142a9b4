"""Build business contact lists and attribute tickets to businesses by email address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ticketloom.functions.emails import email_domain
from ticketloom.functions.labels import segment_rank
from ticketloom.functions.text import folded, has_text
from ticketloom.operators.ordering import scan_in_order
from ticketloom.operators.relational import (
    materialize_and_broadcast_if_small,
    broadcast_if_small,
    first_row_per_group,
    join_lookup,
)
from ticketloom.operators.segments import segment_businesses
from ticketloom.settings import DEFAULT_RULES, SegmentRules
from ticketloom.sources.scratch import materialize
from ticketloom.vocabulary import BUSINESS_COLUMNS

# Sort order within a business: role contacts by role and user, then domain contacts by email.
# Nulls and duplicates are kept.
CONTACT_ORDER = ("by_domain", "roles", "user_id", "email")

# The directory's business columns, aliased to the names used on tickets.
_BUSINESS_COLUMNS = (
    "business_id",
    "type AS business_type",
    "order_count AS business_order_count",
)


def member_emails(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Inner join memberships to users, including deleted users, to add ``user_email``."""
    return memberships.join(
        users.selectExpr("entity_id AS user_id", "entity_email AS user_email"),
        "user_id",
    )


def role_contacts(
    segments: DataFrame, users: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the users with a role at each business, one row per membership. Unverified businesses are excluded."""
    businesses = segments.filter("type != 'unverified'").selectExpr(
        *_BUSINESS_COLUMNS, "main_email AS business_email"
    )
    return join_lookup(member_emails(users, memberships), businesses, ["business_id"])


def domain_contacts(
    vips: DataFrame,
    users: DataFrame,
    memberships: DataFrame,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Return non-deleted users on each VIP's email domain, flagging emails already among its role contacts."""
    domains = vips.select("business_id", email_domain("main_email").alias("domain"))
    domains = broadcast_if_small(
        domains.filter(~col("domain").isin(*rules.ignored_domains)), rules.vip_count
    )
    members = (
        memberships.join(domains, "business_id", "left_semi")
        .select("business_id", "user_id")
        .distinct()
    )
    role_emails = (
        member_emails(users, materialize_and_broadcast_if_small(members))
        .selectExpr("business_id", "user_email AS email", "true AS listed")
        .distinct()
    )
    domain_users = (
        users.filter("deleted_at IS NULL")
        .selectExpr("entity_id AS user_id", "entity_email AS email")
        .withColumn("domain", email_domain("email"))
        .join(domains, "domain")
    )
    return join_lookup(
        domain_users,
        materialize_and_broadcast_if_small(role_emails),
        ["business_id", "email"],
        "left",
    ).selectExpr(
        "business_id",
        "user_id",
        "domain",
        "email",
        "listed IS NOT NULL AS already_listed",
    )


def contact_entries(
    segments: DataFrame,
    users: DataFrame,
    memberships: DataFrame,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Union role contacts and VIP domain contacts, with each entry's occurrence count in ``copies``."""
    distinct_memberships = memberships.groupBy("business_id", "user_id", "roles").agg(
        count("*").alias("copies")
    )
    by_role = role_contacts(segments, users, distinct_memberships).selectExpr(
        *BUSINESS_COLUMNS,
        "false AS by_domain",
        "roles",
        "user_id",
        "user_email AS email",
        "copies"
    )
    vips = segments.filter("type = 'vip'")
    by_domain = (
        domain_contacts(vips, users, memberships, rules)
        .filter("NOT already_listed")
        .join(
            broadcast_if_small(vips.selectExpr(*_BUSINESS_COLUMNS), rules.vip_count),
            "business_id",
        )
        .selectExpr(*BUSINESS_COLUMNS, "true AS by_domain", "email", "1L AS copies")
    )
    return by_role.unionByName(by_domain, allowMissingColumns=True)


def build_segments_and_contacts(
    orders: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    memberships: DataFrame,
    rules: SegmentRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return segments (one row per business) and contacts (one row per contact), scanning orders only once."""
    segments = materialize(segment_businesses(orders, businesses, rules))
    return segments, contact_entries(segments, users, memberships, rules)


def number_contacts(contacts: DataFrame) -> DataFrame:
    """Number each business's contacts, one row per occurrence. Lists are never collected, so they can be any size."""
    running_totals = scan_in_order(
        contacts, ["business_id"], CONTACT_ORDER, {"last_no": "copies"}
    )
    return running_totals.selectExpr(
        "business_id",
        "explode(sequence(last_no - copies + 1, last_no)) AS contact_no",
        "business_type",
        "IF(by_domain, 'domain', 'role') AS source",
        "email",
    )


def resolve_email_owners(segments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Map each normalized ``email`` to one business, breaking ties by segment rank and then business ID."""
    addresses = contacts.select(*BUSINESS_COLUMNS, "email").union(
        segments.selectExpr(*_BUSINESS_COLUMNS, "main_email")
    )
    candidates = addresses.filter(has_text("email")).withColumn(
        "email", folded("email")
    )
    return first_row_per_group(
        candidates, ["email"], [segment_rank("business_type"), "business_id"]
    )


def attribute_tickets(tickets: DataFrame, owners: DataFrame) -> DataFrame:
    """Left join tickets to businesses on the requester's email. Unmatched tickets have null business columns."""
    requests = tickets.selectExpr("id AS ticket_id", "subject", "requester_email")
    attributed = join_lookup(
        requests.withColumn("email", folded("requester_email")),
        owners,
        ["email"],
        "left",
    )
    return attributed.select(
        "ticket_id", *BUSINESS_COLUMNS, "subject", "requester_email"
    )
