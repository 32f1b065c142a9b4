"""Resolve each ticket's business and segment from the per-segment ticket lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, min_by, struct

from ticketloom.functions.labels import segment_rank
from ticketloom.operators.relational import first_row_per_group
from ticketloom.vocabulary import BUSINESS_COLUMNS, SEGMENTS


def deduplicate_listings(metadata: DataFrame) -> DataFrame:
    """Keep one row per ``ticket_id``: the first in its highest-ranking segment. Extra columns pass through."""
    return first_row_per_group(
        _valid_listings(metadata), ["ticket_id"], ["_segment", "row_no"]
    ).drop("_segment", "row_no")


def listed_tickets(tickets: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join the deduplicated listings to ``tickets`` to add ``requester_id``."""
    requesters = tickets.selectExpr("id AS ticket_id", "requester_id")
    return deduplicate_listings(metadata).join(requesters, "ticket_id")


def audit_listings(metadata: DataFrame) -> DataFrame:
    """Return each ticket's selected listing, its listing count, and a flag for segment or business conflicts."""
    return (
        _valid_listings(metadata)
        .groupBy("ticket_id")
        .agg(
            min_by(struct(*BUSINESS_COLUMNS), struct("_segment", "row_no")).alias(
                "listing"
            ),
            count("*").alias("row_count"),
            expr(
                "CAST(bit_count(bit_or(shiftleft(1, _segment))) AS bigint) AS segment_count"
            ),
            count_distinct("business_id").alias("business_count"),
        )
        .selectExpr(
            "ticket_id",
            "listing.business_type",
            "listing.business_id",
            "listing.business_order_count",
            "row_count",
            "segment_count",
            "business_count",
            "segment_count > 1 OR business_count > 1 AS conflicting",
        )
    )


def _valid_listings(metadata: DataFrame) -> DataFrame:
    return (
        metadata.filter(f"id IS NOT NULL AND business_type IN {SEGMENTS}")
        .withColumnRenamed("id", "ticket_id")
        .withColumn("_segment", segment_rank("business_type").cast("int"))
    )
