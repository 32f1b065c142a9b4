"""Required schemas for the input tables. Extra columns are ignored."""

from ticketloom.vocabulary import ISSUE_FIELDS

# Source tables for the business directory.
WAREHOUSE_TABLES = (
    "fct_orders",
    "dim_businesses",
    "dim_users",
    "bridge_business_users",
)

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "fct_orders": {
        "order_id": "bigint",
        "entity_id": "bigint",
        "status": "string",
        "created_at": "date",
        "pay_amount_eur": "decimal(18,2)",
        "loaded_at": "timestamp",
    },
    "dim_businesses": {
        "entity_id": "bigint",
        "entity_email": "string",
        "verification_status": "string",
        "verification_success_at": "timestamp",
        "verification_first_success_at": "timestamp",
        "deleted_at": "timestamp",
    },
    "dim_users": {
        "entity_id": "bigint",
        "entity_email": "string",
        "deleted_at": "timestamp",
    },
    "bridge_business_users": {
        "business_id": "bigint",
        "user_id": "bigint",
        "roles": "string",
    },
    "support_tickets": {
        "id": "bigint",
        "requester_id": "bigint",
        "requester_email": "string",
        "subject": "string",
        "status": "string",
        "priority": "string",
        "channel": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "solved_at": "timestamp",
        "followup_of": "bigint",
        "satisfaction": "string",
        "reviewed_category": "string",
        "reviewed_tags": "array<string>",
    },
    "ticket_comments": {
        "comment_id": "bigint",
        "ticket_id": "bigint",
        "author_id": "bigint",
        "body": "string",
        "created_at": "timestamp",
    },
    "ticket_lines": {"line_no": "bigint", "raw_line": "string"},
    "ticket_metadata": {
        "row_no": "bigint",
        "business_type": "string",
        "id": "bigint",
        "business_id": "bigint",
        "business_order_count": "bigint",
        "subject": "string",
    },
    "model_calls": {
        "call_id": "bigint",
        "stage": "string",
        "ticket_id": "bigint",
        "provider": "string",
        "called_at": "timestamp",
        "latency_ms": "int",
        "http_status": "int",
        "reply": "string",
    },
    "issue_rows": {
        "row_no": "bigint",
        "ticket_id": "bigint",
        "business_id": "bigint",
        "business_type": "string",
        "business_order_count": "bigint",
        "summary": "string",
        "raw_discovery_tags": "array<string>",
        **dict.fromkeys(ISSUE_FIELDS, "string"),
        "analysed_at": "timestamp",
    },
    "report_records": {"record_no": "bigint", "raw_record": "string"},
    "issue_taxonomy": {
        "tag_name": "string",
        "definition": "string",
        "raw_tags": "array<string>",
    },
    "closing_notes": {
        "note_id": "bigint",
        "ticket_id": "bigint",
        "author_id": "bigint",
        "note": "string",
        "written_at": "timestamp",
    },
}


def table_ddl(name: str) -> str:
    """Return a table's schema as a DDL string for Spark's readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[name].items()
    )
