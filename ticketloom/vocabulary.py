"""Constants shared by all pipeline stages and reports."""

# Customer segments, in order of precedence.
SEGMENTS = ("vip", "verified", "previously_verified", "unverified")

# Technical issue categories.
CATEGORIES = (
    "Platform Functionality",
    "Payments & Funds",
    "KYC & Verification",
    "API & Integrations",
    "Other",
)

# Label for tickets with no technical issue.
NO_ISSUE = "none"

# Speaker roles in a conversation.
MERCHANT = "Merchant"
AGENT = "Agent"

# Stage names used when logging model calls.
EXTRACT_STAGE = "extract"
TAG_STAGE = "tag"

# Fields recorded for each technical issue.
ISSUE_FIELDS = (
    "category",
    "subcategory",
    "user_intent_failed",
    "error_code",
    "system_message",
    "affected_component",
    "description",
    "resolution",
    "root_cause_hypothesis",
)

# Columns describing the business that a ticket belongs to.
BUSINESS_COLUMNS = ("business_id", "business_type", "business_order_count")

# Columns of the issue report and the final report, in output order.
REPORT_COLUMNS = (
    "ticket_id",
    *BUSINESS_COLUMNS,
    "summary",
    "raw_discovery_tags",
    *ISSUE_FIELDS,
)
