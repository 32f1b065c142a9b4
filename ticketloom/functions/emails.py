"""Parse and validate email addresses from the warehouse, which may be malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_like, split

from ticketloom.functions import ColumnOrName
from ticketloom.functions.text import WHITE_SPACE, or_empty


def email_domain(email: ColumnOrName) -> Column:
    """Return the second '@'-separated part without normalizing it, or null if there is no '@'."""
    return get(split(email, "@"), 1)


def is_valid_email(email: ColumnOrName) -> Column:
    """Check for exactly one '@' with text on both sides and no whitespace. Never returns null."""
    part_pattern = f"[^@{WHITE_SPACE}]++"
    return regexp_like(or_empty(email), lit(rf"\A{part_pattern}@{part_pattern}\z"))
