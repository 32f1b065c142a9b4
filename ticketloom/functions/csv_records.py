"""Parse single RFC 4180 records. Spark's CSV reader silently repairs invalid quoting, which hides malformed records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    transform,
    when,
)

from ticketloom.functions import ColumnOrName

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def record_fields(record: ColumnOrName) -> Column:
    """Parse a CSV record into an array of unquoted values, or null if its quoting is malformed."""
    is_valid = regexp_like(record, lit(rf"\A{_FIELD}(?:,{_FIELD})*+(?:\r?\n)?\z"))
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    # Strip the enclosing quotes and unescape doubled quotes.
    return when(
        is_valid,
        transform(fields, lambda field: regexp_replace(field, r'\A"|"("?)', "$1")),
    )


def parse_fields_leniently(record: ColumnOrName) -> Column:
    """Parse a CSV record as a spreadsheet would, treating quotes that do not open or close a field as literal text."""
    quoted_pattern = r'"((?:[^"]++|"")*+)"'
    line = concat(lit(","), regexp_replace(record, r"\r\z", ""))

    def unquote(field: Column) -> Column:
        inner, rest = (
            regexp_extract(field, rf"(?s)\A{quoted_pattern}(.*)", group)
            for group in (1, 2)
        )
        return when(
            field.startswith('"'), concat(replace(inner, lit('""'), lit('"')), rest)
        ).otherwise(field)

    return transform(
        regexp_extract_all(line, lit(f",((?:{quoted_pattern})?+[^,]*+)"), 1), unquote
    )
