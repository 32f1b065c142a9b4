"""Column expressions for integer parsing and monetary totals."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, zeroifnull

from ticketloom.functions import ColumnOrName


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return regexp_extract(text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer, accepting spreadsheet-style values such as ``12.0``. Return null if invalid."""
    return regexp_replace(text, r"\.0*\z", "").try_cast("bigint")


def sum_euros(total: ColumnOrName) -> Column:
    """Cast a monetary total to a maximum-precision decimal, replacing null (an empty sum) with 0."""
    return zeroifnull(total).cast("decimal(38,2)")
