"""Column functions for trimming, case normalization and cleaning helpdesk messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
)

from ticketloom.functions import ColumnOrName

# All Unicode whitespace characters. Spark's `trim` and Java's `\s` each cover only a subset.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = f"[{WHITE_SPACE}]"
NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]"


def trimmed(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text to normalize user input or model output for comparison."""
    return lower(trimmed(text))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return regexp_like(or_empty(text), lit(f"[^{WHITE_SPACE}]"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return ~has_text(text)


def words(text: ColumnOrName) -> Column:
    """Extract the alphanumeric tokens from the text, in order."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def strip_markup(text: ColumnOrName) -> Column:
    """Remove all ``<...>`` tags, including multiline ones. ``<>`` and HTML entities are preserved."""
    # The second alternative matches and preserves an unclosed tag in one step, to avoid rescanning from every '<'
    # in text that has many of them, such as logs.
    return regexp_replace(text, r"<(?:[^>]++>|(?<=(<))([^>]*+)\z)", "$1$2")


def strip_emphasis(text: ColumnOrName) -> Column:
    """Remove all ``*`` and ``_`` characters, even inside words."""
    return replace(replace(text, lit("*")), lit("_"))


def collapse_blank_lines(text: ColumnOrName) -> Column:
    """Replace each run of blank lines with a single newline."""
    return regexp_replace(text, f"\n{SPACE_PATTERN}*\n", "\n")


def cleaned_message(body: ColumnOrName) -> Column:
    """Strip markup, emphasis markers, blank lines and surrounding whitespace from a comment body."""
    return trimmed(collapse_blank_lines(strip_emphasis(strip_markup(body))))


def has_text_after_cleaning(body: ColumnOrName) -> Column:
    """Check whether ``cleaned_message`` would be non-empty. Short-circuits at the first retained character."""
    return regexp_like(
        or_empty(body), lit(rf"(?s)\A(?:[{WHITE_SPACE}*_]++|<[^>]++>)*+.")
    )


def whole_phrase_pattern(phrase: ColumnOrName) -> Column:
    """Build a regex that matches the phrase literally, with no letter or digit on either side."""
    escaped_phrase = replace(phrase, lit(r"\E"), lit(r"\E\\E\Q"))
    return concat(
        lit(rf"(?:\A|{NON_WORD_PATTERN})\Q"),
        escaped_phrase,
        lit(rf"\E(?:\z|{NON_WORD_PATTERN})"),
    )
