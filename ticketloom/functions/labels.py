"""Column expressions for segments, speakers, categories and tag lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    equal_null,
    lit,
    map_from_arrays,
    nullifzero,
    split,
    transform,
    try_element_at,
    when,
)

from ticketloom.functions import ColumnOrName
from ticketloom.functions.json_values import string_array
from ticketloom.functions.text import folded, or_empty, trimmed
from ticketloom.vocabulary import AGENT, CATEGORIES, MERCHANT, SEGMENTS


def segment_rank(segment: ColumnOrName) -> Column:
    """Return a segment's 1-based precedence rank. Unknown values rank last."""
    position = array_position(string_array(SEGMENTS), or_empty(segment))
    return coalesce(nullifzero(position), lit(len(SEGMENTS) + 1))


def speaker(author_id: ColumnOrName, requester_id: ColumnOrName) -> Column:
    """Label a comment's author as merchant if they are the ticket's requester (null-safe), otherwise as agent."""
    return when(equal_null(author_id, requester_id), MERCHANT).otherwise(AGENT)


def standard_category(category: ColumnOrName) -> Column:
    """Return a category's canonical name, ignoring case and surrounding whitespace, or null if it is unknown."""
    canonical_names = map_from_arrays(
        string_array(name.lower() for name in CATEGORIES), string_array(CATEGORIES)
    )
    return try_element_at(canonical_names, folded(category))


def joined_tags(tags: ColumnOrName) -> Column:
    """Join non-null tags with commas for display in reports, returning '' if there are none."""
    return or_empty(array_join(tags, ","))


def split_tag_names(tag_names: ColumnOrName) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty tag names."""
    return array_distinct(
        array_remove(transform(split(or_empty(tag_names), ","), trimmed), "")
    )
