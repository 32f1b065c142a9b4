"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, ignores trailing text and coerces any value to a string.
A valid document is parsed once. It is re-parsed with variants to check types only when a string looks like a coerced
value. String values are never read from variants, because variants decode them with the JVM's default charset, which
may not be UTF-8 on Java 17.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from ticketloom.functions import ColumnOrName

# By default, the parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Matches a number, boolean, array or object that `from_json` has coerced to a string.
_NON_STRING_PATTERN = (
    r'(?s)\A(?:-?[0-9][0-9.eE+-]*+|"-?Infinity"|true|false|\[.*\]|\{.*\})\z'
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_strict_object(text: ColumnOrName, fields_ddl: str = "") -> Column:
    """Parse text into a struct of the given fields; null unless it is a single strict JSON object matching them."""
    # The parser stops after the first value. Wrapping the input makes trailing text a syntax error.
    wrapped = concat(lit('{"wrapper":[{"value":'), text, lit("}]}"))
    schema = f"wrapper array<struct<value struct<{fields_ddl}>>>, damage string"
    parsed = array(
        from_json(wrapped, schema, {**_STRICT_JSON_OPTIONS, **UNLIMITED_STRING_OPTIONS})
    )
    valid_document = get(
        F.filter(parsed, lambda document: document["damage"].isNull()), 0
    )
    return get(valid_document["wrapper"], 0)["value"]


def all_strings(variants: Column) -> Column:
    """Check whether a variant array contains only strings and nulls. True if the array itself is null."""
    return coalesce(forall(variants, _is_string_or_null), lit(True))


def all_originally_strings(strings: Column, variants: Column) -> Column:
    """Check that all ``strings`` were JSON strings or nulls. ``variants`` is evaluated only if a value is ambiguous."""
    return when(
        exists(strings, lambda text: text.rlike(_NON_STRING_PATTERN)),
        all_strings(variants),
    ).otherwise(True)


def to_json_scalar(value: ColumnOrName) -> Column:
    """Serialize a number, boolean, string or null as JSON."""
    return btrim(to_json(array(value)), lit("[]"))


def nan_as_null(document: ColumnOrName) -> Column:
    """Replace each bare ``NaN`` (how data frames write missing values) with ``null``, leaving strings unchanged."""
    return regexp_replace(
        document, r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN', "$1null"
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a constant ``array<string>`` column that keeps its element type when empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def _is_string_or_null(value: Column) -> Column:
    # Exclude arrays and objects first, because `schema_of_variant` would decode their keys.
    as_object, as_array = (
        try_variant_get(value, "$", data_type)
        for data_type in ("struct<>", "array<boolean>")
    )
    is_scalar = isnull(as_object) & isnull(as_array)
    type_name = coalesce(schema_of_variant(value), lit("VOID"))
    return when(is_scalar, type_name.isin("STRING", "VOID")).otherwise(False)
