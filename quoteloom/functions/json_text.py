"""Strict JSON handling with Spark's built-in parsers.

By default, these parsers accept single quotes and ``NaN``, ignore content after the first value,
and coerce any value to a string on request. A quote feed needs strict validation: anything other
than a single standard JSON object is malformed, and a field of the wrong type becomes null.

Parsing is the most expensive part of ingestion, so each function parses a typical record once
and reparses only the few that a cheap string check flags as ambiguous.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.columns import with_column_once

_CORRUPT_RECORD_COLUMN = "_flawed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_MAYBE_NON_STRING_PATTERN = r"\A([\[{]|(true|false|-?[0-9][-+.0-9eE]*)\z)"


def is_strict_object(text: Column) -> Column:
    """Return whether the entire string is a single standard JSON object. Never returns null.

    The string is parsed as the first element of an array, followed by its own hash as a sentinel.
    The sentinel is the second element only if the object has no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_valid = text.rlike(r"\A\s*\{") & (
        F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    )
    return F.coalesce(is_valid, F.lit(False))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "STRING", "string")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.isNotNull(), "number")
    )


def parse_object_fields(text: Column) -> Column:
    """Parse the top-level fields of a JSON object into a map of variants."""
    return F.from_json(text, "map<string, variant>", _STRICT_JSON_OPTIONS)


def get_nested_object(text: Column, name: Column) -> Column:
    """Return the field ``name`` as a JSON string, or null if it is not an object."""
    field_text = F.try_element_at(
        F.from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS), name
    )
    may_be_string = text.contains('"{') | _has_escapes(text)
    is_string = may_be_string & _is_string(
        F.try_element_at(parse_object_fields(text), name)
    )
    return F.when(
        ~is_string, F.get(F.regexp_extract_all(field_text, F.lit(r"(?s)\A\{.*"), 0), 0)
    )


def set_fields(text: Column, fields: Mapping[str, Column]) -> Column:
    """Set ``fields`` on a JSON object, preserving all others, including null and unknown fields.

    The new fields are concatenated into the string. The object is reserialised only if it already
    contains one of their keys.
    """
    may_conflict = reduce(or_, map(text.contains, fields), _has_escapes(text))
    has_conflict = may_conflict & F.arrays_overlap(
        F.json_object_keys(text), F.lit(list(fields))
    )
    base_json = F.when(has_conflict, _drop_fields(text, list(fields))).otherwise(text)
    new_fields_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    suffix = F.regexp_replace(
        F.regexp_replace(base_json, r"\A\s*\{\s*", ","), r"\A,\}", "}"
    )
    return F.concat(_drop_last_byte(new_fields_json), suffix)


def with_parsed_record(
    df: DataFrame, text_column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add a ``record`` struct of typed top-level fields, null unless the input is a strict object.

    ``fields`` maps case-sensitive field names to ``double``, ``bigint`` or ``string``. A field
    that is missing, null or of a different JSON type becomes null.
    """
    text, parsed = F.col(text_column), F.col("record")
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**fields, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    df = with_column_once(df, "record", F.from_json(text, schema, _STRICT_JSON_OPTIONS))

    def get_typed_field(name: str) -> Column:
        value = parsed[name]
        if fields[name] != "string":
            return value
        variant = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
        return F.when(
            ~value.rlike(_MAYBE_NON_STRING_PATTERN) | _is_string(variant), value
        )

    # A cleanly parsed object has no trailing content if its only closing brace is the last byte.
    is_well_formed = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    is_flat = text.endswith("}") & ~_drop_last_byte(text).contains("}")
    record = F.struct(*(get_typed_field(name).alias(name) for name in fields))
    is_strict = (is_well_formed & is_flat) | is_strict_object(text)
    return with_column_once(df, "record", F.when(is_strict, record))


def _drop_fields(text: Column, names: list[str]) -> Column:
    """Drop fields from a JSON object, preserving number formats so that 5.0 does not become 5."""
    raw_values = F.from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)

    def serialise_field(name: Column, value: Column, raw: Column) -> Column:
        needs_encoding = raw.isNull() | _is_string(value)
        value_json = F.when(
            needs_encoding, F.coalesce(F.to_json(value), F.lit("null"))
        ).otherwise(raw)
        return F.concat(F.to_json(name.cast("variant")), F.lit(":"), value_json)

    serialised_fields = F.map_zip_with(
        parse_object_fields(text), raw_values, serialise_field
    )
    remaining = F.map_values(
        F.map_filter(serialised_fields, lambda name, _: ~name.isin(names))
    )
    return F.concat(F.lit("{"), F.array_join(remaining, ","), F.lit("}"))


def _is_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"


def _has_escapes(text: Column) -> Column:
    return text.contains("\\")


def _drop_last_byte(text: Column) -> Column:
    return F.substr(text.cast("binary"), F.lit(1), F.octet_length(text) - 1).cast(
        "string"
    )
