"""Parse JSON object fields while preserving each value's original JSON type.

With a string schema, `from_json` cannot distinguish 7 from "7" or [] from "[]", normalizes 1.50 to 1.5 and ignores
anything after the first object. Ambiguous values are therefore rewritten as *tagged* strings before parsing: a literal
such as 1.50 or true becomes "=1.50:" or "=true:", and a string that might start with a bracket or the tag is prefixed,
as in "=:[]". A value's prefix then identifies its type, and all processing stays in the JVM.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstead.functions.columns import ColumnOrName, quoted
from loadstead.functions.text import read_integer, read_iso_date

_TAG = "="
_STRING_TAG = "=:"

_CHARACTERS = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_LITERAL = r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false)(?=\s*+[,}])"
_NEEDS_TAG = rf'\s*+(?:{_LITERAL}|"[{_TAG}\[{{\\])'
# Each match resumes where the previous one ended and consumes whole strings, so no match starts inside a string.
_UP_TO_VALUE = rf'\G((?:"{_CHARACTERS}"|:(?!{_NEEDS_TAG})|[^":])*+:\s*+)'
_AMBIGUOUS_VALUE = rf'(?s){_UP_TO_VALUE}(?:({_LITERAL})|"({_CHARACTERS})")'

# Sentinel value for the object appended to the payload. After tagging, no payload value can equal it.
_END = f"{_TAG}end"
# Wrapper field for the array. The name is random so that a payload cannot inject a duplicate field to override it.
_ITEMS = f"items_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse(payload: ColumnOrName, object_type: str, sentinel_field: str) -> Column:
    """Return a one-element array if the payload is exactly one complete JSON object, otherwise an empty array.

    The payload is wrapped in an array, followed by a sentinel. It is complete if the sentinel is the second element.
    """
    tagged = F.regexp_replace(payload, _AMBIGUOUS_VALUE, f'$1"{_TAG}$2:$3"')
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS}":['),
        tagged,
        F.lit(f",{json.dumps({sentinel_field: _END})}]}}"),
    )
    parsed = F.from_json(
        wrapped, f"{_ITEMS} array<{object_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def is_complete(record: Column) -> Column:
        first = F.get(record[_ITEMS], 0)
        second = F.get(record[_ITEMS], 1)
        return (
            record.broken.isNull()
            & first.isNotNull()
            & (second[sentinel_field] == _END)
        )

    return F.transform(
        F.filter(F.array(parsed), is_complete), lambda record: record[_ITEMS][0]
    )


def parse_fields(payload: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into an array of at most one struct. Missing and JSON null fields are null.

    Field names must match exactly. For duplicate keys, the last value is used.
    """
    struct_fields = ", ".join(
        f"{quoted(name)}: string" for name in dict.fromkeys(field_names)
    )
    return _parse(payload, f"struct<{struct_fields}>", field_names[0])


def parse_all_fields(payload: ColumnOrName) -> Column:
    """Parse all top-level fields into an array of at most one map. Read the map with `field_entries`."""
    return _parse(payload, "map<string, string>", "end")


def field_entries(record: ColumnOrName) -> Column:
    """Return the `key`/`value` entries of a `parse_all_fields` map, keeping the last value for duplicate keys."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    sorted_keys = F.sort_array(
        F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
    )
    next_keys = F.slice(sorted_keys, 2, F.size(keys))
    last_indices = F.zip_with(
        sorted_keys,
        next_keys,
        lambda curr, nxt: F.when(~curr.key.eqNullSafe(nxt.key), curr.at),
    )
    values = F.map_values(record)
    deduplicated = F.transform(
        F.array_compact(last_indices),
        lambda i: F.struct(keys[i].alias("key"), values[i].alias("value")),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def _is_untagged_string(value: Column) -> Column:
    return ~F.substring(value, 1, 1).isin(_TAG, "[", "{")


def json_type(value: Column) -> Column:
    """Return the value's JSON type: string, integer, fraction, boolean, array, object or null."""
    return (
        F.when(value.isNull(), "null")
        .when(_is_untagged_string(value) | value.startswith(_STRING_TAG), "string")
        .when(value.isin(f"{_TAG}true:", f"{_TAG}false:"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.rlike("[.eE]"), "fraction")
        .otherwise("integer")
    )


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    untagged = F.substr(value, F.lit(len(_STRING_TAG) + 1))
    return F.when(_is_untagged_string(value), value).when(
        value.startswith(_STRING_TAG), untagged
    )


def literal_text(value: Column) -> Column:
    """Return the original text of a JSON number or boolean, or null for any other type."""
    return F.when(
        value.startswith(_TAG) & ~value.startswith(_STRING_TAG),
        F.btrim(value, F.lit(_STRING_TAG)),
    )


def typed_value(value: Column, data_type: str) -> Column:
    """Cast the value to `data_type`. Invalid values, arrays and objects become null."""
    if data_type == "date":
        return read_iso_date(string_value(value))
    text = F.coalesce(string_value(value), literal_text(value))
    if data_type == "string":
        return text
    return (
        read_integer(text)
        if data_type in ("bigint", "int", "smallint", "tinyint")
        else text
    ).try_cast(data_type)
