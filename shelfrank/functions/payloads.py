"""Column expressions for parsing an order's serialized item list.

A payload is a JSON array of objects that may also use single-quoted strings and the Python literals ``None``,
``True`` and ``False``. It is parsed by Spark's JSON reader and never evaluated as code.
"""

import operator
import secrets
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_DOUBLE_QUOTED_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED_TAIL_PATTERN = r"(?:[^'\\]++|\\.)*+'"
_STRING_PATTERN = f"\"{_DOUBLE_QUOTED_TAIL_PATTERN}|'{_SINGLE_QUOTED_TAIL_PATTERN}"

# The JSON reader converts unquoted decimals to doubles. Short, plain decimals round-trip unchanged; the others would
# lose precision or be reformatted.
_LOSSLESS_DECIMAL_PATTERN = r"-?(?!0\.000)\d{1,7}+\.(?:0|\d{0,6}[1-9])(?![\deE])"
_LOSSY_NUMBER_PATTERN = rf"(?!{_LOSSLESS_DECIMAL_PATTERN})(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)"

_PYTHON_TO_JSON_LITERALS = {"None": "null", "True": "true", "False": "false"}
_LOSSY_NUMBER_PRECHECK_PATTERN = rf":\s*+(?=[-\d]){_LOSSY_NUMBER_PATTERN}"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_MARKER = "~"
_SENTINEL = f"s{secrets.token_hex(8)}"


def parse_payload_items(payload: Column, keys: Sequence[str]) -> Column:
    """Parse the items into structs with the raw string values of ``keys``. Null if the payload is null or malformed."""
    item_type = StructType([StructField(key, StringType()) for key in keys])
    return _parse_strict_json_array(_normalize_to_json(payload), item_type)


def payload_value_kinds(payload: Column) -> Column:
    """Return one ``(item_key, kind)`` struct per key of each item, or null if the payload is null or malformed.

    ``kind`` is 'null', 'text', 'number' or 'other'. If an item has duplicate keys, the last occurrence is used.
    """
    # Prefix every string with a marker so that '12' and 12 remain distinguishable after both are parsed as strings.
    string_pattern = (
        f"(\")({_DOUBLE_QUOTED_TAIL_PATTERN})|(')({_SINGLE_QUOTED_TAIL_PATTERN})"
    )
    marked_json = _evaluate_once(
        regexp_replace(payload, string_pattern, f"$1$3{_STRING_MARKER}$2$4"),
        _normalize_to_json,
    )
    entries = flatten(
        transform(
            _parse_strict_json_array(marked_json, MapType(StringType(), StringType())),
            _deduplicate_entries,
        )
    )
    return transform(
        entries,
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("item_key"),
            _infer_value_kind(entry["value"]).alias("kind"),
        ),
    )


def _normalize_to_json(payload: Column) -> Column:
    """Quote lossy numbers and convert Python literals to JSON. Cheap prechecks let most payloads skip both rewrites.

    Each regex match is anchored to the end of the previous one and skips whole strings, so string contents are
    never modified.
    """
    return _evaluate_once(_quote_lossy_numbers(payload), _replace_python_literals)


def _quote_lossy_numbers(payload: Column) -> Column:
    prefix_pattern = (
        rf"(?:[^\"':]++|{_STRING_PATTERN}|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+"
    )
    quoted = regexp_replace(
        payload, rf"\G({prefix_pattern})({_LOSSY_NUMBER_PATTERN})", '$1"$2"'
    )
    return when(payload.rlike(_LOSSY_NUMBER_PRECHECK_PATTERN), quoted).otherwise(
        payload
    )


def _replace_python_literals(payload: Column) -> Column:
    """Convert Python literals to JSON, marking each with a tab: whitespace outside a JSON string, invalid inside."""
    prefix_pattern = rf"(?:[^\"'NTF]++|{_STRING_PATTERN})*+"
    converted = regexp_replace(payload, rf"\G({prefix_pattern})([NTF]|\z)", "$1\t$2")
    for literal, json_literal in _PYTHON_TO_JSON_LITERALS.items():
        converted = replace(converted, lit(f"\t{literal}"), lit(f"\t{json_literal}"))
    prechecks = (
        payload.contains(literal) & payload.rlike(rf"{literal}\s*+[,\]}}]")
        for literal in _PYTHON_TO_JSON_LITERALS
    )
    return when(reduce(operator.or_, prechecks), converted).otherwise(payload)


def _parse_strict_json_array(json_text: Column, item_type: DataType) -> Column:
    """Parse ``json_text``, or return null unless the entire string is a single array of objects.

    Spark's JSON reader ignores trailing content after the first value and accepts a single object as an array.
    Wrapping the input in an envelope that must close correctly makes it reject both. The envelope's field name and
    last element use a random sentinel, so a payload can't close the envelope early or inject its own.
    """
    key = item_type.names[0] if isinstance(item_type, StructType) else "seal"
    schema = StructType(
        [
            StructField(_SENTINEL, ArrayType(ArrayType(item_type))),
            StructField("fault", StringType()),
        ]
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), json_text, lit(f',[{{"{key}":"{_SENTINEL}"}}]]}}')
    )
    envelope = from_json(wrapped_json, schema, _JSON_OPTIONS)

    def unwrap(parsed: Column) -> Column:
        items = get(parsed[_SENTINEL], 0)
        is_valid = parsed["fault"].isNull() & (
            get(get(parsed[_SENTINEL], 1), 0)[key] == _SENTINEL
        )
        return when(is_valid & ~exists(items, lambda item: item.isNull()), items)

    return _evaluate_once(envelope, unwrap)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _deduplicate_entries(item: Column) -> Column:
    keys = reverse(map_keys(item))
    entries = reverse(map_entries(item))
    return when(size(array_distinct(keys)) == size(item), entries).otherwise(
        F.filter(
            entries,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
    )


def _infer_value_kind(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "text")
        .when(substring(marked_value, 1, 1).isin("t", "f", "[", "{"), "other")
        .otherwise("number")
    )
