"""Strict JSON decoding with built-in expressions.

On its own, ``from_json`` accepts trailing content and cannot distinguish a malformed payload from
``{}``. The input is therefore parsed inside a wrapper,
``{SENTINEL:{"text":[TEXT],SENTINEL:null}}``. It is exactly one JSON value if the array has one
element and is followed by the sentinel. The sentinel is a random key, so a payload cannot spoof
the wrapper. A single parse yields the fields, the overall validity and a corrupt-record flag;
only flagged input is validated a second time.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from orderlake.functions.columns import as_column
from orderlake.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL = secrets.token_hex(8)
_STRING_MARKER = " "

# Matches string field values the parser may have normalized: numbers, or nested values that may
# contain them.
_MAYBE_NORMALIZED_PATTERN = r'\A(?:[\[{]|(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z)'
# Matches from the end of the previous number through the next number outside a string literal.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def _parse_wrapped(text: Column | str, value_type: DataType) -> Column:
    prefix = f'{{"{_SENTINEL}":{{"text":['
    suffix = f'],"{_SENTINEL}":null}}}}'
    schema = build_schema(
        **{_SENTINEL: MapType(STRING, ArrayType(value_type)), "damaged": STRING}
    )
    return from_json(
        concat(lit(prefix), as_column(text), lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )


def _unwrap_single_value(wrapper: Column, despite_damage: Column) -> Column:
    content = wrapper[_SENTINEL]
    has_sentinel = get(map_keys(content), 1) == _SENTINEL
    values = content["text"]
    is_usable = wrapper["damaged"].isNull() | despite_damage
    return when(has_sentinel & (size(values) == 1), when(is_usable, get(values, 0)))


def _parse(text: Column | str, value_type: DataType) -> Column:
    """Parse exactly one JSON value that fully conforms to ``value_type``, or return null."""
    return _evaluate_once(
        _parse_wrapped(text, value_type),
        lambda wrapper: _unwrap_single_value(wrapper, lit(False)),
    )


def _is_json(text: Column | str) -> Column:
    """Return whether the text is exactly one valid JSON value.

    The corrupt-record flag alone does not distinguish a type mismatch from a syntax error.
    """
    wrapped = concat(lit("["), as_column(text), lit(f',"{_SENTINEL}"]'))
    return get(_parse_elements(wrapped), 1) == _SENTINEL


def _parse_elements(array_text: Column | str) -> Column:
    return from_json(array_text, "array<string>", _STRICT_JSON_OPTIONS)


def _mark_strings(text: Column | str) -> Column:
    """Prefix every JSON string with a space, so ``"1"`` and ``1`` differ when parsed as strings.

    Once escaped quotes are rewritten as Unicode escapes, every remaining quote is a string
    delimiter, and a space after a closing quote is insignificant whitespace.
    """
    for char in ("\\", '"'):
        text = replace(text, lit(f"\\{char}"), lit(f"\\u{ord(char):04x}"))
    return replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))


def _quote_numbers(text: Column | str) -> Column:
    """Convert each number in valid JSON to a sentinel-delimited string to prevent normalization."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2~{_SENTINEL}"')


def _unquote_numbers(text: Column) -> Column:
    return regexp_replace(text, f'~{_SENTINEL}"?|"?{_SENTINEL}', "")


def _string_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.dataType == STRING])


def _positional_schema(schema: StructType) -> StructType:
    """Rename fields by position, because Spark can't select names that differ only in case."""
    return build_schema(
        **{f"_{index}": field.dataType for index, field in enumerate(schema)}
    )


def _may_be_normalized(record: Column, schema: StructType) -> Column:
    def any_string_matches(fields: Column) -> Column:
        strings = array(
            *(fields[name] for name in _string_fields(_positional_schema(schema)).names)
        )
        return exists(strings, lambda text: text.rlike(_MAYBE_NORMALIZED_PATTERN))

    return _evaluate_once(record.cast(_positional_schema(schema)), any_string_matches)


def _restore_original_text(
    record: Column, quoted_json: Column, schema: StructType
) -> Column:
    """Reparse string fields from ``quoted_json`` to preserve number formatting, such as 1.50."""
    indexed_schema = _positional_schema(schema)

    def restore_fields(fields: Column, strings: Column) -> Column:
        for name in _string_fields(indexed_schema).names:
            fields = fields.withField(name, _unquote_numbers(strings[name]))
        return fields.cast(schema)

    strings = from_json(quoted_json, _string_fields(schema), _STRICT_JSON_OPTIONS).cast(
        _string_fields(indexed_schema)
    )
    restored = get(
        zip_with(array(record.cast(indexed_schema)), array(strings), restore_fields), 0
    )
    return when(_may_be_normalized(record, schema), restored).otherwise(record)


def decode_object(text: Column | str, schema: StructType) -> Column:
    """Decode one JSON object to a struct of ``record`` and ``is_damaged``.

    Field names must match exactly; unknown fields are ignored and missing fields are null. A type
    mismatch nulls only the affected field. ``record`` is null unless the text is exactly one
    object. If ``record`` is non-null, ``is_damaged`` indicates a type mismatch in one of its
    fields. String fields hold non-string values as JSON text, preserving number formatting.
    """

    def build_result(wrapper: Column) -> Column:
        record = _unwrap_single_value(wrapper, despite_damage=_is_json(text))
        if _string_fields(schema):
            record = _evaluate_once(
                record,
                lambda parsed: _restore_original_text(
                    parsed, _quote_numbers(text), schema
                ),
            )
        return struct(
            record.alias("record"), wrapper["damaged"].isNotNull().alias("is_damaged")
        )

    return _evaluate_once(_parse_wrapped(text, schema), build_result)


def decode_array(text: Column | str, schema: StructType) -> Column:
    """Decode one complete JSON array to an array of records, or return null for any other text.

    A non-object element becomes a null record. Such an element makes the whole-array parse fail,
    and only then does decoding fall back to parsing each element separately.
    """
    is_json = _is_json(text)
    fast_path = _evaluate_once(
        _parse_wrapped(text, ArrayType(schema)),
        lambda wrapper: _unwrap_single_value(wrapper, despite_damage=is_json),
    )
    fallback = zip_with(
        _parse_elements(text),
        _parse_elements(_mark_strings(text)),
        lambda element, marked: when(
            marked.startswith("{"), from_json(element, schema, _STRICT_JSON_OPTIONS)
        ),
    )
    records = coalesce(fast_path, when(is_json, fallback))
    if not _string_fields(schema):
        return records

    def restore_number_formatting(records: Column) -> Column:
        quoted_elements = _parse_elements(_quote_numbers(text))
        restored = zip_with(
            records,
            quoted_elements,
            lambda record, quoted: _restore_original_text(record, quoted, schema),
        )
        needs_restore = exists(
            records, lambda record: _may_be_normalized(record, schema)
        )
        return when(needs_restore, restored).otherwise(records)

    return _evaluate_once(records, restore_number_formatting)


def array_length(text: Column | str) -> Column:
    """Return the length of one complete JSON array, or null for any other text."""
    return when(_is_json(text), json_array_length(text))


def encode_object(col_names: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return to_json(struct(*col_names), {"ignoreNullFields": "false"})


def with_null_fields(text: Column | str, field_names: Sequence[str]) -> Column:
    """Set the given top-level fields of a JSON object to null. Returns null on duplicate keys."""
    fields = try_parse_json(_quote_numbers(text)).try_cast("map<string, variant>")
    masked = transform_values(
        fields, lambda name, value: when(~name.isin(*field_names), value)
    )
    return _unquote_numbers(to_json(masked))


def object_fields(text: Column | str) -> Column:
    """Extract a JSON object's top-level fields for use with ``field_name`` and ``field_kind``.

    Keeps the last occurrence of a duplicate key. Returns null unless the text is a single object.
    """
    return _deduplicate_fields(_parse(_mark_strings(text), MapType(STRING, STRING)))


def array_fields(text: Column | str) -> Column:
    """Return ``object_fields`` for each element of one complete JSON array."""
    marked = _mark_strings(text)
    fallback = transform(
        _parse(marked, ArrayType(STRING)),
        lambda element: when(
            element.startswith("{"), _parse(element, MapType(STRING, STRING))
        ),
    )
    objects = coalesce(_parse(marked, ArrayType(MapType(STRING, STRING))), fallback)
    return transform(objects, _deduplicate_fields)


def _deduplicate_fields(parsed: Column) -> Column:
    def deduplicate_entries(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)
        count = size(keys)
        last_occurrences = F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, count), entry.key
            ),
        )
        return when(size(array_distinct(keys)) == count, entries).otherwise(
            last_occurrences
        )

    return _evaluate_once(parsed, deduplicate_entries)


def field_name(field: Column) -> Column:
    """Return the name of a field extracted by ``object_fields``."""
    return substr(field["key"], lit(len(_STRING_MARKER) + 1))


def field_kind(field: Column) -> Column:
    """Return a field's value type: null, string, boolean, array, object, integer or decimal.

    Relies on the parser normalizing numbers with a fraction or exponent to Java's double format.
    """
    value = field["value"]
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.contains(".") | value.contains("Infinity"), "decimal")
        .otherwise("integer")
    )


def field_overflows(field: Column) -> Column:
    """Return whether an integer field overflows a 64-bit long."""
    value = field["value"]
    return (length(value) > 18) & value.try_cast("long").isNull()
