"""Strict, lossless JSON parsing that accepts exactly one well-formed value.

``from_json`` ignores trailing content, coerces a single object to a one-element array, and skips
fields it cannot parse. To detect these cases, the text is parsed as the first of two elements in
an envelope with a corrupt-record column. The second element is a sentinel derived from the text's
hash, which the parser only reaches if nothing follows the value.

``from_json`` also rounds numbers and rejects very long ones. Numbers are therefore quoted before
parsing and tagged to distinguish them from strings. Every field is read as a string, which can
represent any JSON value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}
_SENTINEL_KEY = "_seal"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NON_STRING_OR_NUMBER = r'[^"0-9-]++'
_END_OF_VALUE = r"(?=\s*+[,\]}])"
# Each match is anchored to the end of the previous one, so it cannot start inside a string.
_NEXT_NUMBER = (
    rf'\G((?:"{_STRING_BODY}"|{_NON_STRING_OR_NUMBER})*+)({_NUMBER}){_END_OF_VALUE}'
)
_NEXT_NUMBER_OR_STRING = rf'\G((?:"{_STRING_BODY}"\s*+:|{_NON_STRING_OR_NUMBER})*+)(?:({_NUMBER})|"({_STRING_BODY})"){_END_OF_VALUE}'


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``text`` into a struct of ``keys``, or null if it is not exactly one JSON object.

    Strings are unescaped. Other values are returned as JSON text, with numbers preserved verbatim.
    """
    tag = concat(lit("#"), F.hex(xxhash64(text)), lit("#"))
    tagged_text = regexp_replace(
        text, _NEXT_NUMBER, format_string('$1"%s$2%s"', tag, tag)
    )

    def strip_tags(value: Column) -> Column:
        for marker in (concat(lit('"'), tag), concat(tag, lit('"')), tag):
            value = replace(value, marker)
        return value

    def extract_if_valid(fields: Column, trailer: Column, sentinel: Column) -> Column:
        values = struct(*(strip_tags(fields[key]).alias(key) for key in keys))
        return when((trailer[_SENTINEL_KEY] == sentinel) & fields.isNotNull(), values)

    return _parse(
        text,
        tagged_text,
        _build_string_schema(keys),
        '{"_seal":"%s"}',
        extract_if_valid,
    )


def parse_objects(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``text`` into an array of structs, or null unless it is one JSON array of objects only.

    Struct fields are named by ``keys`` and must be decoded with ``typed_value``.
    """

    def extract_if_valid(objects: Column, trailer: Column, sentinel: Column) -> Column:
        return when(
            (get(trailer, 0)[_SENTINEL_KEY] == sentinel) & forall(objects, isnotnull),
            objects,
        )

    tagged_text = regexp_replace(text, _NEXT_NUMBER_OR_STRING, '$1"$2|$3"')
    return _parse(
        text,
        tagged_text,
        ArrayType(_build_string_schema(keys)),
        '[{"_seal":"%s"}]',
        extract_if_valid,
    )


def typed_value(field: Column, data_type: DataType) -> Column:
    """Decode a ``parse_objects`` string or number as ``data_type``, or null on a type mismatch."""
    if data_type == StringType():
        return when(field.startswith("|"), substr(field, lit(2)))
    return substring_index(field, "|", 1).try_cast(data_type)


def _build_string_schema(keys: Sequence[str]) -> StructType:
    return StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )


def _parse(
    text: Column,
    tagged_text: Column,
    value_type: DataType,
    trailer_template: str,
    extract_if_valid: Callable[[Column, Column, Column], Column],
) -> Column:
    sentinel = xxhash64(text).cast("string")
    suffix = format_string("," + trailer_template + "]}", sentinel)
    schema = StructType().add("_pair", ArrayType(value_type)).add("_damaged", "string")
    parsed = from_json(concat(lit('{"_pair":['), tagged_text, suffix), schema, _OPTIONS)

    def unwrap_envelope(envelope: Column) -> Column:
        value = get(envelope["_pair"], 0)
        trailer = get(envelope["_pair"], 1)
        return when(
            envelope["_damaged"].isNull(), extract_if_valid(value, trailer, sentinel)
        )

    # Bind the parsed envelope to a lambda argument so each text is parsed once and in full.
    return transform(array(parsed), unwrap_envelope)[0]
