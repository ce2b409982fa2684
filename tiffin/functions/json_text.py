"""Strict JSON parsing and canonical serialisation using only built-in expressions.

By default, ``from_json`` ignores content after the first value, coerces ``"12"`` to a number and
``12`` to a string, and returns partial results for malformed documents. Monetary amounts must not
be recorded from such input, so these parsers reject it.

The parsers take and return SQL expression strings so that they can be nested inside lambdas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

_STRICT_PARSE_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'broken')"""
_CANONICAL_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_JSON_TYPE_SQL = """
    CASE WHEN marked IS NULL THEN 'null'
         WHEN startswith(marked, ' ') THEN 'string'
         WHEN startswith(marked, '{') THEN 'object'
         WHEN startswith(marked, '[') THEN 'array'
         WHEN marked IN ('true', 'false') THEN 'boolean'
         ELSE 'number' END AS json_type"""


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse exactly one JSON value of ``data_type``, returning null for any other input.

    The input is wrapped in an envelope whose last field is reached only if there is no truncation
    or trailing content. Malformed input could close that envelope itself, so it must also parse in
    a second one with different delimiters: closing the array requires a bracket, which is a syntax
    error in an object. The second parse only checks syntax. The single-element arrays let several
    checks reuse one parse result.
    """

    def parse_in_envelope(
        prefix: str, suffix: str, fields: str, result_expr: str
    ) -> str:
        envelope = (
            f"""concat('{{"items":{prefix}', {text}, '{suffix},"complete":true}}')"""
        )
        parsed = f"from_json({envelope}, '{fields}complete boolean, broken string', {_STRICT_PARSE_OPTIONS})"
        validated = (
            f"if(parsed.complete AND parsed.broken IS NULL, {result_expr}, NULL)"
        )
        return f"transform(array({parsed}), parsed -> {validated})[0]"

    single_item = "if(array_size(parsed.items) = 1, parsed.items[0], NULL)"
    value = parse_in_envelope("[", "]", f"items array<{data_type}>, ", single_item)
    return f"if({parse_in_envelope('', '', '', 'true')}, {value}, NULL)"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one valid JSON object, regardless of its fields."""
    return f"({parse_json_strict(text, 'struct<>')} IS NOT NULL)"


def string_value(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def integer_value(variant: str) -> str:
    """Return the variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', bigint({variant}), NULL)"


def variant_to_decimal(variant: str, decimal_type: str) -> str:
    """Cast a numeric variant to ``decimal_type``, rounding half away from zero.

    Non-numeric or overflowing values become null. Casting from the JSON text rejects numeric
    strings too, because they keep their quotes.
    """
    return f"try_cast(to_json({variant}) AS {decimal_type})"


def cast_variant(variant: str, data_type: DataType) -> str:
    """Recursively cast a variant to ``data_type``, nulling only values of the wrong JSON type."""
    if isinstance(data_type, StructType):
        field_exprs = ", ".join(
            f"'{field.name}', {cast_variant(get_variant_field(variant, field.name), field.dataType)}"
            for field in data_type
        )
        return f"if(schema_of_variant({variant}) LIKE 'OBJECT%', named_struct({field_exprs}), NULL)"
    if isinstance(data_type, ArrayType):
        element_expr = cast_variant("element", data_type.elementType)
        return f"transform(try_cast({variant} AS array<variant>), element -> {element_expr})"
    if isinstance(data_type, DecimalType):
        return variant_to_decimal(variant, data_type.simpleString())
    extract_value = (
        integer_value if isinstance(data_type, IntegralType) else string_value
    )
    return f"try_cast({extract_value(variant)} AS {data_type.simpleString()})"


def get_variant_field(variant: str, name: str) -> str:
    """Return the named field of a variant, or null if it is missing or the variant is a non-object."""
    return f"try_variant_get({variant}, '$.{name}', 'variant')"


def _mark_strings(text: str) -> str:
    """Insert a space after every quote so that only string values start with a space once parsed."""
    return f"""replace({text}, '"', '" ')"""


def array_length(text: str) -> str:
    """Return the length of a JSON array, or null if the text is not exactly one valid array."""
    return f"array_size({parse_struct_array(text, 'struct<>')})"


def parse_struct_array(text: str, record_type: str) -> str:
    """Parse a JSON array into structs; mismatched elements and non-array input become null.

    One invalid element fails the whole-array parse, so per-element parsing is used as a fallback.
    """
    raw, marked = (
        parse_json_strict(expr, "array<string>") for expr in (text, _mark_strings(text))
    )
    record = (
        f"if(startswith(marked, '{{'), {parse_json_strict('plain', record_type)}, NULL)"
    )
    fallback = f"zip_with({raw}, {marked}, (plain, marked) -> {record})"
    return f"coalesce({parse_json_strict(text, f'array<{record_type}>')}, {fallback})"


def get_object_fields(text: str) -> str:
    """Return a JSON object's fields as ``(name, json_type)``, preserving order and duplicates."""
    marked_values = (
        f"map_values({parse_json_strict(_mark_strings(text), 'map<string,string>')})"
    )
    field_lambda = f"(key, marked) -> struct(key AS name, {_JSON_TYPE_SQL})"
    return f"zip_with(json_object_keys({text}), {marked_values}, {field_lambda})"


def canonicalise_json_text(text: str) -> str:
    """Sort keys and remove redundant escapes; leave invalid or duplicate-key JSON unchanged."""
    return f"coalesce(to_json(try_parse_json({text})), {text})"


def _sort_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _sort_keys(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        sorted_fields = [
            _sort_keys(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        ]
        return F.when(value.isNotNull(), F.struct(*sorted_fields))
    return value


def to_canonical_json(fields: Iterable[StructField]) -> Column:
    """Serialise columns to JSON with sorted keys, explicit nulls and times truncated to seconds."""
    schema = StructType(list(fields))
    return F.to_json(
        _sort_keys(F.struct(*schema.names), schema), _CANONICAL_JSON_OPTIONS
    )
