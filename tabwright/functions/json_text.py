"""Strict parsing of a single JSON object from a line of text.

Spark's JSON parser stops after the first value on a line, so it silently drops the second of two
concatenated records. It also reports a quoted number the same way as a syntax error. When reading
values as strings, it reformats numbers and cannot distinguish ``17`` from ``"17"``. The expressions
here work around these limitations while delegating the actual parsing to ``from_json``.

They use *tokens* as an intermediate representation. A token is a field value stored as text:
strings are decoded and prefixed with ``STRING_TAG``, numbers are kept verbatim and prefixed with
``NUMBER_TAG``, and other values remain JSON text. Field names are prefixed with ``STRING_TAG``.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tabwright.functions.numbers import parse_number
from tabwright.functions.oversized_json import (
    JSON_NUMBER_PATTERN,
    NUMBER_TAG,
    STRING_TAG,
    may_be_oversized,
    parse_oversized_tokens,
)

_SENTINEL = "seal"
# Matches the rest of a string after its opening quote. Unterminated strings also match; otherwise
# the search would restart at every escaped quote inside them.
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'
# Matches from the end of the previous match to the next number that is not a key, skipping strings.
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"?|[^"0-9-]++|-(?![0-9]))*+)({JSON_NUMBER_PATTERN})(?!\s*+:)'
_TAGGED_VALUE = f'("){STRING_TAG}{_STRING_REST}|"{NUMBER_TAG}([^"]*+)"'
# Matches the parser's output for unquoted NaN or infinity, nested values, decimals and -0.
_MAYBE_REFORMATTED = r'\A(?:["\[{]|-?[0-9]++\.[0-9]|0\z)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once; Spark doesn't reuse subexpressions in a branch."""
    return F.get(F.transform(F.array(value), func), 0)


def _unpack_struct(
    struct: Column, schema: StructType, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to a non-null struct's fields, read by position since names are arbitrary."""
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(schema)]
    )
    return _evaluate_once(
        struct.cast(positional_schema),
        lambda row: F.when(
            row.isNotNull(), func(*(row[name] for name in positional_schema.names))
        ),
    )


def _parse_json(
    text: Column, schema: StructType, func: Callable[..., Column]
) -> Column:
    """Parse ``text`` and return ``func(is_valid, *fields)``.

    ``is_valid`` is true when ``from_json`` reported no syntax or type errors.
    """
    corrupt_col = "_" * (1 + max(map(len, schema.names), default=0))
    parse_schema = StructType([StructField(corrupt_col, StringType()), *schema.fields])
    parsed = F.from_json(
        text,
        parse_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": corrupt_col},
    )
    return _unpack_struct(
        parsed, parse_schema, lambda error, *fields: func(error.isNull(), *fields)
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for infinity literals that Spark accepts other than Infinity and -Infinity."""
    return text.contains("INF") | text.contains("+Infinity")


def _parse_tokens(line: Column, fields: DataType) -> Column:
    """Parse the line's tokens as type ``fields``; return null unless it is exactly one JSON object.

    The line is wrapped in an array and followed by a sentinel object. The sentinel's key is
    untagged, which no input can produce, so it appears as the second element only if the first
    element consumed the entire line.
    """
    tagged = F.regexp_replace(line, f'"{_STRING_REST}', f'"{STRING_TAG}$1')
    tagged = F.regexp_replace(tagged, _NEXT_NUMBER, f'$1"{NUMBER_TAG}$2"')
    wrapped = F.concat(F.lit('{"pair":['), tagged, F.lit(f',{{"{_SENTINEL}":1}}]}}'))
    outside_strings = F.regexp_replace(line, f'"{_STRING_REST}', "")

    def unwrap_if_valid(is_valid: Column, pair: Column) -> Column:
        return F.when(is_valid & F.get(pair, 1)[_SENTINEL].isNotNull(), F.get(pair, 0))

    pair_schema = StructType([StructField("pair", ArrayType(fields))])
    is_standard = ~(
        _has_nonstandard_infinity(line) & _has_nonstandard_infinity(outside_strings)
    )
    return F.when(is_standard, _parse_json(wrapped, pair_schema, unwrap_if_valid))


def _strip_tag(token: Column) -> Column:
    return F.substr(token, F.lit(2))


def token_to_text(token: Column) -> Column:
    """Return the decoded value of a string token, or the JSON text of any other token."""
    # The parser adds quotes when it serializes unquoted NaN and infinity values.
    return (
        F.when(
            token.startswith(STRING_TAG) | token.startswith(NUMBER_TAG),
            _strip_tag(token),
        )
        .when(token.startswith('"'), F.btrim(token, F.lit('"')))
        .otherwise(F.regexp_replace(token, _TAGGED_VALUE, "$1$2$3"))
    )


def infer_token_type(token: Column) -> Column:
    """Infer a token's type: string, struct, array, boolean, bigint or double (null for null)."""
    return (
        F.when(token.startswith(STRING_TAG), "string")
        .when(token.startswith("{"), "struct")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(_token_to_integer(token).isNotNull(), "bigint")
        .when(token.isNotNull(), "double")
    )


def _token_to_integer(token: Column) -> Column:
    return F.when(
        token.rlike(rf"\A{NUMBER_TAG}-?[0-9]++\z"), _strip_tag(token).try_cast("bigint")
    )


def _cast_token(token: Column, dtype: DataType) -> Column:
    if isinstance(dtype, IntegralType):
        return _token_to_integer(token).try_cast(dtype)
    if isinstance(dtype, BooleanType):
        return F.when(token.isin("true", "false"), token == "true")
    if isinstance(dtype, FractionalType):
        return parse_number(token_to_text(token)).try_cast(dtype)
    if isinstance(dtype, ArrayType | MapType | StructType):
        return F.from_json(token_to_text(token), dtype, _STRICT_JSON_OPTIONS)
    return token_to_text(token).try_cast(dtype)


def _deduplicate_keys(entries: Column) -> Column:
    def with_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), position.alias("place"), entry.alias("entry")
        )

    def keep_last_per_key(ordered: Column) -> Column:
        def is_last(current: Column, position: Column) -> Column:
            return ~F.get(ordered, position + 1)["key"].eqNullSafe(current["key"])

        return F.filter(ordered, is_last)["entry"]

    has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
    sorted_entries = F.sort_array(F.transform(entries, with_position))
    return F.when(
        has_duplicates, _evaluate_once(sorted_entries, keep_last_per_key)
    ).otherwise(entries)


def parse_json_entries(line: Column) -> Column:
    """Parse a line into an array of entries with a tagged ``key`` and a token ``value``.

    Duplicate keys keep their last value. Returns null unless the line is a JSON object.
    """
    native_tokens = _parse_tokens(line, MapType(StringType(), StringType()))
    tokens = F.when(may_be_oversized(line), parse_oversized_tokens(line)).otherwise(
        native_tokens
    )
    return _evaluate_once(F.map_entries(tokens), _deduplicate_keys)


def _cast_tokens_to_schema(
    schema: StructType, tokens: Iterable[Column]
) -> list[Column]:
    return [
        _cast_token(t, field.dataType).alias(field.name)
        for t, field in zip(tokens, schema)
    ]


def _lookup_fields(schema: StructType, tokens: Column) -> list[Column]:
    return _cast_tokens_to_schema(
        schema, (tokens[STRING_TAG + name] for name in schema.names)
    )


def parse_json_record(line: Column, schema: StructType) -> Column:
    """Parse top-level fields as ``schema``; return null unless the line is exactly one JSON object.

    Values of the wrong type become null, except that fractional types accept numeric strings.
    Flat records that match the schema are parsed once; all others fall back to token parsing.
    """
    token_names = [_SENTINEL, *(STRING_TAG + name for name in schema.names)]
    token_schema = StructType([StructField(name, StringType()) for name in token_names])

    def tokens_to_struct(_sentinel: Column, *tokens: Column) -> Column:
        return F.struct(*_cast_tokens_to_schema(schema, tokens))

    def validate_or_reparse(is_valid: Column, *values: Column) -> Column:
        string_values = (
            v
            for v, field in zip(values, schema)
            if isinstance(field.dataType, StringType)
        )
        checks = [
            is_valid,
            # The first closing brace ends the line, so nothing can follow the object.
            F.octet_length(F.substring_index(line, "}", 1)) + 1 == F.octet_length(line),
            ~_has_nonstandard_infinity(line),
            *(
                text.isNull() | ~text.rlike(_MAYBE_REFORMATTED)
                for text in string_values
            ),
        ]
        record = F.struct(
            *(value.alias(name) for name, value in zip(schema.names, values))
        )
        fallback = _unpack_struct(
            _parse_tokens(line, token_schema), token_schema, tokens_to_struct
        )
        return F.when(reduce(operator.and_, checks), record).otherwise(fallback)

    def map_to_struct(tokens: Column) -> Column:
        return F.when(tokens.isNotNull(), F.struct(*_lookup_fields(schema, tokens)))

    oversized = F.when(
        may_be_oversized(line),
        _evaluate_once(parse_oversized_tokens(line), map_to_struct),
    )
    return oversized.otherwise(_parse_json(line, schema, validate_or_reparse))


def parse_json_record_with_extras(
    line: Column, schema: StructType, extras_col: str
) -> Column:
    """Parse like `parse_json_record`, appending undeclared fields as a text map, ``extras_col``."""
    declared_keys = [STRING_TAG + name for name in schema.names]

    def build_record(tokens: Column) -> Column:
        extra_tokens = F.map_filter(tokens, lambda name, _: ~name.isin(declared_keys))
        extra_texts = F.transform_values(
            extra_tokens, lambda _, token: token_to_text(token)
        )
        extras = F.transform_keys(extra_texts, lambda name, _: _strip_tag(name)).alias(
            extras_col
        )
        return F.when(
            tokens.isNotNull(), F.struct(*_lookup_fields(schema, tokens), extras)
        )

    return _evaluate_once(F.map_from_entries(parse_json_entries(line)), build_record)
