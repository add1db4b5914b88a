"""Test line and number parsers against Python reference implementations, using synthetic data."""

import json
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.functions import oversized_json
from tabwright.functions.numbers import parse_number
from tabwright.runtime import literal_frame
from tabwright.sources import json_lines
from tabwright.sources.json_lines import infer_fields, parse_json
from tabwright.sources.marked import parse_marked
from tabwright.sources.tsv import parse_tsv
from tests import odd_tables
from tests.compare import assert_rows
from tests.session import plan_of

# Each example runs a Spark job over many strings, so a few examples give enough coverage.
FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def text_lists_strategy(*tokens: str):
    text = st.lists(st.sampled_from(tokens), max_size=9).map("".join)
    return st.lists(text, min_size=60, max_size=120)


def make_lines_frame(spark, lines):
    return literal_frame(spark, [(line,) for line in lines], "line_text string")


def parse(spark, parser, lines, *options):
    return parser(make_lines_frame(spark, lines), *options).select(
        "line_text", "record.*", "reason"
    )


def reference_parse_number(text):
    stripped = text.strip(" ")
    if not stripped.isascii() or re.search(r"[_\s]", stripped):
        return None
    try:
        return float(stripped)
    except ValueError:
        return None


def object_of(line, **options):
    try:
        value = json.loads(line, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_field_text(line, name):
    """Return a field as text: strings decoded, numbers verbatim, other non-nulls as compact JSON."""
    value = (object_of(line) or {}).get(name)
    if type(value) in (int, float):
        return object_of(line, parse_int=str, parse_float=str, parse_constant=str)[name]
    if value is None or type(value) is str:
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def expected_dtype(value):
    if type(value) is int and -(2**63) <= value < 2**63:
        return "bigint"
    spark_types = {str: "string", bool: "boolean", list: "array", dict: "struct"}
    return spark_types.get(type(value), "double")


def make_corrupted_json_lines(n):
    """Yield JSON objects with mixed value types, randomly mutating about half of the lines."""
    rng = random.Random(3)
    values = [
        "1",
        "-7",
        "2.5",
        "1e3",
        "NaN",
        "-Infinity",
        "null",
        "true",
        "[1,{}]",
        '{"n":4}',
    ]
    values += ['"7"', '" 1.5"', '"inf"', '"x"', '""', r'"}\"\\"', r'"é"', str(2**63)]
    for _ in range(n):
        fields = [
            f'"{rng.choice("nnxxtk")}":{rng.choice(values)}'
            for _ in range(rng.randrange(5))
        ]
        line = "{" + rng.choice([",", " , "]).join(fields) + "}"
        if rng.random() < 0.5:
            offset = rng.randrange(len(line) + 1)
            inserted = rng.choice(
                ["", "{", "}", "]", "[", '"', ",", "\\", " ", "+", line]
            )
            line = line[:offset] + inserted + line[offset + rng.choice([0, 0, 1, 99]) :]
        yield line


@FEW_EXAMPLES
@given(
    text_lists_strategy(
        " ", "+", "-", "0", "19", ".", "e", "E", "nan", "INF", "inity", "d", "x", "\t"
    )
)
def test_parse_number_matches_python(spark, texts):
    known_cases = (
        odd_tables.NUMBER_TEXTS + odd_tables.SPECIAL_TEXTS + odd_tables.OTHER_TEXTS[1:]
    )
    texts = texts + known_cases
    parsed_df = make_lines_frame(spark, texts).select(
        "line_text", parse_number(F.col("line_text"))
    )
    assert_rows(parsed_df, [(text, reference_parse_number(text)) for text in texts])


@pytest.fixture(params=["usual", "oversized"])
def either_reading(request, monkeypatch):
    """Run once with default parsing and once forcing the oversized JSON fallback for all lines."""
    if request.param == "oversized":
        monkeypatch.setattr(oversized_json, "_SAFE_BYTES", 0)


@pytest.mark.usefixtures("either_reading")
def test_parse_json_matches_python(spark):
    lines = [
        *make_corrupted_json_lines(6000),
        *odd_tables.JSON_LINES,
        "{1:2}",
        '{"t":1 2}',
        '{"t":1.}',
    ]
    expected = []
    for line in lines:
        record = object_of(line)
        n, x = map((record or {}).get, "nx")
        if type(x) is str:
            x = reference_parse_number(x)
        x = float(x) if type(x) in (int, float) else None
        n = n if expected_dtype(n) == "bigint" else None
        expected.append(
            (
                line,
                n,
                x,
                expected_field_text(line, "t"),
                "not_object" if record is None else None,
            )
        )
    assert_rows(
        parse(spark, parse_json, lines, "n bigint, x double, t string"), expected
    )


def test_string_fields_serialize_non_string_json_values(spark):
    lines = [
        f'{{"t":{value}}}'
        for value in ("17", "true", '[1, "a"]', '{"a":"b"}', "NaN", "2.5")
    ]
    parsed_df = parse(spark, parse_json, lines, "t string").select("t")
    assert_rows(parsed_df, zip(["17", "true", '[1,"a"]', '{"a":"b"}', "NaN", "2.5"]))


@pytest.mark.usefixtures("either_reading")
def test_string_fields_preserve_number_formatting(spark):
    values = [
        "1.50",
        "1e2",
        "-0",
        "1e400",
        "12345678901234567890.5",
        "12345678901234567891.5",
    ]
    values += ['[1.0E+1,"#2",{"\'":-0.10}]']
    parsed_df = parse(
        spark, parse_json, [f'{{"t":{value}}}' for value in values], "t string"
    )
    assert_rows(parsed_df.select("t"), zip(values))


def test_parses_objects_exceeding_spark_parser_limits(spark):
    lines = odd_tables.OVERSIZED_JSON_LINES
    parsed_df = parse(
        spark, parse_json, lines + [line[:-2] for line in lines], "user_id string"
    )
    assert_rows(
        parsed_df.drop("line_text"), [("u", None), (None, "not_object")] * len(lines)
    )
    fields_df = infer_fields(make_lines_frame(spark, lines)).select(
        F.length("field_name"), "dtype"
    )
    assert_rows(
        fields_df, [(7, "string"), (4, "double"), (6, "array"), (60_000, "bigint")]
    )


def test_schema_inference_shuffles_fields_not_lines(spark, monkeypatch):
    pinned_dfs = []
    monkeypatch.setattr(
        json_lines, "pinned", lambda df, _purpose: pinned_dfs.append(df) or df
    )
    line = F.format_string('{"id":"%s","n":%d}', F.expr("uuid()"), "id").alias(
        "line_text"
    )
    infer_fields(spark.range(5000).select(line))
    (counts_df,) = pinned_dfs
    assert counts_df.count() == 3
    (shuffle,) = re.findall(r"Exchange \w+\((.*)\)", plan_of(counts_df))
    assert shuffle.startswith("key#") and "line_text" not in shuffle


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    line = '{"n":"x","small":300,"flag":true,"tags":["a","b"],"at":{"x":1.5},"day":"2025-03-03"}'
    schema = "n int, small tinyint, flag boolean, tags array<string>, at struct<x:double>, day date"
    row = parse(spark, parse_json, [line], schema).first()
    assert (row.n, row.small, row.flag, row.tags, row.at.x) == (
        None,
        None,
        True,
        ["a", "b"],
        1.5,
    )
    assert (str(row.day), row.reason) == ("2025-03-03", None)


@pytest.mark.usefixtures("either_reading")
def test_inferred_fields_match_python(spark):
    lines = [
        *make_corrupted_json_lines(2000),
        *odd_tables.JSON_LINES,
        '{"b":true,"a":[],"s":{},"d":1}',
    ]
    objects = [
        record for record in map(object_of, lines + ['{"d":NaN}']) if record is not None
    ]
    field_types = defaultdict(list)
    for record in objects:
        for name, value in record.items():
            field_types[name] += [] if value is None else [expected_dtype(value)]

    def merge_types(types):
        if set(types) == {"bigint", "double"}:
            return "double"
        return types[0] if len(set(types)) == 1 else "string"

    expected = [
        (name, merge_types(t), len(t), len(objects) - len(t))
        for name, t in field_types.items()
    ]
    assert_rows(infer_fields(make_lines_frame(spark, lines + ['{"d":NaN}'])), expected)


def test_long_lines_are_not_truncated(spark):
    text = '\\"é ' * 300_000
    line = f'{{"t":"{text}","x":"{"0" * 100_000}1.5"}}'
    row = parse(spark, parse_json, [line], "t string, x double").first()
    assert (row.t, row.x) == (json.loads(line)["t"], 1.5)
    assert (
        parse(spark, parse_json, [line[:1_000_000]], "t string").first().reason
        == "not_object"
    )
    assert (
        parse(spark, parse_marked, [f"a={text}!b=1"], ["a", "b"]).first().a
        == text + "!"
    )


def expected_rejection_reason(values, allow_empty=False):
    if None in values:
        return "missing_field"
    return "empty_field" if "" in values and not allow_empty else None


@FEW_EXAMPLES
@given(
    text_lists_strategy("id=", "f.1=", "f.10=", "fx1=", "ID=", " ", "\t", "7", "é", "=")
)
def test_parse_marked_matches_python(spark, lines):
    fields = ["id", "f.1", "f.10"]
    by_name = []
    by_position = []
    for line in lines:
        _, *parts = re.split(r"(id|f\.1|f\.10)=", line)
        first_values = dict(reversed(list(zip(parts[::2], parts[1::2]))))
        values = [
            first_values[name].strip(" ") if name in first_values else None
            for name in fields
        ]
        by_name.append((line, *values, expected_rejection_reason(values)))
        values = (parts[1::2] + [None] * 3)[:3]
        by_position.append(
            (line, *values, expected_rejection_reason(values, allow_empty=True))
        )
    assert_rows(parse(spark, parse_marked, lines, fields), by_name)
    assert_rows(parse(spark, parse_marked, lines, fields, True, False), by_position)


def test_rejects_overlapping_markers(spark):
    with pytest.raises(ValueError, match="cannot be told"):
        parse(spark, parse_marked, [], ["id", "user_id"])


@FEW_EXAMPLES
@given(text_lists_strategy("\t", " ", '"', "\\", "#", "u", "1", "\x00"))
def test_parse_tsv_matches_python(spark, lines):
    fields = {line: (line.split("\t") + [None])[:2] for line in lines}
    expected = [
        (line, *fields[line], expected_rejection_reason(fields[line])) for line in lines
    ]
    assert_rows(parse(spark, parse_tsv, lines, ["id", "label"]), expected)
