"""Test the text file readers. All input lines, including malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from tabwright.runtime import with_settings
from tabwright.sources.json_lines import MAX_COLUMNS, read_json
from tabwright.sources.lines import read_lines, with_line_numbers
from tabwright.sources.marked import read_marker_delimited
from tabwright.sources.sample_files import LABEL_FILES
from tabwright.sources.tsv import read_tsv
from tests.compare import assert_rows


@pytest.fixture
def file_of(tmp_path):
    def write_file(text, name="lines.txt"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


def test_read_lines_handles_mixed_line_endings_and_strips_bom(spark, file_of):
    lines = read_lines(spark, file_of("\ufeffa\r\n\nb \rc")).collect()
    assert [row.line_text for row in lines] == ["a", "", "b ", "c"]
    assert all(row.file_name.endswith("/lines.txt") for row in lines)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    file_lines = {
        name: [f"{name} {n} " + "x" * (n % 90) for n in range(1, 2001)]
        for name in "abc"
    }
    file_lines["a"][700] += "y" * 20_000
    (tmp_path / "a").write_text("\n".join(file_lines["a"]))
    (tmp_path / "b").write_text("\n".join(file_lines["b"]))
    (tmp_path / "c.gz").write_bytes(gzip.compress("\n".join(file_lines["c"]).encode()))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 7000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with with_settings(spark, small_split_conf):
        numbered_df = with_line_numbers(read_lines(spark, str(tmp_path)))
    expected = [row for lines in file_lines.values() for row in enumerate(lines, 1)]
    assert_rows(numbered_df.select("line_no", "line_text"), expected)


def test_on_malformed_supports_fail_null_and_drop_modes(spark, file_of):
    path = file_of("u1\t1\n \t\nu2\n")
    columns = ["id", "label"]
    assert_rows(read_tsv(spark, path, columns, "drop"), [("u1", "1")])
    assert_rows(read_tsv(spark, path, columns, "null"), [("u1", "1"), (None, None)])
    with pytest.raises(SparkRuntimeException, match=r"missing_field.*lines.txt: u2"):
        read_tsv(spark, path, columns).count()
    with pytest.raises(ValueError, match="on_malformed"):
        read_tsv(spark, path, columns, "ignore")


def test_read_marker_delimited_by_name_or_position(spark, file_of):
    path = file_of("x user_id=u1 feature_10=2feature_9=1\n\n")
    fields = ["user_id", "feature_9", "feature_10"]
    assert_rows(read_marker_delimited(spark, path, fields), [("u1", "1", "2")])
    assert_rows(
        read_marker_delimited(spark, path, fields, positional=True, trim=False),
        [("u1 ", "2", "1")],
    )


def test_read_json_with_explicit_or_inferred_schema(spark, file_of):
    path = file_of('{"id":1,"x":2,"a.b":[1]}\n\n{"id":2,"x":2.5,"ok":true}\n')
    assert_rows(read_json(spark, path, "id string, x double"), [("1", 2.0), ("2", 2.5)])
    inferred_df = read_json(spark, path)
    assert (
        inferred_df.schema.simpleString()
        == "struct<a.b:string,id:bigint,ok:boolean,x:double>"
    )
    assert_rows(inferred_df, [("[1]", 1, None, 2.0), (None, 2, True, 2.5)])


def test_field_names_do_not_collide_with_internal_columns(spark, file_of):
    path = file_of('{"reason":"late","line_text":1,"file_name":null}\n')
    assert_rows(read_json(spark, path), [(None, 1, "late")])
    assert_rows(read_tsv(spark, file_of("a\tb"), ["line_text", "reason"]), [("a", "b")])
    assert_rows(read_marker_delimited(spark, file_of("reason=a"), ["reason"]), [("a",)])


def test_fields_exceeding_column_limit_are_stored_in_map(spark, file_of):
    fields_json = ",".join(f'"k{n}":{n}' for n in range(20_000))
    rows = read_json(spark, file_of(f'{{"id":1,{fields_json}}}\n{{"id":2}}')).collect()
    wide_row, narrow_row = (row.asDict() for row in rows)
    assert len(wide_row) == MAX_COLUMNS + 1 and narrow_row["other_fields"] == {}
    other_fields = {
        name: int(text) for name, text in wide_row.pop("other_fields").items()
    }
    assert wide_row | other_fields == {"id": 1} | {f"k{n}": n for n in range(20_000)}


def test_most_frequent_case_variant_becomes_column(spark, file_of):
    path = file_of(
        '{"user_id":"a"}\n{"user_id":"b"}\n{"User_ID":"c","other_fields":[1]}'
    )
    expected = [("a", {}), ("b", {}), (None, {"User_ID": "c", "other_fields": "[1]"})]
    assert (
        read_json(spark, path).select("user_id", "other_fields").collect() == expected
    )


def test_load_quarantines_malformed_lines_with_file_name_and_text(
    spark, file_of, tmp_path
):
    file_of("u1\t1\n\nu2\t\n", "monday.tsv")
    file_of("u3\t0\n", "tuesday.tsv")
    file_of("not a label file", "notes.txt")
    loaded = LABEL_FILES.load(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(loaded.accepted, [("u1", "1"), ("u3", "0")])
    ((file_name, text, reason),) = loaded.quarantine.collect()
    assert (file_name.rpartition("/")[2], text, reason) == (
        "monday.tsv",
        "u2\t",
        "empty_field",
    )
