"""Small test tables of edge-case values. All IDs and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.schema import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SIGNED_OUT_USER = "u0000000000"
IDS = [
    None,
    "",
    " ",
    "NaN",
    "u1",
    "U1",
    " u1",
    "u1 ",
    "17",
    "é",
    "e\u0301",
    "客😀",
    "x" * 300,
]
CATEGORIES = [
    None,
    "",
    "a",
    "B ",
    "Ä",
    "Ａ",
    "😀",
    "__unknown",
    "it's",
    *"AAAABBBBBBCC",
]
DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-324, -999.0]
NUMBER_TEXTS = [
    "7",
    "7.",
    ".5",
    "0042.5",
    "1.2E+03",
    " -3 ",
    "+4",
    "1e-400",
    "1e400",
    "-0",
]
SPECIAL_TEXTS = ["NaN", " nan", "-nan", "+NAN", "Infinity", "-inf", "+INF", "iNfInItY "]
OTHER_TEXTS = [
    None,
    "",
    " ",
    "1,5",
    "n/a",
    "null",
    "1d",
    "1f",
    "0x10",
    "0x1p3",
    "1_000",
    "\t1",
]
OTHER_TEXTS += [
    "1\n",
    "١",
    "1 2",
    ".",
    "e5",
    "1e",
    "--1",
    "infinit",
    "\u00a01",
    "😀",
    "Ａ",
]
LABEL_TEXTS = [
    "1.0",
    "0.7",
    "-0.7",
    "1.9",
    "2",
    "-1",
    " 1",
    "1e0",
    "yes",
    "NaN",
    "inf",
    "",
    None,
]
LABEL_TEXTS += ["2147483647.5", "2147483648", "-2147483648.5", "-2147483649"]

JSON_LINES = [
    "",
    " \t ",
    "{}",
    ' {"user_id": "u1"}\t',
    '{"user_id":17,"feature_2":true,"feature_1":3,"feature_6":-9223372036854775808}',
    '{"user_id":"u1","feature_6":9223372036854775808,"big":18446744073709551616}',
    '{"user_id":"u2","feature_6":"3","feature_1":" 1.5 ","feature_3":"1,5","feature_4":"-inf"}',
    '{"user_id":"u2","feature_6":3.0,"feature_1":true,"feature_3":[1],"feature_4":{"a":1}}',
    '{"user_id":"u3","feature_1":NaN,"feature_3":Infinity,"feature_4":-Infinity}',
    '{"user_id":"u3","feature_1":NaN,"feature_3":"\\"NaN\\"","feature_4":"1d","feature_5":""}',
    '{"user_id":"u4","feature_1":1,"feature_1":"x","feature_6":3,"feature_6":"3"}',
    '{"user_id":"gone","user_id":"u4","feature_1":2,"feature_1":null,"mixed":1}',
    '{"user_id":"u5","origin":{"feature_1":9,"a":1,"a":2},"mixed":"1","USER_ID":"other"}',
    '{"\\u0075ser_id":"\\u00e9","feature_2":"\\ud83d\\ude00","a.b":null,"":[],"seal":1}',
    '{"user_id":"u6","feature_2":"}\\"{\\\\","note":"+INF, +Infinity ]","_misfit":"x"}',
    '{"user_id":"\'u7","feature_2":["a",{"b":"\'c"}],"numbers":1,"numbers":2.5}',
    '{"user_id":"u1"}{"user_id":"u2"}',
    '{"user_id":"u1"},{"user_id":"u2"}',
    '{"user_id":"u1"} trailing',
    '{"user_id":"u1"}}',
    '{"user_id":"u1"}]',
    '{"user_id":"u1"},{"seal":0}]',
    '[{"user_id":"u1"}]',
    '{"user_id":"u1",}',
    "{'user_id':'u1'}",
    '{user_id:"u1"}',
    '{"feature_1":+INF}',
    '{"feature_1":-INF}',
    '{"feature_1":+Infinity}',
    '{"feature_1":nan}',
    '{"feature_1":01}',
    '{"feature_1":"x","feature_3":',
    '{"user_id":"u1","note":"cut}',
    '{"user_id":"a\tb"}',
    '{"user_id":"\\q"}',
    "null",
    "17",
    '"text"',
    "\x0b",
    "export stopped",
]
OVERSIZED_JSON_LINES = [
    f'{{"user_id":"u","long":{"7" * 1200}}}',
    f'{{"user_id":"u","nested":{"[" * 1100}{"]" * 1100}}}',
    f'{{"user_id":"u","nested":{"[" * 100_000}{"]" * 100_000}}}',
    f'{{"user_id":"u","{"n" * 60_000}":1}}',
]
MARKER_LINES = [
    "",
    "\t",
    "x user_id=u1 feature_10=2feature_9=1",
    "user_id=u2feature_9=1feature_10=2user_id=u3feature_9=3feature_10=4",
    "user_id= feature_9=1feature_10=2",
    "user_id=feature_9=1feature_10=2user_id=u4",
    "user_id=u4feature_9=1feature_10=",
    "user_id=\tu4feature_9=\tfeature_10=a\u2028b\x85",
    "user_id=u5user_id=u6user_id=u7",
    "user_id=feature_9=",
    "USER_ID=u1feature_9=1feature_10=2",
    "user_id=éfeature_9=n/afeature_100=5feature_10==1",
    "no markers",
]
LABEL_LINES = [
    "",
    " \t ",
    "u1\t1\tmore\t",
    "u1 1",
    "\t1",
    "u2\t",
    "u2\t\t1",
    '"u3"\t0',
    '"u3\t0',
]
LABEL_LINES += [
    "user_id\tlabel",
    "#u4\t1",
    " \t1",
    "u4\t ",
    "é\t1.0",
    "a\\\t0",
    "\x00\t1",
    "\x0c",
]
LABEL_LINES += ["\ufeffu1\t1"]


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in TABLES[table].split(","))
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])


def write_rows(
    output_dir: Path, table: str, records: list[dict], files: int = 1
) -> None:
    output_dir.mkdir(parents=True)
    for part in range(files):
        arrow_table = pa.Table.from_pylist(records[part::files], arrow_schema(table))
        pq.write_table(arrow_table, output_dir / f"part-{part}.parquet")


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as three Parquet files. Tables missing from ``tables`` are written empty."""
    for table in TABLES:
        write_rows(
            output_dir / f"{table}.parquet", table, tables.get(table, []), files=3
        )
    return str(output_dir)


def rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate random rows for each table, with the sources skewed toward one hot user ID."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.04):
        return rng.choice(replacements) if rng.random() < probability else value

    def make_user_id(hot_key_rate=0.05):
        return maybe_replace(
            maybe_replace(f"u{rng.randrange(150)}", IDS, 0.15),
            [SIGNED_OUT_USER],
            hot_key_rate,
        )

    def make_timestamp():
        offset = timedelta(days=4 * rng.randrange(5), minutes=rng.randrange(2))
        return datetime(2025, 3, 2, 23, 59) + offset

    def make_features():
        values = {
            f"feature_{n}": maybe_replace(round(rng.gauss(0, 2), 1), DOUBLES)
            for n in range(1, 11)
        }
        values["feature_2"] = rng.choice(CATEGORIES)
        values["feature_6"] = maybe_replace(rng.randint(1, 4), [None, 0, -7, 2**40])
        values["feature_8"] = maybe_replace(1e8 + rng.random(), DOUBLES[:4])
        return values

    def make_numeric_text():
        return maybe_replace(
            f"{rng.gauss(5, 3):.2f}", NUMBER_TEXTS + SPECIAL_TEXTS + OTHER_TEXTS, 0.3
        )

    def make_label():
        return maybe_replace(rng.randrange(2), [None, -1, 2], 0.1)

    def with_duplicates(records):
        return rng.sample(records + records[:20], len(records) + 20)

    def make_line_rows(file_prefix, edge_case_lines, make_line):
        lines = edge_case_lines + [
            make_line(f"u{rng.randrange(12)}") for _ in range(30)
        ]
        return [
            {
                "file_name": f"{file_prefix}-{i // 25}",
                "line_no": i % 25 + 1,
                "line_text": line,
            }
            for i, line in enumerate(lines[::-1] + edge_case_lines)
        ]

    def make_score_row(model):
        probability_overrides = {
            "constant": 0.5,
            "tied": rng.choice([0.0, -0.0, 0.5, 1.0]),
        }
        return {
            "user_id": make_user_id(0.3),
            "model_name": model,
            "feature_2": rng.choice(CATEGORIES),
            "label": {"all 0": 0, "all 1": 1, "unlabelled": None}.get(
                model, make_label()
            ),
            "raw_score": maybe_replace(float(rng.randrange(9)), DOUBLES, 0.2),
            "probability": maybe_replace(
                probability_overrides.get(model, rng.random()), DOUBLES[:4]
            ),
            "scored_at": make_timestamp(),
        }

    def make_source_rows(n, make_values, hot_key_rate=0.05):
        records = [
            {
                "user_id": make_user_id(hot_key_rate),
                "loaded_at": make_timestamp(),
                **make_values(),
            }
            for _ in range(n)
        ]
        return with_duplicates(records)

    def make_request_row(request_id):
        values = make_features()
        values["feature_2"] = maybe_replace(
            values["feature_2"], ["D", "b", "Ä", "y" * 500], 0.1
        )
        timestamps = {
            "observed_at": maybe_replace(make_timestamp(), [None], 0.1),
            "received_at": make_timestamp(),
        }
        return {
            "request_id": request_id,
            "user_id": make_user_id(),
            **values,
            **timestamps,
        }

    models = [
        "m",
        "M",
        "m ",
        "",
        "😀",
        "Ａ",
        "constant",
        "tied",
        "all 0",
        "all 1",
        "unlabelled",
    ]
    return {
        "json_lines": make_line_rows(
            "j",
            JSON_LINES,
            lambda user_id: f'{{"user_id":"{user_id}","feature_1":1.5}}',
        ),
        "marker_lines": make_line_rows(
            "m", MARKER_LINES, "user_id={}feature_9=.5feature_10=nan".format
        ),
        "label_lines": make_line_rows(
            "l", LABEL_LINES, lambda user_id: f"{user_id}\t{rng.choice(LABEL_TEXTS)}"
        ),
        "base_features": make_source_rows(400, make_features, hot_key_rate=0.33),
        "extra_features": make_source_rows(
            250,
            lambda: {
                "feature_9": make_numeric_text(),
                "feature_10": make_numeric_text(),
            },
        ),
        "user_labels": make_source_rows(
            250, lambda: {"label": maybe_replace(rng.choice("01"), LABEL_TEXTS, 0.3)}
        ),
        "labelled_samples": [
            {
                "sample_id": sample_id,
                "user_id": make_user_id(0.33),
                "label": make_label(),
                **make_features(),
            }
            for sample_id in range(-5, 600)
        ],
        "new_samples": with_duplicates(
            [make_request_row(request_id) for request_id in range(-5, 200)]
        ),
        "past_scores": with_duplicates(
            [make_score_row(rng.choice(models)) for _ in range(1500)]
        ),
    }
