"""Test pigeonhole matching against dynamic-programming edit distance. All items are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import jobs, joins
from tabwright.llm.decontamination import (
    ItemIndex,
    MatchSettings,
    drop_contaminated,
    find_contamination,
    substring_distance,
)
from tabwright.runtime import literal_frame, with_settings
from tests.compare import assert_rows
from tests.llm.samples import COLLIDING_COLUMNS, make_documents, generate_text
from tests.session import NO_BROADCASTS, plan_of

MANY_EXAMPLES = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
QUESTION = "Which river runs through the old town, and where does it reach the sea?"
UNSPACED_QUESTION = "哪条河流经老城并在哪里入海"


def words(min_size, max_size):
    return st.lists(st.sampled_from("abc"), min_size=min_size, max_size=max_size)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@MANY_EXAMPLES
@given(words(1, 12) | words(65, 90), words(0, 120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@MANY_EXAMPLES
@given(
    st.lists(words(3, 20), max_size=5),
    words(10, 80),
    st.sampled_from([0, 0.1, 0.25, 0.5]),
)
def test_index_finds_all_matches_within_edit_budget(items, text, error_rate):
    config = MatchSettings(error_rate=error_rate)
    distances = [
        (reference_edit_distance(item, text), n, len(item))
        for n, item in enumerate(items)
    ]
    expected = [match for match in distances if match[0] <= config.budget(match[2])]
    index = ItemIndex(enumerate(map(" ".join, items)), config)
    assert sorted(index(" ".join(text))) == sorted(expected)


def test_edge_case_matches_are_independent_of_block_size(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION.upper()),
        (None, UNSPACED_QUESTION),
    ]
    items += [(3, None), (4, ""), (5, "the sea")]
    benchmark = literal_frame(spark, items, "item_id long, text string")
    reworded = (
        "which RIVER flows through the town – and where then does it reach the sea"
    )
    cases = [
        (None, []),
        ("", []),
        ("Which river runs through the old town?", []),
        (f"问题：{UNSPACED_QUESTION}？", [(0, None, 13)]),
        *[(reworded, [(3, 1, 14), (3, 2, 14)])] * 2,
        (f"{generate_text(1, 200_000)}\n{QUESTION}", [(0, 1, 14), (0, 2, 14)]),
    ]
    docs = make_documents(
        spark, [(n or None, text) for n, (text, _) in enumerate(cases)]
    )
    expected = {n or None: matches for n, (_, matches) in enumerate(cases)}
    for config in MatchSettings(), MatchSettings(block_bytes=100):
        assert dict(find_contamination(docs, benchmark, config).collect()) == expected
    assert not any(
        row.matches for row in find_contamination(docs, benchmark.limit(0)).collect()
    )
    assert find_contamination(docs.limit(0), benchmark).collect() == []


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["few", "many"]
)
def test_multi_block_benchmark_materializes_matches_without_text(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    items = [(n, generate_text(100 + n, 20)) for n in range(8)]
    benchmark = literal_frame(spark, items, "item_id long, text string")
    clean_rows = [(1, generate_text(1, 100_000)), (1, None), (None, "")]
    contaminated_rows = [(1, f"{generate_text(n, 30)} {item}") for n, item in items] * 2
    with with_settings(spark, NO_BROADCASTS):
        monkeypatch.setattr(
            "tabwright.sources.storage.shared_root", lambda _: f"file:{tmp_path}"
        )
        docs = make_documents(spark, clean_rows + contaminated_rows)
        clean_df = drop_contaminated(docs, benchmark, MatchSettings(block_bytes=300))
        assert plan_of(clean_df).count("ArrowEvalPython") == 1
        assert_rows(clean_df, [(*row, None, *COLLIDING_COLUMNS) for row in clean_rows])
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < len(clean_rows[0][1]) / 10


def test_job_flags_documents_containing_benchmark_items(spark, usual_dir):
    items = [
        row.text for row in jobs.read_table(spark, usual_dir, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, usual_dir, "documents").collect()
    expected = {row.doc_id: any(item in row.text for item in items) for row in docs}
    flags = jobs.flag_benchmark_leaks(spark, usual_dir).select("doc_id", "contaminated")
    assert dict(flags.collect()) == expected and any(expected.values())
