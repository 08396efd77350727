"""Test suffix arrays against sorted suffixes and substring deduplication against brute force."""

from collections import defaultdict
from itertools import pairwise
from os.path import commonprefix
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railweave.llm import anchors, suffix_array, suffix_dedup
from railweave.llm.suffix_dedup import ShardingConfig, remove_repeats
from railweave.llm.texts import extract_spans, select_texts
from railweave.sources import workspace
from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_texts,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.sessions import scoped_settings

repetitive_bytes = st.builds(
    lambda parts: "".join(part * times for part, times in parts).encode(),
    st.lists(
        st.tuples(st.text("ab\0", max_size=5), st.sampled_from([1, 2, 9, 70])),
        max_size=6,
    ),
)


@given(repetitive_bytes)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array.build_suffix_array(data)
    assert list(order) == sorted(range(len(text)), key=lambda start: text[start:])
    adjacent_suffixes = pairwise([b"", *(text[start:] for start in order)])
    expected = [len(commonprefix(pair)) for pair in adjacent_suffixes]
    assert list(suffix_array.build_lcp_array(data, order)) == expected


@given(
    st.lists(st.binary(min_size=1, max_size=1), min_size=1),
    st.binary(min_size=1, max_size=1),
)
def test_binary_search_finds_the_first_match(values, extra_query):
    strings = np.array(values, "S1")
    sorted_values = sorted(values)
    queries = [*values, extra_query]
    indices = suffix_array.binary_search(
        strings, np.argsort(strings), np.array(queries, "S1")
    )
    assert list(indices) == [
        sorted_values.index(query) if query in values else -1 for query in queries
    ]


@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_chunks_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length, slack
):
    window_size = length + slack
    covered = []
    anchors_by_window = defaultdict(set)
    ids, *columns = anchors.cut_pieces(window_size, length, as_texts(texts))
    for doc_id, start, end, anchor, _, recurs in zip(ids.to_pylist(), *columns):
        windows = {
            pos: texts[doc_id][pos : pos + window_size]
            for pos in range(start, end - window_size + 1)
        }
        assert recurs or len(set(windows.values())) == len(windows)
        for pos, window in windows.items():
            covered.append((doc_id, pos))
            anchors_by_window[window].add(anchor)
    assert covered == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]
    assert all(
        len(window_anchors) == 1 for window_anchors in anchors_by_window.values()
    )


def test_removes_duplicate_substrings_of_at_least_400_bytes(spark):
    passage = generate_prose(1, 300).replace("é", "e").replace("É", "E")
    long_text = generate_prose(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        "a" * 400,
        "b" * 401,
        "start " + "ha " * 3_000 + "end",
        long_text + long_text[70_000:71_000],
        replace_random_words(long_text[:20_000], 25, 3),
    ]
    rows = [*enumerate(texts), (99, generate_prose(4)), (99, generate_prose(4))]
    assert_same_rows(
        remove_repeats(documents(spark, rows)), remove_repeated_substrings(rows, 400)
    )


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(150, 1_000), ShardingConfig(2_000, 3)],
    ids=["across shards", "cut again"],
)
def test_dedup_matches_brute_force_with_frequent_phrase(spark, sharding):
    phrase = "a phrase that stands in every text"
    rows = [
        (
            n,
            f"{generate_prose(n, 3)} {phrase} {generate_prose(n % 25, 2)} {generate_prose(n, 4)}",
        )
        for n in range(60)
    ]
    result_df = remove_repeats(documents(spark, rows), 40, sharding)
    assert_same_rows(result_df, remove_repeated_substrings(rows, 40))


def test_near_duplicates_are_chunked_three_times_but_searched_once(spark, monkeypatch):
    chunk_spy = Mock(wraps=suffix_dedup.map_texts)
    search_spy = Mock(wraps=suffix_dedup.map_batches)
    scratch_spy = Mock(wraps=workspace.scratch_folder)
    monkeypatch.setattr(suffix_dedup, "map_texts", chunk_spy)
    monkeypatch.setattr(suffix_dedup, "map_batches", search_spy)
    monkeypatch.setattr(workspace, "scratch_folder", scratch_spy)
    rows = [
        (n, replace_random_words(generate_prose(1, 40), 2, n % 70)) for n in range(80)
    ]
    result_df = remove_repeats(documents(spark, rows), 40, ShardingConfig(300, 3))
    assert_same_rows(result_df, remove_repeated_substrings(rows, 40))
    assert (chunk_spy.call_count, search_spy.call_count) == (3, 1)
    assert scratch_spy.call_count <= 2 * chunk_spy.call_count + 2


def test_hot_anchor_triggers_skew_join(spark, no_broadcasts):
    columns = ["id", "0 AS start", "40 AS end", "id AS digest", "false AS recurs"]
    chunks_df = spark.range(20_000).selectExpr(
        *columns, "if(id % 10 = 0, id, -1) AS anchor"
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with scoped_settings(spark, settings):
        shared_df = suffix_dedup._with_shared_anchors(chunks_df)
        assert [row.n_pieces for row in shared_df.collect()] == [18_000] * 18_000
    assert "skew=true" in shared_df._jdf.queryExecution().executedPlan().toString()


def test_extract_spans_uses_byte_offsets_and_truncates_at_end_of_text(spark):
    texts = {1: "Été \U0001f689", 2: None, 3: generate_prose(5, 2_000)}
    spans = [
        (1, 1, 4),
        (1, 2, 2),
        (1, 7, 99),
        (2, 0, 5),
        *((3, n, n + 9) for n in range(500)),
    ]
    spans_df = spark.createDataFrame(spans, "doc_id long, start int, end int")
    docs_df = select_texts(
        documents(spark, [*texts.items(), (1, texts[1]), (4, "not wanted")])
    )
    expected = [
        (start, (texts[doc_id] or "").encode()[start:end])
        for doc_id, start, end in spans
    ]
    assert_same_rows(
        extract_spans(docs_df, spans_df.selectExpr("*", "start AS origin")), expected
    )
