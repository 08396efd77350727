"""Tests for exact deduplication against a dictionary-based reference."""

from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railweave.llm import exact_dedup
from railweave.llm.patricia import PatriciaTrie
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

LONG_TEXT = generate_prose(0, 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT[:-1] + "?",
    *[generate_prose(n % 40, 9) for n in range(70)],
]
ROWS = [*enumerate([*TEXTS, *["hot"] * 90], -5), (20, TEXTS[25]), (2**63 - 1, "One")]


@given(st.lists(st.text("ab\0", max_size=6).map(str.encode)))
def test_trie_deduplicates_keys_and_keeps_smallest_id(keys):
    trie = PatriciaTrie()
    for doc_id, key in reversed(list(enumerate(keys))):
        trie.insert(key, doc_id)
    actual = sorted((key, terminal.owner, terminal.n_rows) for key, terminal in trie)
    assert actual == [
        (key, keys.index(key), keys.count(key)) for key in sorted(set(keys))
    ]


@pytest.mark.parametrize(
    ("choose", "options"),
    [(min, {}), (max, {"keep_largest": True, "hot_copies": 20, "trie_bytes": 6_000})],
    ids=["in one pass", "salted and spilled"],
)
def test_duplicate_groups_match_reference(spark, choose, options):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    expected = {
        (doc_id, choose(ids), len(ids)) for ids in groups.values() for doc_id in ids
    }
    assert_same_rows(
        exact_dedup.find_copies(documents(spark, ROWS), **options), expected
    )


def test_task_spills_largest_subtree_and_deduplicates_the_rest():
    texts = [b"x" * 5_000, b"a", b"b", b"a"]
    batch = {
        "subtree": [7, 1, 1, 1],
        "text": texts,
        "id": [0, 3, 2, 1],
        "n_rows": [1] * 4,
    }
    output_batches = exact_dedup._insert(4_000, [pa.record_batch(batch)])
    rows = sorted(row for columns in output_batches for row in zip(*columns))
    assert rows == [(0, 1, [0], texts[0]), (1, 2, [1, 3], None), (2, 1, [2], None)]
