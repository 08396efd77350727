"""Test scan counts and edge cases in the size comparison of the three graph variants."""

from railweave.functions.geo import BoundingBox
from railweave.plans import profiles
from railweave.plans.profiles import graph_variant_comparison
from railweave.sources.tables import read_stops
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.sessions import with_row_counter
from tests.tables import write_tables

# Synthetic stops: a duplicate, a spelling variant, a station named like a line, and missing fields.
STOPS = [
    (1, "1", "Ash", "0", "Red", None, None, "28.5", "77"),
    (2, "1", "Ash", "0", "Red", None, None, "28.5", "77"),
    (3, "2", "ASH [east]", "1", "Red", None, None, "28.5", "77"),
    (4, "3", "Red", "2", "Red", None, None, "40", "77"),
    (5, "4", "Cedar", None, "Red", None, None, "28.6", "77"),
    (6, None, "Dell", "0", "Blue", None, None, None, None),
    (7, "1", "[note]", "0", "Green", None, None, "28.7", "77"),
    (8, "1", None, "0", "Unnamed", None, None, "28.5", "77"),
    (9, "1", "", "0", "Unnamed", None, None, "28.5", "77"),
    (10, "1", "No line", "0", None, None, None, "28.5", "77"),
]


def test_counts_stops_for_all_graphs_in_one_scan(spark, tmp_path, monkeypatch):
    source = write_tables(tmp_path, stops=STOPS)
    stops_df, rows_read = with_row_counter(read_stops(spark, source))
    monkeypatch.setattr(profiles, "read_stops", lambda *_: stops_df)
    sizes_df = graph_variant_comparison(spark, source)
    assert_matches_sql(sizes_df, get_reference_sql(graph_variant_comparison), source)
    # Each graph also scans the stops once to find its long lines and once to build its edges.
    assert rows_read.value <= (1 + 3 * 2) * len(STOPS)


def test_graph_with_all_stops_filtered_out_has_zero_counts(spark, tmp_path):
    sizes_df = graph_variant_comparison(
        spark, write_tables(tmp_path, stops=STOPS), BoundingBox(0, 1, 0, 1)
    )
    expected = [
        ("directed", 5, 3, 4, 2, 1, 1),
        ("undirected", 0, 0, 0, 0, 0, 0),
        ("multigraph", 6, 4, 5, 3, 3, 2),
    ]
    assert_same_rows(sizes_df, expected)
