"""Audits, profiles, repairs and history of synthetic stop tables, with hand-computed results."""

from datetime import timedelta

import pytest

from railweave.plans import profiles, updates
from tests.comparison import assert_same_rows
from tests.tables import START_TIME, write_tables

# Red runs Elm, Oak, Ash, Fir with decreasing stop numbers at the end; Blue runs back from Oak to Elm.
STOPS = [
    (
        1,
        "1",
        "Elm [Change: blue, Green, Pink]",
        "0",
        "Red",
        "01-01-2000",
        None,
        "28.0",
        "77",
    ),
    (2, "2", "Oak", "12", "Red", "01-01-2000", None, "29.0", "77"),
    (3, "5", "Ash", "24", "Red", "31-02-2001", None, "28.2", "77"),
    (4, "02", "Fir", "24", "Red", "01-06-2002", None, "77", "28"),
    (5, "1", "OAK", "0", "Blue", "01-01-2002", None, "28.0", "77"),
    (6, "2", "Elm", "4", "Blue", "", None, "28.0", "77"),
    (7, "1", "Elm (north)", "0", "Green", None, None, "28.0", "77"),
    (8, "x", "Yew", "3", "Red", None, None, None, "77"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), stops=STOPS)


def test_stop_history_tracks_rename_delete_and_reinsert(spark, tmp_path):
    days = [START_TIME + timedelta(days=n) for n in range(3)]
    changes = [
        (2, "upsert", "Reopened"),
        (0, "upsert", "Overruled"),
        (0, "upsert", "Renamed"),
    ]
    changes += [(1, "delete", None), (1, "Upsert", "Invalid")]
    update_rows = [
        (update_id, days[day], START_TIME, operation, "Red", "2.0", name, *[None] * 5)
        for update_id, (day, operation, name) in enumerate(changes)
    ]
    source = write_tables(
        tmp_path,
        stops=[STOPS[3], STOPS[1]],
        stop_updates=[*update_rows, update_rows[2]],
    )
    columns = ["version", "valid_from", "valid_to", "ended_by", "station_name"]
    expected = [
        (1, None, days[0], "upsert", "Oak"),
        (2, days[0], days[1], "delete", "Renamed"),
        (3, days[2], None, None, "Reopened"),
    ]
    assert_same_rows(updates.stop_history(spark, source)[columns], expected)
