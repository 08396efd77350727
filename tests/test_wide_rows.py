"""Raw station names can be long, so jobs shuffle them only where they need them."""

import random

import pytest

from railweave.catalog import all_jobs
from tests.sessions import measure_shuffle_bytes
from tests.tables import START_TIME, make_stops_from_routes, write_tables
from tests.test_models import SMALL_FOREST

N_STATIONS, NOTE_BYTES = 400, 5_000


@pytest.fixture(scope="module")
def ring(tmp_path_factory):
    """Write a synthetic ring line with long random names, one stop update and passenger counts."""
    rng = random.Random(0)
    names = [
        f"Stop {n} [{rng.randbytes(NOTE_BYTES // 2).hex()}]" for n in range(N_STATIONS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("ring"),
        stops=make_stops_from_routes([[*names, names[0]]]),
        stop_updates=[
            (
                1,
                START_TIME,
                START_TIME,
                "upsert",
                "L0",
                "3",
                "New",
                "2",
                None,
                None,
                "28",
                "77",
            )
        ],
        passenger_counts=[
            (n, f"Stop {n}", START_TIME.date(), 100 + n, START_TIME) for n in range(20)
        ],
    )


@pytest.fixture
def shuffles_of_names(spark, ring, no_broadcasts):
    """Return a function that measures a job's shuffle bytes as a multiple of the total name size."""

    def measure_shuffle_ratio(job_name, **options):
        n_bytes = measure_shuffle_bytes(
            spark, lambda: all_jobs()[job_name](spark, ring, **options).collect()
        )
        return n_bytes / (N_STATIONS * NOTE_BYTES)

    return measure_shuffle_ratio


def test_pagerank_refresh_shuffles_unchanged_stops_once(shuffles_of_names):
    assert shuffles_of_names("pagerank_refresh") < 1.5


def test_score_updated_network_shuffles_names_once(shuffles_of_names):
    assert shuffles_of_names("score_updated_network", forest=SMALL_FOREST) < 1.5


def test_multigraph_report_shuffles_names_only_to_list_them(shuffles_of_names):
    assert shuffles_of_names("multigraph_report") < 2.6


def test_connectivity_map_layers_does_not_shuffle_names(shuffles_of_names):
    assert shuffles_of_names("connectivity_map_layers") < 0.5


def test_feature_importance_does_not_shuffle_names(shuffles_of_names):
    assert shuffles_of_names("feature_importance", forest=SMALL_FOREST) < 0.5


def test_ridership_forest_does_not_shuffle_names(shuffles_of_names):
    assert shuffles_of_names("ridership_forest", forest=SMALL_FOREST) < 0.5
