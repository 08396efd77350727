"""Nearest-neighbour search for walking transfers within a single map tile."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railweave.functions.geo import EARTH_RADIUS_KM, BoundingBox, Grid

QUERY_POINT_COLUMNS = ("lat", "lon", "n_lines", "line_bits", "main_line")
RESOLVED_SCHEMA = """key string, other_key string, metres long,
    lat double, lon double, n_lines long, line_bits long, main_line string"""
MAX_NEIGHBOURS = 128
_QUERY_BATCH_SIZE = 8_000
# A distance this close to a half-metre boundary might be rounded differently in SQL.
_ROUNDING_TOLERANCE = 1e-6
_NONE = 2**63 - 1


def settle_transfers(
    box: BoundingBox, max_metres: int, degrees: float, tile: pa.Table
) -> pa.Table:
    """Find each ``key``'s nearest transfer, omitting stations known to have none. Unresolved
    stations get a null ``metres`` and the :data:`QUERY_POINT_COLUMNS` for a fallback search.

    A station is unresolved if the tile boundary is as close as its best match, if it has too many
    neighbours, or if the two stations' line bitmasks cannot rule out a shared line.
    """
    tile = tile.sort_by("key")
    stations = {
        name: tile[name].to_numpy() for name in ("lat", "lon", "n_lines", "line_bits")
    }
    stations["line"] = pc.index_in(
        tile["main_line"], pc.unique(tile["main_line"])
    ).to_numpy()
    best_scores = np.full(len(tile), _NONE)
    is_pending = np.ones(len(tile), bool)
    for exponent in reversed(range(int(max_metres).bit_length() + 1)):
        radius = max_metres // 2**exponent
        for src, dst in _iter_candidate_pairs(
            stations, Grid.reaching(radius + 1, box), is_pending
        ):
            np.minimum.at(best_scores, src, _scores(stations, src, dst, radius))
        is_pending &= best_scores == _NONE

    has_match = best_scores != _NONE
    metres, match_indices = np.divmod(
        np.where(has_match, best_scores // 2, 0), len(tile)
    )
    is_resolved = np.where(has_match, best_scores % 2 == 0, is_pending)
    grid = Grid.reaching(max_metres + 1, box)
    scale = np.where(has_match, (metres + 1) / (max_metres + 1), 1)
    for axis, margin in (
        ("lat", grid.lat_reach * scale),
        ("lon", grid.lon_reach * scale),
    ):
        min_tile, max_tile = (
            np.floor((stations[axis] + x) / degrees) for x in (-margin, margin)
        )
        is_resolved &= min_tile == max_tile
    transfers = {
        "key": tile["key"],
        "other_key": tile["key"].take(pa.array(match_indices, mask=~is_resolved)),
        "metres": pa.array(metres, mask=~is_resolved),
    }
    unresolved_indices = pa.array(np.arange(len(tile)), mask=is_resolved)
    transfers |= {
        name: tile[name].take(unresolved_indices) for name in QUERY_POINT_COLUMNS
    }
    return pa.table(transfers).filter(has_match | ~is_resolved)


def _iter_candidate_pairs(
    stations: dict, grid: Grid, is_pending: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index arrays pairing pending stations with grid neighbours on a different main line.

    Stations with too many neighbours are skipped, and their ``is_pending`` flag is cleared.
    """
    rows = np.floor(stations["lat"] / grid.lat_reach).astype(np.int64)
    cells = (rows << 32) + np.floor(stations["lon"] / grid.lon_reach).astype(np.int64)
    order = np.argsort(cells)
    sorted_cells = cells[order]
    pending = order[is_pending[order]]
    for batch in np.array_split(pending, ceil(len(pending) / _QUERY_BATCH_SIZE) or 1):
        centre_cells = cells[batch] + (np.arange(-1, 2)[:, None] << 32)
        ends = sorted_cells.searchsorted(centre_cells + 2)
        counts = ends - sorted_cells.searchsorted(centre_cells - 1)
        is_pending[batch] = counts.sum(axis=0) <= MAX_NEIGHBOURS
        counts = (counts * is_pending[batch]).ravel()
        src = np.repeat(np.tile(batch, 3), counts)
        dst = order[
            np.repeat(ends.ravel() - counts.cumsum(), counts) + np.arange(len(src))
        ]
        is_different_line = stations["line"][src] != stations["line"][dst]
        yield src[is_different_line], dst[is_different_line]


def _scores(
    stations: dict, src: np.ndarray, dst: np.ndarray, radius: int
) -> np.ndarray:
    """Score pairs to sort by rounded metres, then key. The lowest bit flags ambiguous pairs."""
    lat, lon, n_lines, bits = (
        stations[x] for x in ("lat", "lon", "n_lines", "line_bits")
    )
    hav_lat, hav_lon = (
        np.sin(np.radians(axis[dst] - axis[src]) / 2) ** 2 for axis in (lat, lon)
    )
    haversine = (
        hav_lat + np.cos(np.radians(lat[src])) * np.cos(np.radians(lat[dst])) * hav_lon
    )
    exact_metres = (
        2_000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
    )
    metres = np.floor(exact_metres + 0.5 - _ROUNDING_TOLERANCE).astype(np.int64)
    may_share_line = (bits[src] & bits[dst] != 0) & (n_lines[src] + n_lines[dst] > 2)
    is_ambiguous = may_share_line | (
        metres != np.floor(exact_metres + 0.5 + _ROUNDING_TOLERANCE)
    )
    return np.where(
        metres <= radius, (metres * len(lat) + dst) * 2 + is_ambiguous, _NONE
    )
