"""Geospatial helpers: bounding boxes, great-circle distances and grid indexing."""

from dataclasses import dataclass
from itertools import product
from math import asin, cos, degrees, radians, sin

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, lit

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def contains(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Return whether a point is inside the box; false if either coordinate is null."""
        lat_inside = col(lat).between(self.min_lat, self.max_lat)
        lon_inside = col(lon).between(self.min_lon, self.max_lon)
        return coalesce(lat_inside & lon_inside, lit(False))


# Default service area. Coordinates outside it are treated as data entry errors.
SERVICE_AREA_BBOX = BoundingBox(min_lat=28.0, max_lat=29.5, min_lon=76.5, max_lon=78.5)


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance in km between two points, given their column names."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return expr(
        f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )


def km_to_metres(km: Column) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return floor(km * 1000 + 0.5)


@dataclass(frozen=True)
class Grid:
    """Spatial grid with cells twice as wide as the search radius, so a search spans 2x2 cells."""

    lat_reach: float
    lon_reach: float

    @classmethod
    def reaching(cls, radius_m: float, box: BoundingBox) -> "Grid":
        """Build a grid for searching within ``radius_m`` metres of any point in the box."""
        angle = radius_m / 1000 / EARTH_RADIUS_KM
        min_cos_lat = cos(radians(max(abs(box.min_lat), abs(box.max_lat))))
        return cls(
            degrees(angle), degrees(2 * asin(min(1.0, sin(angle / 2) / min_cos_lat)))
        )

    def cell(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Return the grid cell that contains a point."""
        row, column = self._position(lat, lon)
        return expr(f"struct(floor({row}) AS y, floor({column}) AS x)")

    def cells_in_reach(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Explode to one row per cell that may contain a point within the search radius."""
        row, column = self._position(lat, lon)
        cells = [
            f"struct(floor({row} - 0.5) + {dy} AS y, floor({column} - 0.5) + {dx} AS x)"
            for dy, dx in product((0, 1), repeat=2)
        ]
        return expr(f"explode(array({', '.join(cells)}))")

    def _position(self, lat: str, lon: str) -> tuple[str, str]:
        return f"{lat} / {2 * self.lat_reach!r}D", f"{lon} / {2 * self.lon_reach!r}D"
