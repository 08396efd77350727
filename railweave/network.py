"""Three graph representations of a stop register.

Each class computes its DataFrames lazily and reuses them, so a job that needs stations, degrees
and ranks builds the graph once.

=================  =======================  ===========================  ==========================
class              stop requirements        edges                        PageRank
=================  =======================  ===========================  ==========================
DirectedNetwork    all numeric fields       directed, weighted by hops   damping 0.9, sums to 1
MapNetwork         within the bounding box  undirected, deduplicated     damping 0.9, sums to 1
MultiNetwork       non-null distance        all hops, incl. self-loops   damping 0.85, averages 1
=================  =======================  ===========================  ==========================
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from railweave.functions.geo import SERVICE_AREA_BBOX, BoundingBox
from railweave.graph.pagerank import DAMPING, incremental_pagerank, pagerank
from railweave.graph.structure import Graph
from railweave.operators import linking
from railweave.operators.cleaning import (
    DIRECTED_RULES,
    MAP_RULES,
    MULTIGRAPH_RULES,
    ValidationRules,
    filter_valid_stops,
)
from railweave.operators.ordering import OrderedGroups
from railweave.operators.ranking import top_k
from railweave.operators.stations import (
    calls,
    first_name_agg,
    merge_stations,
    get_canonical_names,
    spellings,
)
from railweave.sources.workspace import store

FEATURES = ("degree", "in_degree", "out_degree", "pagerank", "num_lines")


class Network(ABC):
    """Base class for a station graph built from the stops that pass validation.

    ``input_order`` names the columns that break ties in distance and decide a station's first name.
    """

    def __init__(
        self, raw_stops: DataFrame, rules: ValidationRules, input_order: Sequence[str]
    ):
        self.raw_stops = raw_stops
        self.stops = filter_valid_stops(raw_stops, rules)
        self.input_order = input_order

    def store_routes(self) -> None:
        """Materialize the routes and add each stop's line position, ``seq``, to :attr:`stops`.

        Call this first in jobs that derive many tables, so the register is parsed and sorted once.
        """
        extra_cols = [*self.input_order, "station_name", "lat", "lon", "seq"]
        self.departures = store(
            linking.departures(self.lines.with_position("seq"), *extra_cols)
        )
        self.stops = self.departures.selectExpr(
            "line_name", "src AS station_key", *extra_cols
        )

    @cached_property
    def lines(self) -> OrderedGroups:
        """The stops grouped by line and ordered by distance."""
        return linking.order_stops_by_line(self.stops, self.input_order)

    @cached_property
    def departures(self) -> DataFrame:
        """``line_name``, ``src``, ``dst`` and ``gap_km`` for each stop; ``dst`` may be null."""
        return linking.departures(self.lines)

    @property
    def hops(self) -> DataFrame:
        """The :attr:`departures` with a non-null ``dst``."""
        return self.departures.filter("dst IS NOT NULL")

    @cached_property
    def calls(self) -> DataFrame:
        """The distinct ``station_key`` and ``line_name`` pairs, materialized."""
        return store(calls(self.stops))

    @cached_property
    def stations(self) -> DataFrame:
        """Each station's first name, centroid, ``num_lines`` and ``n_stops``."""
        return merge_stations(self.stops, self.input_order)

    @cached_property
    def degrees(self) -> DataFrame:
        """The degrees of each ``station_key``, including isolated stations."""
        return self._count_ends(self._connect(self.departures))

    @property
    def station_degrees(self) -> DataFrame:
        """:attr:`stations` joined with :attr:`degrees`."""
        return self.stations.join(self.degrees, "station_key")

    def by_degree(self, k: int, lowest: bool = False) -> DataFrame:
        """Return the top or bottom ``k`` stations by degree, looking up only their names."""
        selected = top_k(
            self.degrees.select("station_key", "degree"), "degree", k, lowest=lowest
        )
        matched = self.stops.join(broadcast(selected.drop("place")), "station_key")
        named = matched.groupBy("station_key", "degree").agg(
            first_name_agg(self.input_order)
        )
        return top_k(
            named["station_key", "station_name", "degree"], "degree", k, lowest=lowest
        )

    @cached_property
    def graph(self) -> Graph:
        """The graph with numeric vertex ids; its vertices have the columns of :attr:`degrees`."""
        pairs = store(self._connect(self.departures))
        return Graph.of_stations(
            self._count_ends(pairs), pairs.filter("dst IS NOT NULL")
        )

    @cached_property
    def vertices(self) -> DataFrame:
        """The graph's vertices joined with :attr:`stations`."""
        return self.graph.vertices.join(self.stations, "station_key")

    @cached_property
    def ranks_by_id(self) -> DataFrame:
        """The ``pagerank`` of each vertex ``id``, materialized."""
        return self._rank()

    @cached_property
    def ranks(self) -> DataFrame:
        """The ``pagerank`` of each ``station_key``."""
        return self.graph.vertices.join(self.ranks_by_id, "id").select(
            "station_key", "pagerank"
        )

    @cached_property
    def ranked(self) -> DataFrame:
        """The graph's vertices with station attributes and ``pagerank``, materialized."""
        return self.ranked_with()

    def ranked_with(self, *columns: str) -> DataFrame:
        """Materialize ``columns`` of :attr:`ranked` (default: all), pruning unused attributes."""
        # Station attributes are wide, so join them last to reuse their aggregation's partitioning.
        ranked = self.graph.vertices.join(self.ranks_by_id, "id")
        ranked = ranked.join(self._details(), "station_key")
        attribute_cols = ranked.drop("id", "pagerank").columns
        return store(ranked.select(*(columns or ("id", *attribute_cols, "pagerank"))))

    def top_ranked(self, k: int) -> DataFrame:
        """Return the top ``k`` :attr:`ranked` rows by PageRank, breaking ties by id (key order)."""
        return self.ranked_among(top_k(self.ranks_by_id, "pagerank", k, ["id"]))

    def ranked_among(self, ids: DataFrame) -> DataFrame:
        """Materialize :attr:`ranked` for ``ids`` only, which must be small enough to broadcast."""
        ranks = self.ranks_by_id.join(
            broadcast(store(ids.select("id"))), "id", "left_semi"
        )
        selected = broadcast(store(self.graph.vertices.join(broadcast(ranks), "id")))
        return store(self._stations_among(selected).join(selected, "station_key"))

    def _stations_among(self, keys: DataFrame) -> DataFrame:
        """Compute the rows of :attr:`stations` for a small set of station keys."""
        return merge_stations(
            self.stops.join(keys, "station_key", "left_semi"), self.input_order
        )

    def _details(self) -> DataFrame:
        """Return the columns of :attr:`stations` to include in :attr:`ranked`."""
        return self.stations

    @abstractmethod
    def _connect(self, departures: DataFrame) -> DataFrame:
        """Build the edges, plus rows with a null ``dst`` for departures that produce no edge."""

    @abstractmethod
    def _count_ends(self, pairs: DataFrame) -> DataFrame:
        """Compute the degrees of all stations in the result of :meth:`_connect`."""

    @abstractmethod
    def _rank(self) -> DataFrame:
        """Compute the ``pagerank`` of each vertex ``id``."""


class DirectedNetwork(Network):
    """Directed graph of complete stops linked by increasing distance, used by the traffic model."""

    def __init__(
        self,
        raw_stops: DataFrame,
        input_order: Sequence[str] = ("row_ord",),
        damping: float = DAMPING,
    ):
        super().__init__(raw_stops, DIRECTED_RULES, input_order)
        self.damping = damping

    @property
    def edges(self) -> DataFrame:
        """``src``, ``dst`` and ``weight`` per ordered pair of distinct stations."""
        return linking.weighted_edges(self.hops)

    @property
    def metrics(self) -> DataFrame:
        """Each station's key, name and five model features."""
        return self.ranked.select("station_key", "station_name", *FEATURES)

    @cached_property
    def features(self) -> DataFrame:
        """Materialized :attr:`metrics` without station names, which is much cheaper to compute."""
        return self.ranked_with("station_key", *FEATURES)

    def _connect(self, departures: DataFrame) -> DataFrame:
        pairs = departures.selectExpr("src", "nullif(dst, src) AS dst").groupBy(
            "src", "dst"
        )
        return pairs.agg(count("*").alias("weight"))

    def _count_ends(self, pairs: DataFrame) -> DataFrame:
        return linking.degrees(pairs)

    def _rank(self) -> DataFrame:
        return pagerank(self.graph, self.damping)


class MapNetwork(Network):
    """Undirected graph of the stops inside the service area, used for maps and routing.

    Each link appears once, as ``src < dst``, and the only degree column is ``n_links``.
    """

    def __init__(
        self,
        raw_stops: DataFrame,
        box: BoundingBox = SERVICE_AREA_BBOX,
        damping: float = DAMPING,
    ):
        super().__init__(raw_stops, replace(MAP_RULES, box=box), ("row_ord",))
        self.damping = damping

    def hubs(self, k: int) -> DataFrame:
        """Return the ``k`` vertices with the most links, breaking ties by smallest key."""
        return top_k(self.graph.vertices, "n_links", k)

    def _details(self) -> DataFrame:
        # Maps don't use num_lines, and computing it requires an extra shuffle.
        return self.stations.drop("num_lines")

    def _connect(self, departures: DataFrame) -> DataFrame:
        endpoints = [
            "least(src, dst) AS src",
            "if(src <> dst, greatest(src, dst), NULL) AS dst",
        ]
        return departures.selectExpr(*endpoints).distinct()

    def _count_ends(self, pairs: DataFrame) -> DataFrame:
        return linking.degrees(pairs).selectExpr("station_key", "degree AS n_links")

    def _rank(self) -> DataFrame:
        return pagerank(self.graph.both_ways(), self.damping)


class MultiNetwork(Network):
    """Multigraph of stops with a name, line and distance, including parallel edges and self-loops.

    Parallel hops are aggregated into one weighted edge, and degrees count individual hops.
    """

    def __init__(self, raw_stops: DataFrame):
        route_stops = raw_stops.select("row_ord", *MULTIGRAPH_RULES.required)
        super().__init__(route_stops, MULTIGRAPH_RULES, ("row_ord",))

    @cached_property
    def spellings(self) -> DataFrame:
        """Each distinct raw ``station_name`` with its ``station_key``, materialized."""
        return store(spellings(self.stops))

    @cached_property
    def stations(self) -> DataFrame:
        """Each station with its canonical name, the lexicographically smallest spelling."""
        return get_canonical_names(self.spellings)

    def _stations_among(self, keys: DataFrame) -> DataFrame:
        return get_canonical_names(
            self.spellings.join(keys, "station_key", "left_semi")
        )

    def _connect(self, departures: DataFrame) -> DataFrame:
        return departures.groupBy("src", "dst").agg(count("*").alias("weight"))

    def _count_ends(self, pairs: DataFrame) -> DataFrame:
        return linking.degrees(pairs, "weight")

    def _rank(self) -> DataFrame:
        return incremental_pagerank(self.graph)
