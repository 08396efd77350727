"""Ranked reports: several top-k lists unioned into one table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from railweave.operators.ranking import top_k
from railweave.sources.workspace import store


@dataclass(frozen=True)
class ReportSection:
    """A section listing the ``k`` stations with the highest (or lowest) value of a measure."""

    name: str
    measure: str
    k: int
    lowest: bool = False
    skip_zeros: bool = False

    def select(
        self,
        stations: DataFrame,
        id_cols: Sequence[str] = ("station_key", "station_name"),
    ) -> DataFrame:
        """Return the section's stations with their rank (``place``); ``id_cols`` break ties."""
        if self.skip_zeros:
            stations = stations.filter(col(self.measure) > 0)
        entries = stations.select(*id_cols, self.measure)
        return top_k(entries, self.measure, self.k, id_cols, self.lowest)


BUSIEST = ReportSection("busiest", "degree", 10)
LEAST_CONNECTED = ReportSection("least_connected", "degree", 10, lowest=True)
TOP_PAGERANK = ReportSection("top_pagerank", "pagerank", 10)
DIRECTED_SECTIONS = (BUSIEST, LEAST_CONNECTED, TOP_PAGERANK)

TOP_IN_DEGREE = ReportSection("in_degree", "in_degree", 5, skip_zeros=True)
TOP_OUT_DEGREE = ReportSection("out_degree", "out_degree", 5, skip_zeros=True)
MULTIGRAPH_SECTIONS = (
    ReportSection("busiest", "degree", 10, skip_zeros=True),
    ReportSection("least_connected", "degree", 10, lowest=True, skip_zeros=True),
    ReportSection("pagerank", "pagerank", 15),
    TOP_IN_DEGREE,
    TOP_OUT_DEGREE,
)


def to_report_rows(stations: DataFrame, section: str, measure: str) -> DataFrame:
    """Project stations onto the common report schema; ``place`` is null if the input lacks it."""
    rank = col("place") if "place" in stations.columns else lit(None)
    return stations.select(
        lit(section).alias("section"),
        rank.cast("long").alias("place"),
        "station_key",
        "station_name",
        col(measure).cast("double").alias("value"),
    )


def get_top_station_ids(
    vertices: DataFrame, ranks: DataFrame, sections: Sequence[ReportSection]
) -> DataFrame:
    """Return the ids of the stations in any of the ``sections``.

    Ties are broken by id, so station names are not needed as long as ids follow key order.
    """
    tables = [
        ranks if section.measure in ranks.columns else vertices for section in sections
    ]
    id_dfs = [
        section.select(table, ["id"]).select("id")
        for section, table in zip(sections, tables)
    ]
    return reduce(DataFrame.union, id_dfs)


def build_ranked_report(
    stations: DataFrame, sections: Sequence[ReportSection]
) -> DataFrame:
    """Compute all ``sections`` from a materialized station table and union the results."""
    section_dfs = [
        to_report_rows(section.select(stations), section.name, section.measure)
        for section in sections
    ]
    return reduce(DataFrame.union, section_dfs)


def build_report_by_alias(
    stations: DataFrame, aliases: DataFrame, sections: Sequence[ReportSection]
) -> DataFrame:
    """Like :func:`build_ranked_report`, but rank each station alias as a separate entry.

    The top entries always belong to the top stations, so only their aliases are looked up.
    """
    top_stations = build_ranked_report(stations, sections).select(
        "section", "station_key", "value"
    )
    entries = store(aliases.join(broadcast(top_stations), "station_key"))
    section_dfs = []
    for section in sections:
        section_entries = entries.filter(
            col("section") == section.name
        ).withColumnRenamed("value", section.measure)
        section_dfs.append(build_ranked_report(section_entries, [section]))
    return reduce(DataFrame.union, section_dfs)
