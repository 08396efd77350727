"""Read stop registers from CSV files with a header row, regardless of the exporting tool."""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl,
    replace,
    struct,
    when,
)

from railweave.operators.cleaning import DIRECTED_RULES, MULTIGRAPH_RULES, STOP_FIELDS
from railweave.operators.ordering import number_rows
from railweave.sources.csv_files import read_text_columns
from railweave.sources.filesystem import list_skipped_files

logger = logging.getLogger(__name__)

# Matched against normalized headers: lowercase, with runs of non-letters collapsed to one space.
_HEADER_PATTERNS = {
    "row_ord": r"row ord",
    "stop_no": r"((stop|station) )?(no|number|id)( (stop|station)\b.*)?",
    "station_name": r"((stop|station) )?names?|station|stop",
    "dist_km": r"dist(ance)?\b.*|km",
    "line_name": r"(\w+ )?(line|route)( name)?",
    "opened": r"open(ed|ing)\b.*",
    "layout": r"layout",
    "lat": r"lat|latitude",
    "lon": r"lon|lng|long|longitude",
}
# A CSV field after removing escaped quotes (""): quoted, or unquoted with no leading quote.
_FIELD_PATTERN = r'(?:"[^"]*+"|(?!")[^,]*+)'


@dataclass(frozen=True)
class StopCsv:
    """A CSV file or folder and its read options, accepted by jobs as their ``source``.

    Columns are resolved by header for each file, in any order; unrecognized columns are ignored.
    ``headers`` maps fields to nonstandard header names. Empty values and ``missing_words``, such as
    ``NA``, are read as null. A ``splittable`` file can be read by multiple tasks in parallel, but a
    line break inside quotes is then an error.
    """

    location: str
    headers: Mapping[str, str] = field(default_factory=dict)
    missing_words: Sequence[str] = ()
    splittable: bool = False

    def __str__(self) -> str:
        return str(self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw register, generating ``row_ord`` in file order unless all files have it.

        Each file requires station name, line and distance columns; other missing fields are null.
        A malformed record or an unclosed quote raises an error.
        """
        if unknown := self.headers.keys() - _HEADER_PATTERNS.keys():
            raise ValueError(f"A stop has no field named {', '.join(sorted(unknown))}")
        tables = {
            files[0]: read_text_columns(spark, files, multi_line=not self.splittable)
            for files in self._files_by_header(spark)
        }
        column_maps = {
            file: self._find_columns(file, df.columns) for file, df in tables.items()
        }
        if missing := {*self.headers.values()}.difference(
            *(df.columns for df in tables.values())
        ):
            raise ValueError(f"{self} has no column named {', '.join(sorted(missing))}")
        stops = reduce(
            DataFrame.union, [self._select(tables[f], column_maps[f]) for f in tables]
        )
        if all("row_ord" in column_map for column_map in column_maps.values()):
            row_ord = "coalesce(bigint(row_ord), raise_error('A stop has no row_ord')) AS row_ord"
            return stops.selectExpr(row_ord, *STOP_FIELDS)
        numbered, _ = number_rows(stops, ["_file", "_offset", "_row"], "_position")
        return numbered.selectExpr("_position + 1 AS row_ord", *STOP_FIELDS)

    def _files_by_header(self, spark: SparkSession) -> list[list[str]]:
        """Group files by header line and validate that their quoted fields are closed."""
        for file in list_skipped_files(spark, self.location):
            if file.n_bytes and file.name.lower().endswith(".csv"):
                raise ValueError(
                    f"Spark skips {file.location} because of a leading _ or ."
                )
        lines = _read_lines(spark, str(self))
        by_header = defaultdict(list)
        multiline_paths = []
        files = lines.groupBy("path").agg(
            min_by("value", "place").alias("header"),
            expr("bool_and(from_outside <=> false) AS has_record_per_line"),
        )
        for file in files.orderBy("path").toLocalIterator():
            escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file.path))
            by_header[file.header].append(escaped_path)
            if not file.has_record_per_line:
                multiline_paths.append(escaped_path)
        if multiline_paths:
            _require_closed_quotes(_read_lines(spark, multiline_paths))
            if self.splittable:
                raise ValueError(
                    f"{multiline_paths[0]} has a line break in quotes and cannot be split"
                )
        if not by_header:
            raise FileNotFoundError(
                f"No stops found in {self}: no file there has a header"
            )
        return list(by_header.values())

    def _find_columns(self, file: str, columns: list[str]) -> dict[str, str]:
        column_map = {
            name: header for name, header in self.headers.items() if header in columns
        }
        for name, pattern in _HEADER_PATTERNS.items():
            unmapped = [col for col in columns if col not in column_map.values()]
            matches = [
                col for col in unmapped if re.fullmatch(pattern, _normalize_header(col))
            ]
            if name in column_map or not matches:
                continue
            if len(matches) > 1 and name not in matches:
                raise ValueError(
                    f"In {file}, {name} could be any of: {', '.join(matches)}"
                )
            column_map[name] = name if name in matches else matches[0]
        if missing := [
            name for name in MULTIGRAPH_RULES.required if name not in column_map
        ]:
            raise ValueError(
                f"None of the {len(columns)} columns of {file} is {missing[0]}"
            )
        if missing := [
            name for name in DIRECTED_RULES.required if name not in column_map
        ]:
            logger.warning(
                "%s lacks %s; only the multigraph uses it", file, ", ".join(missing)
            )
        return column_map

    def _select(self, raw_df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
        def build_column(name: str) -> Column:
            if name not in column_map:
                return lit(None).cast("string").alias(name)
            value = F.col(f"`{column_map[name].replace('`', '``')}`")
            return when(~value.isin("", *self.missing_words), value).alias(name)

        return raw_df.select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_offset"),
            monotonically_increasing_id().alias("_row"),
            *map(build_column, _HEADER_PATTERNS),
        )


def _normalize_header(header: str) -> str:
    return " ".join(re.findall("[a-z]+", header.lower()))


def _read_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read non-blank lines. ``from_outside`` and ``from_inside`` flag whether a line ends inside
    quotes when it starts outside or inside them, and are null if that start state is invalid.
    """

    def ends_in_quotes(line: Column) -> Column:
        is_complete = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
        return when(is_complete, False).when(
            line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*\z'), True
        )

    without_escaped_quotes = replace("value", lit('""'))
    lines = spark.read.text(location, recursiveFileLookup=True).filter(
        "trim(value) <> ''"
    )
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        "value",
        ends_in_quotes(without_escaped_quotes).alias("from_outside"),
        ends_in_quotes(concat(lit('"'), without_escaped_quotes)).alias("from_inside"),
    )


def _require_closed_quotes(lines: DataFrame) -> None:
    """Raise unless each quoted field ends with a closing quote; Spark would lose later records.

    Most lines with quotes have only one possible end state. The rest preserve or toggle the state.
    """
    window = Window.partitionBy("path").orderBy("place")
    toggle_parity = (
        count_if(expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    known_state = expr(
        "if(from_outside <=> (!from_inside), NULL, nvl(from_outside, from_inside))"
    )
    base_state = last(known_state != F.col("is_swapped"), ignorenulls=True).over(window)
    quoted = lines.filter(F.col("value").contains('"')).withColumn(
        "is_swapped", toggle_parity
    )
    states = quoted.withColumn(
        "is_inside", nvl(base_state, lit(False)) != F.col("is_swapped")
    )
    end_state = when(lag("is_inside", 1, False).over(window), F.col("from_inside"))
    is_unclosed = F.col("is_inside") & lead("place").over(window).isNull()
    is_malformed = end_state.otherwise(F.col("from_outside")).isNull() | is_unclosed
    if (
        bad_line := states.withColumn("is_broken", is_malformed)
        .filter("is_broken")
        .first()
    ):
        raise ValueError(
            f"{bad_line.path} has a quoted field that never closes, or not at its end"
        )
