"""Read input tables by name and write Parquet output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from railweave.session import run_concurrently
from railweave.sources.csv_files import read_text_columns
from railweave.sources.filesystem import (
    join_path,
    exists,
    find_first_data_file,
    is_folder,
    list_skipped_files,
    check_output_location,
)
from railweave.sources.stop_csv import StopCsv


def locate_table(spark: SparkSession, source: str, name: str) -> str:
    """Return the path of the ``<name>.parquet`` file or folder under ``source``."""
    location = join_path(source, f"{name}.parquet")
    if not exists(spark, location):
        raise FileNotFoundError(f"Input table '{name}' not found at {location}")
    return location


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named table from a folder of tables."""
    return spark.read.parquet(locate_table(spark, source, name))


def read_stops(spark: SparkSession, source: str | StopCsv) -> DataFrame:
    """Read the raw stop register from a folder of tables, a Parquet table or CSV with headers."""
    df = read_if_parquet(spark, source, "stops", "row_ord")
    if df is not None:
        return df
    return (source if isinstance(source, StopCsv) else StopCsv(source)).read(spark)


def read_if_parquet(
    spark: SparkSession, source: str, name: str, column: str
) -> DataFrame | None:
    """Read the named Parquet table at or under ``source``, or return None for other formats.

    If ``source`` points directly at a table, that table must contain ``column``.
    """
    if not exists(spark, source):
        raise FileNotFoundError(f"Input not found: {source}")
    if has_table(spark, source, name):
        return read_table(spark, source, name)
    sample_file = find_first_data_file(spark, source)
    if sample_file and not sample_file.endswith(".parquet"):
        return None
    if not sample_file and any(list_skipped_files(spark, source)):
        return None
    df = spark.read.parquet(str(source)) if sample_file else None
    if df is None or column not in df.columns:
        raise FileNotFoundError(
            f"No table '{name}' with a column '{column}' found in {source}"
        )
    return df


def read_palette(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Read line colours from a two-column CSV, falling back to ``source``, then an empty table."""
    if location:
        return read_text_columns(spark, location).toDF("line_name", "color")
    if has_table(spark, source, "line_palette"):
        return read_table(spark, source, "line_palette")
    return spark.range(0).selectExpr(
        "string(NULL) AS line_name", "string(NULL) AS color"
    )


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether ``source`` is a folder containing the named table."""
    return (
        exists(spark, source)
        and is_folder(spark, source)
        and exists(spark, join_path(source, f"{name}.parquet"))
    )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>`` and return a DataFrame backed by the written files."""
    location = check_output_location(rows.sparkSession, folder, name)
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several named tables concurrently with :func:`write_table`."""
    writes = [partial(write_table, rows, folder, name) for name, rows in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, *writes)))


def fingerprint(*tables: DataFrame) -> str:
    """Return a short content hash of the tables that is independent of row order."""
    return "-".join(f"{_checksum(table):016x}" for table in tables)


def _checksum(df: DataFrame) -> int:
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return int(df.agg(F.sum(row_hash.cast("decimal(38)"))).first()[0] or 0) % 2**64
