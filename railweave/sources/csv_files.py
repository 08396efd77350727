"""CSV readers and writers that preserve string values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railweave.sources.filesystem import check_output_location

# Escape quotes by doubling them, as other tools expect, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write CSV part files with headers to ``<folder>/<name>``, overwriting previous output."""
    location = check_output_location(df.sparkSession, folder, name)
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(location)
    return location


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output, validating each header. Null strings become empty strings."""
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.options(**_CSV_OPTIONS, **options)
        .schema(schema)
        .csv(folder)
        .fillna("")
    )


def read_text_columns(
    spark: SparkSession, location: str | list[str], multi_line: bool = True
) -> DataFrame:
    """Read CSV files from any tool that share a header, with all columns as strings.

    A record with too few or too many fields is an error. ``multi_line`` allows line breaks in
    quoted fields, but limits parallelism to one task per file.
    """
    # Disable column pruning: Spark only detects a wrong field count when it parses every field.
    options = {"enforceSchema": False, "mode": "FAILFAST", "columnPruning": False}
    reader = spark.read.options(**_CSV_OPTIONS, **options)
    return reader.csv(location, reader.csv(location).schema, multiLine=multi_line)
