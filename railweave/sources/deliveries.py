"""Read CSV deliveries as one row per file and validate each line against the stop schema.

Spark's CSV reader repairs malformed input where it can and does not track line numbers. Ingestion
must account for every line, so records are matched against the strict grammar below instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    regexp_replace,
    size,
    split,
    unix_micros,
    when,
)

from railweave.functions.hashing import stable_id
from railweave.operators.cleaning import (
    DIRECTED_RULES,
    STOP_FIELDS,
    coerce_numeric,
    is_complete,
)
from railweave.sources.filesystem import join_path, copy_file, list_skipped_files
from railweave.sources.tables import read_if_parquet
from railweave.sources.workspace import scratch_folder

HEADER = "No. (Stop),Stop Name,Dist. From Origin(km),Route,Opened(Date),Layout,Lat,Lon"
RECORD_KEY = ("file_id", "line_no")
LINES_PER_CHUNK = 1_000

# A field is either quoted, with embedded quotes doubled, or unquoted with no leading quote.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD = r"\A" + ",".join([_FIELD] * len(STOP_FIELDS)) + r"\z"


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read deliveries from a folder of tables, a Parquet table or a folder of raw CSV files.

    A file's modification time is used as its delivery time. Empty files and names starting with
    ``_`` or ``.`` are included; only marker files such as ``_SUCCESS`` and ``.*.crc`` are ignored.
    """
    table = read_if_parquet(spark, source, "stop_files", "csv_text")
    if table is not None:
        return table
    files = _read_whole_files(spark, source).unionByName(
        _read_skipped_files(spark, source)
    )
    delivery_key = concat_ws(" ", "location", unix_micros("delivered_at"))
    return files.select(
        stable_id(delivery_key).alias("file_id"), *files.drop("location").columns
    )


def is_readable(header: str = HEADER) -> Column:
    """Check whether a delivery's first line equals ``header``, ignoring any byte order mark."""
    has_header = col("csv_text").rlike(rf"\A\x{{FEFF}}?\Q{header}\E(?:\r?\n|\z)")
    return coalesce(has_header, lit(False))


def get_latest_readable_deliveries(
    deliveries: DataFrame, header: str = HEADER
) -> DataFrame:
    """Return total and readable counts and the latest readable ``file_id`` per ``file_name``."""
    grouped = deliveries.withColumn("is_readable", is_readable(header)).groupBy(
        "file_name"
    )
    return grouped.agg(
        count("*").alias("n_deliveries"),
        count_if("is_readable").alias("n_readable"),
        expr(
            "max(if(is_readable, struct(delivered_at, file_id), NULL)).file_id AS file_id"
        ),
    )


def validate_records(deliveries: DataFrame, header: str = HEADER) -> DataFrame:
    """Return one row per record or unreadable file, with its validation ``status``.

    Typed fields are populated for ``loaded`` rows. For ``malformed``, ``incomplete`` and
    ``bad_file`` rows, ``raw_text`` is populated instead.
    """
    # Records never contain a newline, so it is a safe delimiter for the captured fields.
    replacement = "\n".join(f"${index + 1}" for index in range(len(STOP_FIELDS)))
    tokenized = _lines(deliveries.filter(is_readable(header))).withColumn(
        "fields", split(regexp_replace("raw_text", _RECORD, replacement), "\n")
    )
    field_exprs = [
        _unquote_sql(f"get(fields, {index})", name)
        for index, name in enumerate(STOP_FIELDS)
    ]
    typed = coerce_numeric(tokenized.selectExpr("*", *field_exprs))
    status = (
        when(size("fields") != len(STOP_FIELDS), "malformed")
        .when(is_complete(DIRECTED_RULES.required), "loaded")
        .otherwise("incomplete")
    )
    records = typed.withColumn("status", status).selectExpr(
        *RECORD_KEY,
        "status",
        *[f"if(status = 'loaded', {name}, NULL) AS {name}" for name in STOP_FIELDS],
        "if(status = 'loaded', NULL, raw_text) AS raw_text",
    )
    bad_files = deliveries.filter(~is_readable(header)).selectExpr(
        "file_id", "1L AS line_no", "'bad_file' AS status", "csv_text AS raw_text"
    )
    return records.unionByName(bad_files, allowMissingColumns=True)


def get_loaded_records(validated: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated.filter("status = 'loaded'").select(*RECORD_KEY, *STOP_FIELDS)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records and files that failed validation, with their status and raw text."""
    return validated.filter("status <> 'loaded'").select(
        *RECORD_KEY, "status", "raw_text"
    )


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(
        str(folder), wholetext=True, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS location",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_modification_time AS delivered_at",
        "value AS csv_text",
    )


def _read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files :func:`_read_whole_files` skips, by staging copies under non-hidden names."""
    files = dict(enumerate(list_skipped_files(spark, folder)))
    staging_dir = scratch_folder(spark).location
    for index, file in files.items():
        if file.n_bytes:
            copy_file(spark, file.location, join_path(staging_dir, str(index)))
    rows = [
        (str(i), file.location, file.name, file.modified_millis)
        for i, file in files.items()
    ]
    metadata = spark.createDataFrame(
        rows, "copy STRING, location STRING, file_name STRING, at LONG"
    )
    contents = _read_whole_files(spark, staging_dir).selectExpr(
        "file_name AS copy", "csv_text"
    )
    return metadata.join(contents, "copy", "left").selectExpr(
        "location",
        "file_name",
        "timestamp_millis(at) delivered_at",
        "nvl(csv_text, '') csv_text",
    )


def _lines(deliveries: DataFrame) -> DataFrame:
    """Return non-empty lines after the header, repartitioned by chunk so large files avoid skew."""
    line_arrays = deliveries.select(
        "file_id", split("csv_text", r"\r?\n").alias("lines")
    )
    starts_sql = f"sequence(1, size(lines), {LINES_PER_CHUNK})"
    chunk_sql = f"struct(start, slice(lines, start, {LINES_PER_CHUNK}) AS chunk)"
    chunks = line_arrays.selectExpr(
        "file_id", f"inline(transform({starts_sql}, start -> {chunk_sql}))"
    )
    lines = chunks.repartition("file_id", "start").selectExpr(
        "file_id", "start", "posexplode(chunk) AS (offset, raw_text)"
    )
    numbered = lines.selectExpr(
        "file_id", "bigint(start + offset) AS line_no", "raw_text"
    )
    return numbered.filter("line_no > 1 AND raw_text <> ''")


def _unquote_sql(field: str, alias: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return (
        f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '') AS {alias}"""
    )
