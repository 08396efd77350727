"""End-to-end jobs that read an input location and return a result.

Every public function here takes ``(spark, source)`` and returns a DataFrame. ``source`` is a
directory of Parquet tables; jobs that read only stops also accept a single Parquet table or a CSV
file with a header. Jobs that write output take ``out_dir``, which defaults to a temporary directory
that lasts for the lifetime of the Spark application.

Each ``*_sql`` module holds the DuckDB SQL reference queries used to test the matching job module.
"""
