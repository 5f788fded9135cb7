"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreports.schema import CLICK_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder.  Scans are lazy: filters and column pruning
    reach the Parquet reader through Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed click table with its columns in log order."""
    return read_table(spark, tables_dir, "click_events").select(*CLICK_COLUMNS)


def read_log_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines as a table: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, tables_dir, "click_log_lines").select("file_name", "line_no", "line")
