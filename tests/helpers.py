"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ("click_events", "click_log_lines", "job_runs", "events")


def normalize(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}, extra {list(extra.items())[:5]}"
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)
