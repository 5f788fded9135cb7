"""Plans over a whole folder of raw logs, given as a line table.

* ``scan_click_log``: all clean files into one typed click table, rejected
  files into a quarantine table.
* ``reports_per_file``: the five reports of every clean file, as if the
  report job had run once per file, computed by one set of grouped
  aggregations keyed by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreports.operators.joins import measured
from clickreports.plans.report_lines import numbered_report_lines, report_lines
from clickreports.sources.log_lines import TYPED_LINE_COLUMNS, file_verdicts, parse_lines, typed_lines

QUARANTINE_COLUMNS = ("file_name", "n_lines", "first_bad_line", "reason", "line")


def rejected_files(lines: DataFrame) -> DataFrame:
    """One row per file with a bad line: ``file_name, n_lines, first_bad_line, reason, line``.

    ``line`` is the first bad line's raw text, carriage return included.  Only bad
    lines' texts are looked at for it, and both sides of the join have one row per file.
    """
    verdicts = file_verdicts(lines).where(~F.col("ok"))
    bad_lines = parse_lines(lines).where(F.col("reason_code").isNotNull())
    texts = bad_lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("line"))
    return verdicts.join(texts, "file_name").select(*QUARANTINE_COLUMNS)


def scan_click_log(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write clean files' typed rows to ``table_path`` and rejected files to ``quarantine_path``.

    The quarantine table is written first; the typed rows then leave out its
    files with an anti join against that small written table instead of
    recomputing the verdicts.  A header-only file is clean and adds no rows.
    ``mode`` is the write mode of both tables; by default neither may exist
    yet.  Returns the typed table as written:
    ``file_name, line_no, date, productId, eventName, userId``.
    """
    rejected_files(lines).write.mode(mode).parquet(quarantine_path)
    rejected = measured(spark.read.parquet(quarantine_path).select("file_name"))
    clean = typed_lines(lines).join(rejected, "file_name", "left_anti")
    clean.select(*TYPED_LINE_COLUMNS).write.mode(mode).parquet(table_path)
    return spark.read.parquet(table_path).select(*TYPED_LINE_COLUMNS)


def reports_per_file(clean_rows: DataFrame, user_id: int = 47) -> DataFrame:
    """The five reports of every file in ``clean_rows`` (typed rows with ``file_name``).

    Output ``file_name, report, line, pos``: pos numbers the lines of one
    file's report from 1; q3's lines are numbered by rank (highest id first).
    """
    lines = report_lines(clean_rows, group=["file_name"], user_id=user_id)
    return numbered_report_lines(lines, group=["file_name"])
