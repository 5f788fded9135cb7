"""The two report jobs over one pipe-delimited click log.

Both take exactly one argument, the log's file name, and a data folder
``D`` (from ``DATA_DIR`` on the command line).  They read ``D/input/<name>``,
check every line of it, and only then replace their five outputs:

* ``run_typed_reports`` computes the reports as DataFrames with declared
  types and writes ``D/output_v2/q1`` to ``q5``;
* ``run_sql_reports`` runs the five report SQL texts over a view of the log
  and inserts each into a named delimited sink under ``D/output_v1``.

Each output is a folder holding one text file (``num_files`` can raise
that): '|' between fields, LF after rows, no header.  A log with a bad line
raises ``ClickLogFormatError`` before anything is written, and a value
holding '|' or a line break raises ``UnwritableValueError``, also before
anything is written.  A run stopped midway and started again recomputes
everything from the unchanged input, so it ends with the same outputs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickreports.operators.joins import measured
from clickreports.plans.five_reports import click_summary, summary_reports
from clickreports.plans.report_sql import CLICK_VIEW, report_statements
from clickreports.schema import CLICK_COLUMNS, REPORT_NAMES, typed_report, typed_result
from clickreports.sinks.delimited import SinkTable, check_delimitable, write_delimited
from clickreports.sources.delimited import read_log_lines
from clickreports.sources.log_lines import ClickLogFormatError, good_rows, parse_lines
from clickreports.workspace import finish_replacing, replacing

ERROR_ARG_COUNT = "arg_count"
ERROR_EMPTY_ARG = "empty_arg"
ERROR_NO_DATA_DIR = "no_data_dir"


def file_order(report: str) -> list:
    """Order of the lines inside a written report file.

    Only q3's order belongs to its report (highest id first).  The others are
    sorted by their key too, so that a rerun writes identical files and a
    line's place is well defined: q1 by product id, q2 and q4 by event name,
    q5 by count.
    """
    keys = {
        "q1": [F.col("productId").asc_nulls_first()],
        "q2": [F.col("eventName").asc_nulls_first()],
        "q3": [F.col("userId").desc()],
        "q4": [F.col("eventName").asc_nulls_first()],
        "q5": [F.col("countProductView").asc()],
    }
    return keys[report]


class LaunchError(ValueError):
    """The job was launched with unusable arguments or without a data folder."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


def check_launch(args: Sequence[str] | None, data_dir: str | None) -> str:
    """The input file name of a launch, or ``LaunchError`` naming the first failed check.

    Checks, in order: exactly one argument, a non-empty argument, a non-empty
    data folder.  The argument is used as given (no trimming).
    """
    if args is None or len(args) != 1:
        raise LaunchError(ERROR_ARG_COUNT, "expected exactly one argument, the input file name")
    if not args[0]:
        raise LaunchError(ERROR_EMPTY_ARG, "the input file name is empty")
    if not data_dir:
        raise LaunchError(ERROR_NO_DATA_DIR, "the data folder (DATA_DIR) is not set")
    return args[0]


def input_path(data_dir: str, file_name: str) -> str:
    return f"{data_dir}/input/{file_name}"


def output_dir(data_dir: str, variant: str) -> str:
    return f"{data_dir}/output_{variant}"


@contextmanager
def checked_log(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Typed click rows of one log, available only after every line is checked.

    Raises ``ClickLogFormatError`` naming the first bad line, before the
    caller can write anything.  The numbered lines are persisted so that the
    check and all five reports share one read of the input, and released
    when the block ends.
    """
    parsed = parse_lines(read_log_lines(spark, path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first_bad = (
            parsed.where(F.col("reason_code").isNotNull())
            .orderBy("file_name", "line_no")
            .select("file_name", "line_no", "reason")
            .limit(1)
            .collect()
        )
        if first_bad:
            bad = first_bad[0]
            raise ClickLogFormatError(f"{bad['file_name']}: line {bad['line_no']} has {bad['reason']}")
        yield good_rows(parsed).select(*CLICK_COLUMNS)
    finally:
        parsed.unpersist()


def typed_reports(summary: DataFrame, user_id: int = 47, event_name: str = "view") -> dict[str, DataFrame]:
    """The five reports of a ``click_summary`` with their declared column types, keyed q1 to q5."""
    results = summary_reports(summary, event_name=event_name, user_id=user_id)
    shaped = {
        "q1": results["q1"],
        "q2": results["q2"],
        "q3": results["q3"].select("userId"),
        "q4": results["q4"],
        "q5": results["q5"].select("countProductView"),
    }
    return {name: typed_report(df, name) for name, df in shaped.items()}


def write_report_folder(
    clicks: DataFrame, out_dir: str, num_files: int | None = 1, user_id: int = 47
) -> None:
    """Write the five reports of ``clicks`` to ``out_dir/q1`` .. ``q5``.

    The clicks are read once, into a persisted ``click_summary``, and the five
    reports are written from it by concurrent jobs.  The new reports take the place of earlier ones
    together, once all five are complete.
    """
    summary = click_summary(clicks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = typed_reports(summary, user_id)
        # Event names are the only strings the reports write, and every name
        # of the input appears in q2, so checking the summary's names is
        # exactly the check of all five results.
        check_delimitable({"eventName": summary.select("eventName")})

        with replacing(clicks.sparkSession, out_dir) as new:

            def write(name: str) -> None:
                files = 1 if name == "q3" else num_files
                write_delimited(results[name], f"{new}/{name}", files, file_order(name))

            run_concurrently(write, REPORT_NAMES)
    finally:
        summary.unpersist()


def run_concurrently(action, names: Sequence[str]) -> None:
    """Run ``action(name)`` for every name from its own thread; Spark runs the jobs side by side.

    Every action runs to its end before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = [pool.submit(action, name) for name in names]
    for future in futures:
        future.result()


def read_report_folder(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of a report folder: ``report``, ``line``, ``pos``.

    ``pos`` is the line's place in its report, whose files follow each other by name.
    """
    lines = read_log_lines(spark, [f"{out_dir}/{name}" for name in REPORT_NAMES], with_path=True)
    lines = lines.withColumn("report", F.regexp_extract("file_path", r"/(q[1-5])/[^/]+$", 1))
    files = lines.groupBy("report", "file_path").agg(F.max("line_no").alias("file_lines"))
    earlier = Window.partitionBy("report").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file_path", F.coalesce(F.sum("file_lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(measured(before), "file_path").select(
        "report", "line", (F.col("before") + F.col("line_no")).alias("pos")
    )


def run_typed_reports(
    spark: SparkSession,
    data_dir: str | None,
    args: Sequence[str] | None,
    num_files: int = 1,
    user_id: int = 47,
) -> DataFrame:
    """The typed report job: write ``output_v2`` and return its lines with places."""
    name = check_launch(args, data_dir)
    out = output_dir(data_dir, "v2")
    finish_replacing(spark, out)
    with checked_log(spark, input_path(data_dir, name)) as clicks:
        write_report_folder(clicks, out, num_files, user_id)
    return read_report_folder(spark, out)


def run_sql_reports(
    spark: SparkSession,
    data_dir: str | None,
    args: Sequence[str] | None,
    num_files: int = 1,
    user_id: int = 47,
    sink_prefix: str = "",
) -> DataFrame:
    """The SQL report job: insert into five named sinks and return their lines.

    Sinks are session views named ``<sink_prefix>q1`` .. ``q5`` over
    ``output_v1``.  Every statement's result is checked against its declared
    columns, and every value for '|' and line breaks.  The sinks are replaced
    together, once all five are complete.
    """
    name = check_launch(args, data_dir)
    out = output_dir(data_dir, "v1")
    finish_replacing(spark, out)
    with checked_log(spark, input_path(data_dir, name)) as clicks:
        clicks.createOrReplaceTempView(CLICK_VIEW)
        statements = report_statements(CLICK_VIEW, user_id=user_id)
        results = {
            s.name: typed_result(spark.sql(s.sql), s.names, s.types) for s in statements
        }
        # Every event name of the input appears in q2: checking the input's
        # names checks every value the sinks would receive.
        check_delimitable({"eventName": clicks.select("eventName")})

        def sinks_in(folder: str) -> dict[str, SinkTable]:
            return {
                s.name: SinkTable(f"{sink_prefix}{s.name}", f"{folder}/{s.name}", s.names, s.types)
                for s in statements
            }

        with replacing(spark, out) as new:
            new_sinks = sinks_in(new)

            def insert(report: str) -> None:
                files = 1 if report == "q3" else num_files
                new_sinks[report].insert_overwrite(spark, results[report], files, file_order(report))

            run_concurrently(insert, list(new_sinks))
    sinks = sinks_in(out)
    for sink in sinks.values():
        sink.register(spark)
    lines = [
        sink.lines(spark).select(F.lit(report).alias("report"), F.col("value").alias("line"))
        for report, sink in sinks.items()
    ]
    union = lines[0]
    for more in lines[1:]:
        union = union.unionByName(more)
    return union
