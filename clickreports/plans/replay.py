"""Replay recorded launches of the report job and report the final output folders.

Launches run in order of ``requested_at``, ties by ``run_id``.  A launch
succeeds when it passes the entry checks (one non-empty argument, a data
folder), names a log file that exists and that file parses cleanly; a
successful launch replaces all five reports of its folder
``(data_dir, variant)`` with those of its file, and a failed one changes
nothing.

What a launch does depends on no other launch, so the outcome of each is decided on
its own and recorded once, with its place in the order.  A folder then holds the
reports of its last successful launch.  A restart leaves out the launches recorded
before.  The reports themselves are computed once, for the files that remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreports.operators.joins import measured
from clickreports.plans.launches import launch_error
from clickreports.plans.report_lines import report_lines
from clickreports.plans.versioned import VersionedState
from clickreports.sources.log_lines import file_verdicts, typed_lines

FOLDER_COLUMNS = ("data_dir", "variant", "report", "line", "run_id")


def launch_outcomes(job_runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every launch with ``at`` (microseconds), its file name and ``ok``."""
    clean = file_verdicts(lines).where("ok").select("file_name", F.lit(True).alias("_clean"))
    launches = job_runs.select(
        "run_id",
        F.unix_micros(F.col("requested_at")).alias("at"),
        "variant",
        "data_dir",
        F.when(launch_error(F.col("args"), F.col("data_dir")).isNull(), F.get(F.col("args"), 0)).alias(
            "file_name"
        ),
    )
    return launches.join(clean, "file_name", "left").select(
        "run_id", "at", "variant", "data_dir", "file_name",
        F.coalesce(F.col("_clean"), F.lit(False)).alias("ok"),
    )


def record_launches(
    spark: SparkSession, job_runs: DataFrame, lines: DataFrame, state_root: str
) -> DataFrame:
    """The outcomes of all launches, those recorded under ``state_root`` before included."""
    state = VersionedState(spark, state_root)
    record = state.current()
    done = spark.read.parquet(record["folder"]) if record else None
    if record:
        job_runs = job_runs.join(measured(done.select("run_id")), "run_id", "left_anti")
        if job_runs.isEmpty():
            return done
    outcomes = launch_outcomes(job_runs, lines)
    step = record["step"] + 1 if record else 0
    folder = state.new_folder(step)
    (done.unionByName(outcomes) if record else outcomes).orderBy("at", "run_id").write.parquet(folder)
    state.publish(step, {"folder": folder})
    return spark.read.parquet(folder)


def replay_job_runs(
    spark: SparkSession, job_runs: DataFrame, lines: DataFrame, state_root: str
) -> DataFrame:
    """Final contents of every written output folder after replaying all launches.

    Output ``data_dir, variant, report, line, run_id`` (the launch that wrote
    the line).
    """
    last = F.max_by(F.struct("run_id", "file_name"), F.struct("at", "run_id"))
    folders = (
        record_launches(spark, job_runs, lines, state_root)
        .where("ok")
        .groupBy("data_dir", "variant")
        .agg(last.alias("last"))
        .select("data_dir", "variant", "last.run_id", "last.file_name")
    )
    # The files are clean, so their good lines are all their rows.
    files = measured(folders.select("file_name").distinct())
    reports = report_lines(typed_lines(lines).join(files, "file_name", "left_semi"), group=["file_name"])
    return folders.join(reports, "file_name").select(*FOLDER_COLUMNS)
