"""Launches of the report job, as recorded in a ``job_runs`` table.

``job_runs`` holds one row per launch: ``run_id``, ``requested_at``,
``variant`` (``v1`` for the SQL job, ``v2`` for the typed job), ``args``
(the command line) and ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreports.jobs import ERROR_ARG_COUNT, ERROR_EMPTY_ARG, ERROR_NO_DATA_DIR


def launch_error(args: Column, data_dir: Column) -> Column:
    """The first failed entry check of a launch, or null: the job's own rules as a column.

    A null argument cannot come from a command line; it is rejected like an
    empty one.
    """
    return (
        F.when(args.isNull() | (F.size(args) != F.lit(1)), F.lit(ERROR_ARG_COUNT))
        .when(F.coalesce(F.get(args, 0), F.lit("")) == F.lit(""), F.lit(ERROR_EMPTY_ARG))
        .when(data_dir.isNull() | (data_dir == F.lit("")), F.lit(ERROR_NO_DATA_DIR))
    )


def check_run_arguments(job_runs: DataFrame) -> DataFrame:
    """Every launch with its verdict and, when accepted, where it reads and writes.

    Output ``run_id, variant, input_path, output_dir, error``; paths are
    joined exactly (``data_dir/input/<arg>`` and ``data_dir/output_<variant>``)
    and are null for rejected launches.  Whether the file exists is not
    checked here.
    """
    error = launch_error(F.col("args"), F.col("data_dir"))
    accepted = error.isNull()
    return job_runs.select(
        "run_id",
        "variant",
        F.when(accepted, F.concat(F.col("data_dir"), F.lit("/input/"), F.get(F.col("args"), 0))).alias(
            "input_path"
        ),
        F.when(accepted, F.concat(F.col("data_dir"), F.lit("/output_"), F.col("variant"))).alias(
            "output_dir"
        ),
        error.alias("error"),
    )
