"""Command line: ``spark-submit -m clickreports {typed|sql} <file name>``.

The data folder comes from the ``DATA_DIR`` environment variable, as the
report jobs have always taken it; the input is ``$DATA_DIR/input/<file name>``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from clickreports.jobs import LaunchError, check_launch, run_sql_reports, run_typed_reports


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickreports", description=__doc__)
    parser.add_argument("variant", choices=["typed", "sql"], help="typed: output_v2; sql: output_v1")
    parser.add_argument("file_names", nargs="*", help="exactly one input file name")
    parser.add_argument("--num-files", type=int, default=1, help="files per report (q3 always 1)")
    options = parser.parse_args(argv)
    data_dir = os.environ.get("DATA_DIR")
    try:
        # Arguments are checked before a session starts or anything is read.
        check_launch(options.file_names, data_dir)
    except LaunchError as error:
        print(f"clickreports: {error}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"clickreports-{options.variant}").getOrCreate()
    run = run_typed_reports if options.variant == "typed" else run_sql_reports
    lines = run(spark, data_dir, options.file_names, num_files=options.num_files)
    print(f"wrote {lines.count()} report lines")
    return 0


if __name__ == "__main__":
    sys.exit(main())
