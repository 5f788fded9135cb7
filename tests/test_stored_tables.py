"""Streams over tables of any layout, and sessions without a checkpoint setting."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from clickreports import queries


def test_streams_read_a_table_stored_as_a_folder(spark, tables_small, scratch_dir):
    clicks = spark.read.parquet(f"{tables_small}/click_events.parquet")
    clicks.repartition(5).write.parquet(f"{scratch_dir}/click_events.parquet")
    for stream, batch in (
        (queries.stream_event_counts, queries.event_counts),
        (queries.stream_product_views, queries.product_views),
    ):
        expected = batch(spark, scratch_dir).collect()
        assert expected
        assert sorted(map(str, stream(spark, scratch_dir).collect())) == sorted(map(str, expected))


def test_jobs_run_without_a_checkpoint_setting(tables_tiny, scratch_dir):
    code = (
        "import sys; from pyspark.sql import SparkSession; from clickreports import queries;"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate();"
        "assert queries.reports_from_table(spark, sys.argv[1]).count() > 0"
    )
    (Path(scratch_dir) / "conf").mkdir()
    environment = os.environ | {
        "SPARK_CONF_DIR": f"{scratch_dir}/conf",
        "PYTHONPATH": str(Path(queries.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"--driver-java-options -Duser.home={scratch_dir} pyspark-shell",
    }
    subprocess.run([sys.executable, "-c", code, tables_tiny], env=environment, check=True, timeout=300)
