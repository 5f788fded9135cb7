"""The report jobs on small log files written by the tests.

All log contents here are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickreports.jobs import (
    LaunchError,
    check_launch,
    read_report_folder,
    run_sql_reports,
    run_typed_reports,
    write_report_folder,
)
from clickreports.schema import ResultShapeError, typed_result
from clickreports.sinks.delimited import SinkTable, UnwritableValueError, check_delimitable, write_delimited
from clickreports.sources.log_lines import ClickLogFormatError

HEADER = "date|productId|eventName|userId"
GOOD_ROWS = [
    "1535760000|10|view|47",
    "1535760001|10|view|47",
    "1535760002|11|add|47",
    "1535760003|11|remove|3",
    "1535760004|12|click|3",
    "1535760005|12||3",
    "1535760006|13|view|3",
]


def write_log(data_dir: str, name: str, text: str) -> None:
    os.makedirs(f"{data_dir}/input", exist_ok=True)
    with open(f"{data_dir}/input/{name}", "w", newline="") as handle:
        handle.write(text)


def report_files(data_dir: str, variant: str) -> dict[str, list[str]]:
    out = {}
    for report in ("q1", "q2", "q3", "q4", "q5"):
        folder = f"{data_dir}/output_{variant}/{report}"
        lines: list[str] = []
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-"):
                with open(f"{folder}/{name}", newline="") as handle:
                    lines.extend(handle.read().split("\n")[:-1])
        out[report] = lines
    return out


def test_typed_job_writes_five_reports(spark, scratch_dir):
    write_log(scratch_dir, "log.csv", HEADER + "\n" + "\n".join(GOOD_ROWS))
    result = run_typed_reports(spark, scratch_dir, ["log.csv"])
    files = report_files(scratch_dir, "v2")
    assert files["q1"] == ["10|2", "13|1"]
    assert files["q2"] == ["|1", "add|1", "click|1", "remove|1", "view|3"]
    assert files["q3"] == ["3"]
    assert files["q4"] == ["add|1", "view|2"]
    assert files["q5"] == ["1", "2"]
    lines = {(r.report, r.line, r.pos) for r in result.collect()}
    assert ("q2", "|1", 1) in lines and ("q3", "3", 1) in lines


def test_sql_job_writes_the_same_lines(spark, scratch_dir):
    write_log(scratch_dir, "log.csv", HEADER + "\n" + "\n".join(GOOD_ROWS))
    typed = Counter((r.report, r.line) for r in run_typed_reports(spark, scratch_dir, ["log.csv"]).collect())
    sql = Counter(tuple(r) for r in run_sql_reports(spark, scratch_dir, ["log.csv"]).collect())
    assert typed == sql
    assert report_files(scratch_dir, "v1") == report_files(scratch_dir, "v2")


def test_crlf_blank_lines_other_header_and_no_final_newline(spark, scratch_dir):
    text = "ts|p|e|u\r\n" + "\r\n".join(GOOD_ROWS[:3]) + "\r\n\r\n\n" + GOOD_ROWS[3]
    write_log(scratch_dir, "crlf.csv", text)
    run_typed_reports(spark, scratch_dir, ["crlf.csv"])
    files = report_files(scratch_dir, "v2")
    assert files["q2"] == ["add|1", "remove|1", "view|2"]


def test_header_only_gives_five_empty_reports(spark, scratch_dir):
    write_log(scratch_dir, "empty.csv", HEADER)
    assert run_typed_reports(spark, scratch_dir, ["empty.csv"]).collect() == []
    assert all(lines == [] for lines in report_files(scratch_dir, "v2").values())


def test_second_run_replaces_outputs(spark, scratch_dir):
    write_log(scratch_dir, "a.csv", HEADER + "\n" + "\n".join(GOOD_ROWS))
    write_log(scratch_dir, "b.csv", HEADER + "\n1|99|view|1")
    run_typed_reports(spark, scratch_dir, ["a.csv"])
    run_typed_reports(spark, scratch_dir, ["a.csv"])
    assert report_files(scratch_dir, "v2")["q1"] == ["10|2", "13|1"]
    run_typed_reports(spark, scratch_dir, ["b.csv"])
    assert report_files(scratch_dir, "v2")["q1"] == ["99|1"]


@pytest.mark.parametrize(
    "bad_line",
    [
        "1x|10|view|1",
        "1| 10|view|1",
        "1|10|view|99999999999999999999",
        "1||view|1",
        "1|1.5|view|1",
        "1|+5|view|1",
        "1|10|view",
        "1|10|view|1|2",
        "1|10|view|1\r\r",
    ],
)
def test_bad_line_fails_and_leaves_outputs(spark, scratch_dir, bad_line):
    write_log(scratch_dir, "good.csv", HEADER + "\n" + "\n".join(GOOD_ROWS))
    write_log(scratch_dir, "bad.csv", HEADER + "\n" + GOOD_ROWS[0] + "\n" + bad_line + "\n")
    run_typed_reports(spark, scratch_dir, ["good.csv"])
    before = report_files(scratch_dir, "v2")
    with pytest.raises(ClickLogFormatError, match="line 3"):
        run_typed_reports(spark, scratch_dir, ["bad.csv"])
    assert report_files(scratch_dir, "v2") == before


def test_negative_and_zero_padded_numbers_are_numbers(spark, scratch_dir):
    write_log(scratch_dir, "n.csv", HEADER + "\n-5|007|view|-1\n0|-0|view|47\n")
    run_typed_reports(spark, scratch_dir, ["n.csv"])
    assert report_files(scratch_dir, "v2")["q1"] == ["0|1", "7|1"]


@pytest.mark.parametrize(
    ("args", "data_dir", "code"),
    [
        ([], "/data", "arg_count"),
        (["a", "b"], "/data", "arg_count"),
        (None, "/data", "arg_count"),
        ([""], "/data", "empty_arg"),
        (["a"], None, "no_data_dir"),
        (["a"], "", "no_data_dir"),
        ([""], None, "empty_arg"),
        ([None], "/data", "empty_arg"),
    ],
)
def test_launch_checks_in_order(args, data_dir, code):
    with pytest.raises(LaunchError) as error:
        check_launch(args, data_dir)
    assert error.value.code == code


def test_launch_keeps_the_argument_as_given():
    assert check_launch([" a.csv"], "/data") == " a.csv"


def test_values_with_separators_are_rejected(spark):
    # Event names made up for the test.
    frame = spark.createDataFrame([("a|b", 1)], "eventName string, countEvent bigint")
    with pytest.raises(UnwritableValueError):
        check_delimitable({"q2": frame})
    frame = spark.createDataFrame([("a\nb", 1)], "eventName string, countEvent bigint")
    with pytest.raises(UnwritableValueError):
        check_delimitable({"q2": frame})
    check_delimitable({"q2": spark.createDataFrame([("a b", 1), (None, 2)], "eventName string, countEvent bigint")})


def test_typed_result_checks_count_and_types(spark):
    frame = spark.createDataFrame([("view", 1)], "eventName string, countEvent bigint")
    assert typed_result(frame, ["event", "n"], [T.StringType(), T.LongType()]).columns == ["event", "n"]
    with pytest.raises(ResultShapeError):
        typed_result(frame, ["n", "event"], [T.LongType(), T.StringType()])
    with pytest.raises(ResultShapeError):
        typed_result(frame, ["event"], [T.StringType()])


def test_sql_job_sinks_are_named_with_declared_columns(spark, scratch_dir):
    write_log(scratch_dir, "log.csv", HEADER + "\n" + "\n".join(GOOD_ROWS))
    run_sql_reports(spark, scratch_dir, ["log.csv"], sink_prefix="t_")
    q1 = spark.table("t_q1")
    assert q1.schema.simpleString() == "struct<productId:bigint,countProductView:bigint>"
    assert sorted(tuple(r) for r in q1.collect()) == [(10, 2), (13, 1)]
    assert spark.sql("SELECT userId FROM t_q3").collect() == [(3,)]


def test_an_error_while_writing_leaves_the_earlier_rows(spark, scratch_dir):
    rows = spark.range(3).select(F.col("id").cast("string").alias("name"))
    write_delimited(rows, f"{scratch_dir}/out")
    failing = rows.select(F.when(F.col("name") == "2", F.raise_error(F.lit("made up"))).otherwise("x").alias("name"))
    with pytest.raises(Exception, match="made up"):
        write_delimited(failing, f"{scratch_dir}/out")
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/out").collect()) == ["0", "1", "2"]


def test_a_replacement_that_was_cut_short_is_finished(spark, scratch_dir):
    write_log(scratch_dir, "log.csv", HEADER + "\n" + "\n".join(GOOD_ROWS))
    write_log(scratch_dir, "bad.csv", HEADER + "\nbroken")
    run_typed_reports(spark, scratch_dir, ["log.csv"])
    before = report_files(scratch_dir, "v2")
    # As if a run had stopped after it moved the old reports away.
    os.rename(f"{scratch_dir}/output_v2", f"{scratch_dir}/_output_v2-next")
    with pytest.raises(ClickLogFormatError):
        run_typed_reports(spark, scratch_dir, ["bad.csv"])
    assert report_files(scratch_dir, "v2") == before


def test_unusual_names_come_back_from_a_named_sink(spark, scratch_dir):
    # Event names made up for the test.
    names = ['"view"', "", " padded ", "a\rb", "#x", "'"]
    result = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "eventName string, n bigint")
    sink = SinkTable("unusual_names", f"{scratch_dir}/sink", ("eventName", "n"), (T.StringType(), T.LongType()))
    sink.insert_overwrite(spark, result)
    check_delimitable({"names": result})
    assert sorted(tuple(r) for r in sink.rows(spark).collect()) == sorted((n, i) for i, n in enumerate(names))


def test_places_count_across_several_files(spark, scratch_dir):
    clicks = spark.range(100).selectExpr("id date", "id productId", "'view' eventName", "1L userId")
    write_report_folder(clicks, f"{scratch_dir}/out", num_files=4)
    places = [r.line for r in read_report_folder(spark, f"{scratch_dir}/out").where("report = 'q1'").orderBy("pos").collect()]
    assert places == [f"{i}|1" for i in range(100)]
