"""Readers: line numbering across file splits, strict parsing, the events adapter."""

from __future__ import annotations

import datetime as dt

import pytest
from clickreports.sources.events import events_as_clicks
from clickreports.sources.log_lines import file_verdicts, parse_lines, typed_lines


@pytest.fixture()
def small_splits(spark):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_line_classification(spark):
    # Log lines made up for the test.
    rows = [
        ("f", 1, "not|a|header"),
        ("f", 2, "1|2|view|3"),
        ("f", 3, ""),
        ("f", 4, "\r"),
        ("f", 5, "1|2||3\r"),
        ("f", 6, "1|2|a b|3|"),
        ("f", 7, "1|2|x"),
        ("f", 8, "9223372036854775807|-9223372036854775808|x|0"),
        ("f", 9, "9223372036854775808|1|x|0"),
        ("f", 10, "1|2|x|٣"),
        ("f", 11, " 1|2|x|3"),
        ("f", 12, "1|2|x|3\r\r"),
        ("f", 13, "-|2|x|3"),
    ]
    parsed = {r.line_no: (r.is_data, r.reason) for r in parse_lines(_lines(spark, rows)).collect()}
    assert parsed == {
        1: (False, None),
        2: (True, None),
        3: (False, None),
        4: (False, None),
        5: (True, None),
        6: (True, "field_count"),
        7: (True, "field_count"),
        8: (True, None),
        9: (True, "bad_number"),
        10: (True, "bad_number"),
        11: (True, "bad_number"),
        12: (True, "bad_number"),
        13: (True, "bad_number"),
    }
    typed = {r.line_no: tuple(r)[2:] for r in typed_lines(_lines(spark, rows)).collect()}
    assert typed == {
        2: (1, 2, "view", 3),
        5: (1, 2, "", 3),
        8: (9223372036854775807, -9223372036854775808, "x", 0),
    }
    verdict = file_verdicts(_lines(spark, rows)).collect()[0]
    assert tuple(verdict) == ("f", 13, 10, False, 6, "field_count")


def test_header_only_file_is_clean(spark):
    verdict = file_verdicts(_lines(spark, [("h", 1, "date|productId|eventName|userId")])).collect()[0]
    assert tuple(verdict) == ("h", 1, 0, True, None, None)


def test_events_adapter(spark):
    # Events made up for the test.
    rows = [
        (1, dt.datetime(2024, 1, 1, 0, 0, 0, 999999), 5, "view", '{"k": 87}'),
        (2, dt.datetime(1969, 12, 31, 23, 59, 59, 500000), 6, " View", '{"k": "87"}'),
        (3, dt.datetime(2024, 1, 2), 7, "click", '{"k": 1.5}'),
        (4, dt.datetime(2024, 1, 2), 8, "click", "not json"),
        (5, dt.datetime(2024, 1, 2), 9, "click", None),
        (6, dt.datetime(2024, 1, 2), 9, "click", '{"j": 1}'),
        (7, dt.datetime(2024, 1, 2), 9, "click", '{"k": 99999999999999999999}'),
        (8, dt.datetime(2024, 1, 2), 9, "click", '{"k": 5} xyz'),
        (9, dt.datetime(2024, 1, 2), 9, "click", "{'k': 5}"),
    ]
    events = spark.createDataFrame(
        rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string"
    )
    got = [tuple(r) for r in events_as_clicks(events).collect()]
    assert got == [
        (1704067200, 87, "view", 5),
        (-1, None, " View", 6),
        (1704153600, None, "click", 7),
        (1704153600, None, "click", 8),
        (1704153600, None, "click", 9),
        (1704153600, None, "click", 9),
        (1704153600, None, "click", 9),
        (1704153600, None, "click", 9),
        (1704153600, None, "click", 9),
    ]
