"""Strict parsing of raw click-log lines.

A log file is a header line followed by data lines ``date|productId|eventName|userId``.
The parser works on a *line table* with columns ``file_name``, ``line_no``
(1-based) and ``line`` (text without its LF), whether it comes from the
``click_log_lines`` table or from ``sources.delimited.read_log_lines`` over
raw files.  Rules:

* one trailing carriage return is removed from every line;
* line 1 is the header, whatever its names, and is never checked;
* empty lines are skipped;
* every other line must split on '|' into exactly four fields
  (else reason ``field_count``), fields 1, 2 and 4 must be an optional '-'
  then ASCII digits within signed 64-bit (else ``bad_number``), and field 3
  is the event name, verbatim (an empty field stays the empty string).

All of it is column expressions plus ordinary aggregates, so a file is never
gathered into one task: per-file verdicts are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.functions.columns import strip_one_cr
from clickreports.operators.joins import measured

REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"

TYPED_LINE_COLUMNS = ("file_name", "line_no", "date", "productId", "eventName", "userId")


class ClickLogFormatError(ValueError):
    """A log file holds a line that does not follow the log format."""


# Reasons are coded as small integers inside the plan so that "first bad
# line and its reason" is one fixed-width minimum per file.
_REASON_CODES = {REASON_FIELD_COUNT: 1, REASON_BAD_NUMBER: 2}
_CODE_BITS = 2


def _reason_name(code):
    return F.when(code == F.lit(_REASON_CODES[REASON_FIELD_COUNT]), F.lit(REASON_FIELD_COUNT)).when(
        code == F.lit(_REASON_CODES[REASON_BAD_NUMBER]), F.lit(REASON_BAD_NUMBER)
    )


# A data line whose three number fields have the right shape: an optional
# '-' and ASCII digits, '|' between four fields, the third free of '|'.
# The optional carriage return at the end is the one the format strips.
DATA_LINE_PATTERN = r"^-?[0-9]+\|-?[0-9]+\|[^|]*\|-?[0-9]+\r?\z"


def _field(text, position: int):
    """Field ``position`` (1 to 4) of a line holding exactly three '|'.

    ``substring_index`` scans the text without building an array.
    """
    if position == 1:
        return F.substring_index(text, "|", 1)
    if position == 4:
        return F.substring_index(text, "|", -1)
    return F.substring_index(F.substring_index(text, "|", position), "|", -1)


def _line_checks(line):
    """``(is_data, four_fields, numbers_ok)`` for a raw line, as short column expressions.

    The field count is the number of '|' (a carriage return never changes
    it); the number shapes are one anchored pattern and their range a
    ``try_cast`` each.
    """
    text = strip_one_cr(line)
    is_data = (F.col("line_no") != F.lit(1)) & (line != F.lit("")) & (line != F.lit("\r"))
    four_fields = (F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))) == F.lit(3)
    in_range = (
        _field(text, 1).try_cast("bigint").isNotNull()
        & _field(text, 2).try_cast("bigint").isNotNull()
        & _field(text, 4).try_cast("bigint").isNotNull()
    )
    numbers_ok = line.rlike(DATA_LINE_PATTERN) & in_range
    return is_data, four_fields, numbers_ok


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line and split out its fields.

    Columns: ``file_name, line_no, line, is_data, reason_code, reason`` and
    ``date, productId, eventName, userId``.  ``is_data`` is false for the
    header and empty lines; ``reason_code`` and ``reason`` are null for good
    lines, the header and empty lines.  The four field columns are only
    meaningful on good data lines (``is_data`` and no reason); elsewhere
    they hold whatever the line has in those places, or null.

    Filters on these columns are pushed into the scan with the checks
    inlined, so the checks are kept to a few short expressions over the raw
    line; persist the result when several consumers read it.
    """
    is_data, four_fields, numbers_ok = _line_checks(F.col("line"))
    text = strip_one_cr(F.col("line"))
    code = (
        F.when(~is_data, F.lit(None).cast("int"))
        .when(~four_fields, F.lit(_REASON_CODES[REASON_FIELD_COUNT]))
        .when(~numbers_ok, F.lit(_REASON_CODES[REASON_BAD_NUMBER]))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        is_data.alias("is_data"),
        code.alias("reason_code"),
        _reason_name(code).alias("reason"),
        _field(text, 1).try_cast("bigint").alias("date"),
        _field(text, 2).try_cast("bigint").alias("productId"),
        _field(text, 3).alias("eventName"),
        _field(text, 4).try_cast("bigint").alias("userId"),
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the good data lines of an already parsed (and usually persisted) table."""
    return parsed.where(F.col("is_data") & F.col("reason_code").isNull()).select(*TYPED_LINE_COLUMNS)


def first_bad_key(parsed: DataFrame):
    """Per line, ``line_no * 4 + reason_code`` for bad lines, else null (line numbers are positive).

    Its minimum over a file is the file's first bad line and reason, with a
    fixed-width hash aggregate.
    """
    return F.when(
        parsed["reason_code"].isNotNull(),
        F.shiftleft(parsed["line_no"], _CODE_BITS) + parsed["reason_code"],
    )


def decode_first_bad(key):
    """``(first_bad_line, reason)`` columns from the minimum of ``first_bad_key``."""
    line_no = F.shiftright(key, _CODE_BITS)
    return line_no, _reason_name(key.bitwiseAND(F.lit((1 << _CODE_BITS) - 1)).cast("int"))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file: whether the report job accepts it and where it fails.

    Columns: ``file_name``, ``n_lines`` (all lines), ``n_rows`` (non-empty
    lines after the header), ``ok``, ``first_bad_line`` and ``reason`` (both
    null when ok).  A single hash aggregate keyed by file with map-side
    partial aggregation, so a very large file costs no more than many small
    ones.
    """
    parsed = parse_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("is_data"), F.lit(1))).alias("n_rows"),
        F.min(first_bad_key(parsed)).alias("_first_bad"),
    )
    first_line, reason = decode_first_bad(F.col("_first_bad"))
    return per_file.select(
        "file_name",
        "n_lines",
        "n_rows",
        F.col("_first_bad").isNull().alias("ok"),
        first_line.alias("first_bad_line"),
        reason.alias("reason"),
    )


def bad_files(lines: DataFrame) -> DataFrame:
    """File names holding at least one bad line, each once."""
    return parse_lines(lines).where(F.col("reason_code").isNotNull()).select("file_name").distinct()


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every good data line, whatever the rest of its file holds.

    One filter with the line checks, then the four fields bound by position:
    ``file_name, line_no, date, productId, eventName, userId``.  The event
    name is kept verbatim; an empty field stays the empty string.
    """
    is_data, four_fields, numbers_ok = _line_checks(F.col("line"))
    text = strip_one_cr(F.col("line"))
    return lines.where(is_data & four_fields & numbers_ok).select(
        "file_name",
        "line_no",
        _field(text, 1).try_cast("bigint").alias("date"),
        _field(text, 2).try_cast("bigint").alias("productId"),
        _field(text, 3).alias("eventName"),
        _field(text, 4).try_cast("bigint").alias("userId"),
    )


def clean_file_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the files that parse cleanly, with ``file_name`` and ``line_no``.

    A file with any bad line contributes nothing.  The rejected files are listed first,
    so that the rows need no shuffle to leave them out.
    """
    return typed_lines(lines).join(measured(bad_files(lines)), on="file_name", how="left_anti")
