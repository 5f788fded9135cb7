"""The five reports as the lines the report job writes.

``report_lines`` gives one row per written line: ``report`` (q1 to q5),
``line`` and the keys that order it.  With ``group=("file_name",)`` the
same reports are computed for every file at once, each grouping extended
by the file: one job for a whole folder of logs instead of one job per file.

Line formats: q1 ``productId|countProductView``, q2 and q4
``eventName|countEvent``, q3 ``userId``, q5 ``countProductView``; null
values are written as empty fields and numbers as plain decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.functions.columns import join_fields
from clickreports.operators.relational import number_rows
from clickreports.plans.five_reports import click_summary, summary_reports
from clickreports.workspace import checkpoint_root


def report_lines(
    clicks: DataFrame,
    group: Sequence[str] = (),
    user_id: int = 47,
    event_name: str = "view",
    min_kinds: int = 4,
    k: int = 5,
) -> DataFrame:
    """All five reports as ``*group, report, line, order_num, order_text`` rows.

    ``order_num``/``order_text`` give each line's place, as in the files the
    report job writes: product id for q1, event name for q2 and q4, the
    count and then the product id for q5 and the rank (1 = highest user id) for q3, whose order is
    part of the report.  All five come from one ``click_summary``, which is
    checkpointed (eagerly, to the session's checkpoint folder) so that the
    clicks are read once: the report branches filter the summary
    differently, which would otherwise give each branch its own scan.
    """
    group = list(group)
    checkpoint_root(clicks.sparkSession)
    summary = click_summary(clicks, group, event_name).checkpoint(eager=True)
    results = summary_reports(summary, group, event_name, user_id, min_kinds, k)
    no_text = F.lit(None).cast("string")
    no_num = F.lit(None).cast("long")
    shapes = {
        "q1": (join_fields(F.col("productId"), F.col("countProductView")), F.col("productId"), no_text),
        "q2": (join_fields(F.col("eventName"), F.col("countEvent")), no_num, F.col("eventName")),
        "q3": (join_fields(F.col("userId")), F.col("rank"), no_text),
        "q4": (join_fields(F.col("eventName"), F.col("countEvent")), no_num, F.col("eventName")),
        "q5": (join_fields(F.col("countProductView")), F.col("countProductView"), F.col("productId")),
    }
    shaped = [
        results[report].select(
            *group,
            F.lit(report).alias("report"),
            line.alias("line"),
            order_num.cast("long").alias("order_num"),
            order_text.cast("string").alias("order_text"),
        )
        for report, (line, order_num, order_text) in shapes.items()
    ]
    union = shaped[0]
    for more in shaped[1:]:
        union = union.unionByName(more)
    return union


def numbered_report_lines(lines: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add ``pos``, the 1-based place of each line within its (group, report)."""
    order = [F.col("order_num").asc_nulls_first(), F.col("order_text").asc_nulls_first(), F.col("line")]
    numbered = number_rows(lines, order, group=[*group, "report"], position_name="pos")
    return numbered.select(*group, "report", "line", "pos")
