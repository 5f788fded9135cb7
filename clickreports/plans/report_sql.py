"""The five reports as Spark SQL over a view of the click table.

The SQL report job runs these texts unchanged over the view ``ClickStream``
and inserts each result into a named sink with the declared columns below.
Literal parameters (the event name, the user, the kind threshold and k) are
validated Python values formatted into the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from clickreports.schema import REPORT_SCHEMAS

CLICK_VIEW = "ClickStream"


@dataclass(frozen=True)
class ReportStatement:
    """One report: its sink name, SQL text and declared result columns."""

    name: str
    sql: str
    names: tuple[str, ...]
    types: tuple[T.DataType, ...]


def _quote_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def report_statements(
    view: str = CLICK_VIEW,
    event_name: str = "view",
    user_id: int = 47,
    min_kinds: int = 4,
    k: int = 5,
) -> list[ReportStatement]:
    """The five report statements over ``view``, in sink order q1 to q5."""
    event = _quote_string(event_name)
    user, kinds, limit = int(user_id), int(min_kinds), int(k)
    texts = {
        "q1": f"SELECT productId, count(*) AS countProductView FROM {view} "
        f"WHERE eventName = {event} GROUP BY productId",
        "q2": f"SELECT eventName, count(*) AS countEvent FROM {view} GROUP BY eventName",
        "q3": f"SELECT userId FROM (SELECT userId FROM {view} GROUP BY userId, eventName) "
        f"GROUP BY userId HAVING count(*) >= {kinds} ORDER BY userId DESC LIMIT {limit}",
        "q4": f"SELECT eventName, count(*) AS countEvent FROM {view} "
        f"WHERE userId = {user} GROUP BY eventName",
        "q5": f"SELECT count(*) AS countProductView FROM {view} "
        f"WHERE eventName = {event} GROUP BY productId",
    }
    return [
        ReportStatement(
            name,
            text,
            tuple(REPORT_SCHEMAS[name].names),
            tuple(f.dataType for f in REPORT_SCHEMAS[name].fields),
        )
        for name, text in texts.items()
    ]
