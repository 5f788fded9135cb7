"""Joins with a table that is usually small, and tables dealt to tasks of a bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.workspace import checkpoint_root

#: Rows up to which a list of names is sent to every executor.
BROADCAST_ROWS = 200_000
#: Rows of a task that sorts or groups, about.
TASK_ROWS = 1_000_000


def stored(table: DataFrame) -> DataFrame:
    """``table`` computed now and kept in the session's shared checkpoint folder."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def measured(names: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A list of names or ids, computed now and marked for broadcast if it has at most
    ``rows`` rows.

    Joining a large table with it then shuffles nothing; a longer list joins by a shuffle.
    """
    names = stored(names)
    return F.broadcast(names) if names.count() <= rows else names


def dealt(table: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``table``, which has about so many ``rows``, dealt by ``keys`` to tasks of some
    ``TASK_ROWS`` rows.

    A task's memory then stays the same however large the table is.
    """
    return table.repartition(rows // TASK_ROWS + 1, *keys)
