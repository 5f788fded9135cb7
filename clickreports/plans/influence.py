"""How event names contribute to users reaching an event, from the paths of all users.

The paths give the chance of moving from one name to the next, an absorbing Markov chain:
a walk ends at the wanted event or at the end of a path.  Counting the moves is the work on
the log; the chain itself has a row for each event name, of which there are few.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.plans.behaviour import next_event_counts

START, END = ("start",), ("end",)


def path_moves(clicks: DataFrame) -> DataFrame:
    """``source, target, n``: moves between event names, as in ``next_event_counts``, and
    from the start and to the end of users' paths.  Names are structs, null for those two."""

    def name(column: str):
        return F.struct(F.col(column).alias("eventName"))

    no_name = F.lit(None).cast("struct<eventName:string>")
    steps = next_event_counts(clicks).select(name("eventName").alias("source"), name("nextEventName").alias("target"), "n")
    place = F.struct("date", "eventName")
    ends = clicks.groupBy("userId").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    sides = F.array(
        F.struct(no_name.alias("source"), name("first.eventName").alias("target")),
        F.struct(name("last.eventName").alias("source"), no_name.alias("target")),
    )
    ends = ends.select(F.inline(sides)).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    return steps.union(ends)


def influence_of_moves(moves: dict[tuple, int], goal: object) -> dict[object, tuple[float, float]]:
    """For each name the chance that a walk now there reaches ``goal``, and the share of the
    chance from the start that is lost if all moves into the name lead to the end instead
    (NaN if there is no chance).  ``moves`` counts pairs of names, ``START`` and ``END``."""
    names = sorted({n for pair in moves for n in pair} - {START, END}, key=lambda n: (n is not None, n or ""))
    place = {n: i for i, n in enumerate([START, *(n for n in names if n != goal)])}
    steps, reach = np.zeros((len(place), len(place))), np.zeros(len(place))
    totals = np.zeros(len(place))
    for (source, target), n in moves.items():
        if source in place:
            totals[place[source]] += n
            if target in place:
                steps[place[source], place[target]] += n
            elif target == goal:
                reach[place[source]] += n
    totals[totals == 0] = 1
    # How often a walk from each name comes to each other before it ends.
    visits = np.linalg.inv(np.eye(len(place)) - steps / totals[:, None])
    chance = np.clip(visits @ (reach / totals), 0, 1)
    come_by = visits[0] / np.diag(visits)
    with np.errstate(invalid="ignore", divide="ignore"):
        influence = np.clip(come_by * chance / chance[0], 0, 1)
    found = {n: (float(chance[i]), float(influence[i])) for n, i in place.items() if n != START}
    if goal in names:
        found[goal] = (1.0, 1.0 if chance[0] > 0 else float("nan"))
    return found


def event_influence(clicks: DataFrame, goal: str = "add") -> DataFrame:
    """``eventName, addChance, influence`` for every distinct event name, null included.

    The counted moves between names come to the driver: their number depends on how many
    kinds of event there are, not on users or rows."""
    counted = path_moves(clicks).collect()
    moves = {
        (r.source.eventName if r.source else START, r.target.eventName if r.target else END): r.n for r in counted
    }
    found = influence_of_moves(moves, goal) if moves else {}
    rows = [(n, c, None if np.isnan(i) else i) for n, (c, i) in found.items()]
    return clicks.sparkSession.createDataFrame(rows, "eventName string, addChance double, influence double")
