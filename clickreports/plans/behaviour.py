"""Reports on what users do over time: returning, cohorts, click paths, funnels and carts.

No report puts all rows of a busy user into one task, so a user who holds a large part of
the log does no harm.  Where rows have to be put in order, theirs are ordered within pieces
of a user's time, and what one piece must know of others is carried over in one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickreports.functions.columns import calendar_seconds, epoch_day
from clickreports.operators.joins import measured

#: A user with more rows is busy.  Those of any other can be ordered in one task.
BUSY_ROWS = 100_000


def split_busy(clicks: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of users with at most ``BUSY_ROWS`` rows, and those of busy users, if any.

    The rows of each user are counted first."""
    busy = clicks.groupBy("userId").count().where(F.col("count") > BUSY_ROWS)
    busy = measured(busy.select("userId"))
    if busy.isEmpty():
        return clicks, None
    return clicks.join(busy, "userId", "left_anti"), clicks.join(busy, "userId", "left_semi")


def active_days(clicks: DataFrame) -> DataFrame:
    """The distinct ``userId, day`` pairs of all rows whose time is a calendar date."""
    days = clicks.select("userId", epoch_day(F.col("date")).alias("day"))
    return days.where(F.col("day").isNotNull()).distinct()


def returning_users_by_day(clicks: DataFrame) -> DataFrame:
    """Per UTC day, the active users who had been active on an earlier day:
    ``day, returning_users``.

    A user is new on their first day only, so the returning users of a day are its
    active users less those whose first day it is.
    """
    active = active_days(clicks).select("day", F.lit(1).alias("change"))
    new = (
        clicks.groupBy("userId")
        .agg(F.min(epoch_day(F.col("date"))).alias("day"))
        .where(F.col("day").isNotNull())
        .select("day", F.lit(-1).alias("change"))
    )
    return active.union(new).groupBy("day").agg(F.sum("change").alias("returning_users"))


def retention_by_cohort(clicks: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many were active each number of days later:
    ``cohort_day, days_later, users, rate``."""
    first_day = F.min("day").over(Window.partitionBy("userId"))
    users = (
        active_days(clicks)
        .withColumn("cohort_day", first_day)
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    cohort_size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(
        Window.partitionBy("cohort_day")
    )
    return users.withColumn("rate", F.col("users") / cohort_size)


def next_event_counts(clicks: DataFrame) -> DataFrame:
    """How often each event name is followed by each other in users' own order of time:
    ``eventName, nextEventName, n``.

    Rows at the same time go in order of their names, null first.
    """
    others, busy = split_busy(clicks)
    in_order = Window.partitionBy("userId").orderBy("date", F.col("eventName").asc_nulls_first())
    steps = (
        others.select("userId", "date", "eventName")
        # Dealt here, since the window would also move the column made for it.
        .repartition("userId")
        .select("eventName", F.lead(F.struct("eventName")).over(in_order).alias("following"))
        .where("following is not null")
        .select("eventName", F.col("following.eventName").alias("nextEventName"), F.lit(1).cast("long").alias("n"))
    )
    if busy is not None:
        steps = steps.union(_steps_by_pieces(busy))
    return steps.groupBy("eventName", "nextEventName").agg(F.sum("n").alias("n"))


def _steps_by_pieces(clicks: DataFrame) -> DataFrame:
    """``eventName, nextEventName, n`` of busy users, to be added up.

    Repeated rows are counted before they are ordered.  Rows are then ordered within pieces
    of time, and the last row of a piece meets the first one of the user's next piece.
    """
    times = clicks.groupBy("userId", "date", "eventName").agg(F.count(F.lit(1)).alias("rows"))
    # 4096 seconds a piece: shifting rounds down at every time, without overflow.
    times = times.withColumn("piece", F.shiftright("date", 12))
    in_piece = Window.partitionBy("userId", "piece").orderBy("date", F.col("eventName").asc_nulls_first())
    step = "struct<eventName:string,nextEventName:string,n:bigint>"
    following = F.lead(F.struct("eventName")).over(in_piece)
    within = (
        times.withColumn("following", following)
        .select(
            F.inline(
                F.array(
                    F.struct("eventName", "eventName", F.col("rows") - 1).cast(step),
                    F.struct(
                        "eventName", "following.eventName", F.col("following").isNotNull().cast("long")
                    ).cast(step),
                )
            )
        )
        .where("n > 0")
    )
    place = F.struct("date", "eventName")
    pieces = times.groupBy("userId", "piece").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    next_first = F.lead("first").over(Window.partitionBy("userId").orderBy("piece"))
    across = (
        pieces.withColumn("next", next_first)
        .where("next is not null")
        .select("last.eventName", F.col("next.eventName").alias("nextEventName"), F.lit(1).cast("long").alias("n"))
    )
    return within.union(across)


def open_carts(clicks: DataFrame) -> DataFrame:
    """Products added to a user's cart and not removed since: ``userId, productId, lastAdded``.

    Added and removed at the same time counts as removed.
    """

    def latest(name: str):
        return F.max(F.when(F.col("eventName") == name, F.col("date")))

    return (
        clicks.where(F.col("eventName").isin("add", "remove") & F.col("productId").isNotNull())
        .groupBy("userId", "productId")
        .agg(latest("add").alias("lastAdded"), latest("remove").alias("removed"))
        .where("lastAdded > removed or (lastAdded is not null and removed is null)")
        .drop("removed")
    )


def weekly_active_users(clicks: DataFrame, days: int = 7) -> DataFrame:
    """For each UTC day with an active user, the distinct users active in the ``days`` days
    that end with it: ``day, activeUsers``.

    An active day counts for its user until the span is over or the next active day takes
    over, so that nobody is counted twice and only changes of the number are added up.
    """
    users = clicks.select("userId", epoch_day(F.col("date")).alias("day")).where("day is not null")
    active = users.groupBy("userId").agg(F.sort_array(F.collect_set("day")).alias("active"))

    def changes(day, place):
        next_day = F.get("active", place + 1)
        end = F.least(F.date_add(day, days), next_day)
        return F.array(
            F.struct(day.alias("day"), F.lit(1).alias("change"), F.lit(True).alias("is_active")),
            F.struct(end.alias("day"), F.lit(-1).alias("change"), F.lit(False).alias("is_active")),
        )

    per_day = (
        active.select(F.inline(F.flatten(F.transform("active", changes))))
        .groupBy("day")
        .agg(F.sum("change").alias("change"), F.max("is_active").alias("is_active"))
    )
    # One row per day is left here.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("activeUsers", F.sum("change").over(so_far)).where("is_active").select("day", "activeUsers")


def ordered_funnel_by_day(clicks: DataFrame, within: int = 3600) -> DataFrame:
    """Per UTC day, the users who viewed, then added, then clicked, all within so many seconds
    of the view: ``day, viewed, added, clicked``.

    A view needs only the next ``within`` seconds of its user's time.  For busy users, time is
    cut into pieces of that length, and later steps are also looked at from the piece before
    their own.
    """
    steps = clicks.where(
        F.col("eventName").isin("view", "add", "click") & calendar_seconds(F.col("date")).isNotNull()
    ).select("userId", "date", "eventName")
    others, busy = split_busy(steps)
    users = _funnel_of_users(others, ["userId"], within)
    if busy is not None:
        piece = F.floor(F.col("date") / F.lit(within)).cast("long")
        seen_from = F.when(F.col("eventName") == "view", F.array(piece)).otherwise(F.array(piece, piece - 1))
        busy = busy.distinct().withColumn("piece", F.explode(seen_from))
        users = users.union(_funnel_of_users(busy, ["userId", "piece"], within))
    return users.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewed"), F.sum("added").alias("added"), F.sum("clicked").alias("clicked")
    )


def _funnel_of_users(steps: DataFrame, group: list[str], within: int) -> DataFrame:
    """``day, userId, added, clicked`` for each day on which a user viewed, the last two 1 or 0.
    Steps are put in order within each ``group``."""
    # In descending order, what comes before a row is what happened after it.
    after = Window.partitionBy(*group).orderBy(F.desc("date")).rangeBetween(Window.unboundedPreceding, -1)

    def next_one(name: str, value):
        return F.min(F.when(F.col("eventName") == name, value)).over(after)

    views = (
        # Dealt here, since the window would also move the columns made for it.
        steps.repartition(*group)
        .withColumn("next_click", next_one("click", F.col("date")))
        # Of the adds after a view, the first one leaves the most time for a click.
        .withColumn("next_add", next_one("add", F.struct("date", F.coalesce("next_click", F.lit(2**62)).alias("click"))))
        .where(F.col("eventName") == "view")
    )

    def in_time(step: str):
        return F.max(F.coalesce(F.col(step) - F.col("date") <= within, F.lit(False)).cast("int"))

    return views.groupBy(epoch_day(F.col("date")).alias("day"), "userId").agg(
        in_time("next_add.date").alias("added"), in_time("next_add.click").alias("clicked")
    )


def last_view_before_add(clicks: DataFrame) -> DataFrame:
    """Every add with the product that its user had viewed last before it:
    ``userId, productId, addedAt, viewedId, viewedAt``, the last two null without a view.

    Of several products viewed at that time, the lowest id is taken.  A view in the same
    second as the add does not come before it.
    """
    is_view = (F.col("eventName") == "view") & F.col("productId").isNotNull()
    # The greatest of these is the latest view and, at equal times, the lowest product.
    view = F.when(F.col("is_view"), F.struct("date", F.bitwise_not("productId").alias("product")))
    rows = (
        clicks.where(is_view | (F.col("eventName") == "add"))
        .select("userId", "productId", "date", is_view.alias("is_view"), F.shiftright("date", 12).alias("piece"))
        .withColumn("view", view)
    )
    # Adds come before the views of the same second.
    so_far = Window.partitionBy("userId", "piece").orderBy("date", "is_view").rowsBetween(Window.unboundedPreceding, 0)
    adds = rows.withColumn("last", F.max("view").over(so_far)).where("not is_view")
    earlier = Window.partitionBy("userId").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        rows.groupBy("userId", "piece")
        .agg(F.max("view").alias("view"))
        .select("userId", "piece", F.max("view").over(earlier).alias("earlier"))
    )
    last = F.coalesce("last", "earlier")
    return adds.join(pieces, ["userId", "piece"]).select(
        "userId",
        "productId",
        F.col("date").alias("addedAt"),
        F.bitwise_not(last["product"]).alias("viewedId"),
        last["date"].alias("viewedAt"),
    )
