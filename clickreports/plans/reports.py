"""The click reports as DataFrame functions.

The first five are the reports of the report job:

* ``product_views``       q1  view rows per product
* ``event_counts``        q2  rows per event name
* ``top_complete_users``  q3  the highest user ids with at least four event kinds
* ``user_event_counts``   q4  one user's rows per event name
* ``product_view_counts`` q5  q1's counts without their product ids

Every count counts rows, repeated rows included; the words "unique" found in
older descriptions of q1 and q2 never meant distinct counting.  Names compare
exactly and a null key forms a group of its own.  The rest are reports a
data team asks for next to these: other groupings, rankings by activity,
distributions and time buckets.

Each function takes the typed click table and returns a lazy DataFrame, so
several reports over one cached table share its scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreports.functions.columns import calendar_seconds, epoch_day
from clickreports.operators import approx
from clickreports.operators.relational import (
    count_by_key,
    distinct_pairs,
    filter_event,
    filter_user,
    having_min_kinds,
    kinds_per_user,
    top_k,
    top_k_per_group,
)

COMPLETE_EVENTS = ("view", "add", "remove", "click")


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """``top_k`` plus a 1-based rank; the window runs over the ``k`` kept rows only."""
    best = top_k(df, order, k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def product_views(clicks: DataFrame, event_name: str = "view") -> DataFrame:
    """q1: rows named ``event_name`` per product: ``productId, countProductView``."""
    return count_by_key(filter_event(clicks, event_name), ["productId"], "countProductView")


def event_counts(clicks: DataFrame) -> DataFrame:
    """q2: rows per event name: ``eventName, countEvent``."""
    return count_by_key(clicks, ["eventName"], "countEvent")


def users_with_min_kinds(clicks: DataFrame, min_kinds: int = 4) -> DataFrame:
    """Every user with at least ``min_kinds`` distinct event names: ``userId, eventKinds``."""
    return having_min_kinds(kinds_per_user(clicks), min_kinds)


def top_complete_users(clicks: DataFrame, min_kinds: int = 4, k: int = 5) -> DataFrame:
    """q3: the ``k`` highest ids among users with ``min_kinds`` or more event kinds.

    Ranked by id, descending, not by activity; any names count as kinds.
    The result is ordered and holds at most ``k`` rows.
    """
    qualified = users_with_min_kinds(clicks, min_kinds).select("userId")
    return top_k(qualified, [F.col("userId").desc()], k)


def user_event_counts(clicks: DataFrame, user_id: int = 47) -> DataFrame:
    """q4: one user's rows per event name: ``eventName, countEvent``."""
    return count_by_key(filter_user(clicks, user_id), ["eventName"], "countEvent")


def product_view_counts(clicks: DataFrame, event_name: str = "view") -> DataFrame:
    """q5: q1's counts without the product ids, a bag with equal counts all kept.

    No user filter: the report counts every user's views.
    """
    return product_views(clicks, event_name).select("countProductView")


def user_activity(clicks: DataFrame, user_id: int = 47) -> DataFrame:
    """Every row of one user, all four columns, repeats kept."""
    return filter_user(clicks, user_id)


def product_event_counts(clicks: DataFrame) -> DataFrame:
    """Rows per (productId, eventName): the general two-key count ``n``."""
    return count_by_key(clicks, ["productId", "eventName"], "n")


def user_event_kinds(clicks: DataFrame) -> DataFrame:
    """Distinct event names per user: ``userId, eventKinds`` (null counts as one)."""
    return kinds_per_user(clicks)


def distinct_user_events(clicks: DataFrame) -> DataFrame:
    """Each (userId, eventName) pair present, once."""
    return distinct_pairs(clicks, "userId", "eventName")


def event_counts_per_user(clicks: DataFrame) -> DataFrame:
    """q4 for every user at once: ``userId, eventName, countEvent``."""
    return count_by_key(clicks, ["userId", "eventName"], "countEvent")


def distinct_viewers_per_product(clicks: DataFrame, event_name: str = "view") -> DataFrame:
    """Different users who viewed each product: ``productId, viewers``.

    The distinct (product, user) pairs are formed with map-side
    de-duplication and then counted, which keeps a hot product spread over
    many tasks until its pairs are few.
    """
    pairs = distinct_pairs(filter_event(clicks, event_name), "productId", "userId")
    return pairs.groupBy("productId").agg(F.count("userId").alias("viewers"))


def user_product_views(clicks: DataFrame, user_id: int = 47, event_name: str = "view") -> DataFrame:
    """One user's views per product: ``productId, countProductView``."""
    return product_views(filter_user(clicks, user_id), event_name)


def product_view_histogram(clicks: DataFrame, event_name: str = "view") -> DataFrame:
    """How many products received each number of views: ``countProductView, n_products``."""
    return count_by_key(product_views(clicks, event_name), ["countProductView"], "n_products")


def top_viewed_products(clicks: DataFrame, k: int = 10, event_name: str = "view") -> DataFrame:
    """The ``k`` most viewed products, ties by lower id: ``rank, productId, countProductView``."""
    views = product_views(clicks.where(F.col("productId").isNotNull()), event_name)
    order = [F.col("countProductView").desc(), F.col("productId").asc()]
    return ranked_top_k(views, order, k).select("rank", "productId", "countProductView")


def complete_users_by_activity(
    clicks: DataFrame, k: int = 5, required: tuple[str, ...] = COMPLETE_EVENTS
) -> DataFrame:
    """The most active users among those who did every event in ``required``.

    One aggregate per user gives the row count and one flag per required
    name; users holding all flags are ranked by row count, ties by the
    higher id: ``rank, userId, n_events``.
    """
    flags = [
        F.max(F.when(F.col("eventName") == F.lit(name), F.lit(1)).otherwise(F.lit(0))).alias(f"_has{i}")
        for i, name in enumerate(required)
    ]
    per_user = clicks.groupBy("userId").agg(F.count(F.lit(1)).alias("n_events"), *flags)
    complete = per_user.where(F.least(*[F.col(f"_has{i}") for i in range(len(required))], F.lit(1)) == 1)
    order = [F.col("n_events").desc(), F.col("userId").desc()]
    return ranked_top_k(complete, order, k).select("rank", "userId", "n_events")


def daily_event_counts(clicks: DataFrame) -> DataFrame:
    """Rows per UTC calendar day of ``date`` and event name: ``day, eventName, countEvent``."""
    return count_by_key(
        clicks.select(epoch_day(F.col("date")).alias("day"), "eventName"),
        ["day", "eventName"],
        "countEvent",
    )


def clicks_in_range(clicks: DataFrame, start: int, end: int) -> DataFrame:
    """Rows with ``start <= date < end`` (epoch seconds), pushed to the scan."""
    return clicks.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def top_complete_users_in_range(
    clicks: DataFrame, start: int, end: int, min_kinds: int = 4, k: int = 5
) -> DataFrame:
    """q3 over the rows of a half-open epoch-seconds range ``[start, end)``."""
    return top_complete_users(clicks_in_range(clicks, start, end), min_kinds, k)


VIEW_COUNT_PROBABILITIES = (0.5, 0.9, 0.99, 1.0)


def approx_distinct_viewers_per_product(clicks: DataFrame, event_name: str = "view") -> DataFrame:
    """Estimated distinct viewers per product: ``productId, approx_viewers``."""
    return approx.approx_distinct_by(filter_event(clicks, event_name), ["productId"], "userId", "approx_viewers")


def approx_distinct_users_per_event(clicks: DataFrame) -> DataFrame:
    """Estimated distinct users per event name: ``eventName, approx_users``."""
    return approx.approx_distinct_by(clicks, ["eventName"], "userId", "approx_users")


def approx_view_count_quantiles(
    clicks: DataFrame, probabilities=VIEW_COUNT_PROBABILITIES, event_name: str = "view"
) -> DataFrame:
    """Approximate quantiles of the per-product view counts (q5's bag): ``p, value``."""
    return approx.approx_quantiles(product_views(clicks, event_name), "countProductView", probabilities)


def approx_top_viewed_products(clicks: DataFrame, share: float = 0.01, event_name: str = "view") -> DataFrame:
    """Products holding at least ``share`` of the view rows, found in one pass.

    ``productId, approx_views``; see ``operators.approx.heavy_hitters`` for
    the guarantees.
    """
    views = filter_event(clicks, event_name).select("productId")
    return approx.heavy_hitters(views, "productId", share, "approx_views")


def product_funnel(clicks: DataFrame) -> DataFrame:
    """Per product, rows of each usual event name side by side and adds per view.

    ``productId, views, adds, removes, clicks, other, add_per_view``: names
    compare exactly, ``other`` counts every other name (null included) and
    ``add_per_view`` is ``adds / views``, null for products never viewed.
    One aggregate with conditional counts, partial before the shuffle.
    """

    def rows_named(name: str) -> Column:
        return F.count(F.when(F.col("eventName") == F.lit(name), F.lit(1)))

    usual = F.col("eventName").isin(*COMPLETE_EVENTS)
    per_product = clicks.groupBy("productId").agg(
        rows_named("view").alias("views"),
        rows_named("add").alias("adds"),
        rows_named("remove").alias("removes"),
        rows_named("click").alias("clicks"),
        F.count(F.when(usual.isNull() | ~usual, F.lit(1))).alias("other"),
    )
    return per_product.withColumn(
        "add_per_view",
        F.when(F.col("views") > 0, F.col("adds").cast("double") / F.col("views")),
    )


def conversion_by_day(clicks: DataFrame) -> DataFrame:
    """Per UTC day, users who viewed a product and users who then added one they viewed.

    ``day, viewers, converters, conversion``: a user converts on a day when
    they add a product at or after their first view of that same product on
    that day.  Only rows with a product id count; names compare exactly.
    ``conversion`` is ``converters / viewers``.

    Three grouped aggregates, each partial before its shuffle: first view
    and last add per (user, product, day), then per (user, day), then per
    day; no join and no per-user ordering.
    """
    known = clicks.where(F.col("productId").isNotNull()).select(
        "userId",
        "productId",
        epoch_day(F.col("date")).alias("day"),
        F.when(F.col("eventName") == F.lit("view"), F.col("date")).alias("_view_at"),
        F.when(F.col("eventName") == F.lit("add"), F.col("date")).alias("_add_at"),
    )
    per_product = known.groupBy("userId", "productId", "day").agg(
        F.min("_view_at").alias("_first_view"), F.max("_add_at").alias("_last_add")
    )
    per_user = (
        per_product.where(F.col("_first_view").isNotNull())
        .groupBy("userId", "day")
        .agg(F.max((F.col("_last_add") >= F.col("_first_view")).cast("int")).alias("_converted"))
    )
    per_day = per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.sum(F.coalesce(F.col("_converted"), F.lit(0))).cast("long").alias("converters"),
    )
    return per_day.withColumn("conversion", F.col("converters").cast("double") / F.col("viewers"))


def active_users_by_hour(clicks: DataFrame) -> DataFrame:
    """Distinct users per UTC hour of event time: ``hour_start, users``.

    Late rows count in the hour of their own time, and rows outside the years 1 to
    9999 under a null hour.  The (hour, user) pairs
    are de-duplicated on the map side first, then counted per hour.
    """
    date = calendar_seconds(F.col("date"))
    seconds = date - F.pmod(date, F.lit(3600))
    pairs = clicks.select(seconds.alias("_hour"), "userId").distinct()
    return pairs.groupBy("_hour").agg(F.count(F.lit(1)).alias("users")).select(
        F.timestamp_seconds("_hour").alias("hour_start"), "users"
    )


def top_products_per_day(clicks: DataFrame, k: int = 5, event_name: str = "view") -> DataFrame:
    """The ``k`` most viewed products of each UTC day: ``day, rank, productId, countProductView``.

    Ties go to the lower product id; rows without a product id are left
    out.  The per-day ranking keeps at most ``k`` rows per day in every task
    before its shuffle, so a day or product holding much of the log does
    not gather in one task.
    """
    views = count_by_key(
        filter_event(clicks, event_name)
        .where(F.col("productId").isNotNull())
        .select(epoch_day(F.col("date")).alias("day"), "productId"),
        ["day", "productId"],
        "countProductView",
    )
    order = [F.col("countProductView").desc(), F.col("productId").asc()]
    return top_k_per_group(views, ["day"], order, k, "rank").select(
        "day", "rank", "productId", "countProductView"
    )
