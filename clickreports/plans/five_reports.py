"""The five job reports computed from one aggregate pass over the clicks.

``click_summary`` reads the clicks once and counts them by two sets of keys:

* per event name and viewed product (the product id on view rows, null on all
  others), for q1, q2 and q5;
* per user and event name, for q3 and q4.

Both are close to the size of the reports, so the five reports are then small
aggregations.  Across separate jobs the caller keeps the summary, not the clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickreports.operators.relational import top_k, top_k_per_group

VIEWED = "viewedProduct"
#: Whether a row of the summary is one per user, not one per product.
PER_USER = "isPerUser"


def click_summary(clicks: DataFrame, group: Sequence[str] = (), event_name: str = "view") -> DataFrame:
    """Rows per (*group, eventName, viewedProduct) and per (*group, userId, eventName) as ``rows``."""
    viewed = F.when(F.col("eventName") == F.lit(event_name), F.col("productId")).alias(VIEWED)
    keys = {name: F.col(name) for name in (*group, "userId", "eventName", VIEWED)}
    per_product, per_user = ([c for name, c in keys.items() if name != left_out] for left_out in ("userId", VIEWED))
    return (
        clicks.select(*group, "userId", "eventName", viewed)
        .groupingSets([per_product, per_user], *keys.values())
        .agg(F.count(F.lit(1)).alias("rows"), (F.grouping(VIEWED) == 1).alias(PER_USER))
    )


def summary_reports(
    summary: DataFrame,
    group: Sequence[str] = (),
    event_name: str = "view",
    user_id: int = 47,
    min_kinds: int = 4,
    k: int = 5,
) -> dict[str, DataFrame]:
    """q1 to q5 from a ``click_summary``, each with ``group`` columns first.

    q3 carries a ``rank`` column (1 for the highest id) after ``userId``.
    """
    group = list(group)
    products, users = summary.where(~F.col(PER_USER)), summary.where(PER_USER)
    views = (
        products.where(F.col("eventName") == F.lit(event_name))
        .groupBy(*group, F.col(VIEWED).alias("productId"))
        .agg(F.sum("rows").alias("countProductView"))
    )
    names = products.groupBy(*group, "eventName").agg(F.sum("rows").alias("countEvent"))
    user_names = (
        users.where(F.col("userId") == F.lit(user_id).cast("long"))
        .groupBy(*group, "eventName")
        .agg(F.sum("rows").alias("countEvent"))
    )
    kinds = (
        users.groupBy(*group, "userId")
        .agg(F.count(F.lit(1)).alias("eventKinds"))
        .where(F.col("eventKinds") >= F.lit(min_kinds))
        .select(*group, "userId")
    )
    order = [F.col("userId").desc()]
    if group:
        best = top_k_per_group(kinds, group, order, k, "rank")
    else:
        # The window runs over the k rows kept by the top-k only.
        best = top_k(kinds, order, k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return {
        "q1": views,
        "q2": names,
        "q3": best.select(*group, "userId", "rank"),
        "q4": user_names,
        "q5": views.select(*group, "countProductView", "productId"),
    }
