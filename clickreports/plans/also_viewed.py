"""Products that the same users viewed: counts of viewers for pairs of products.

A user who viewed n products adds one viewer to n * n pairs, counted from both sides.  For
most users these pairs are listed: every product meets the lists of its viewers in one task,
where its pairs are counted and ranked, so that only the lists are moved.  For the few with
very many products pairs are not listed: whether such a user viewed a product is a bit, and a
product of two bit matrices counts the common viewers of a block of products with another.
Only the best of each block leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.operators.joins import dealt, measured, stored
from clickreports.operators.relational import filter_event, top_k_per_group

#: Products in a block, about.  A task holds the counts of all pairs of two blocks.
BLOCK_PRODUCTS = 2048
#: Users whose bits are multiplied at once.
USERS_AT_ONCE = 4096
#: Counting by blocks costs as much as listing so many pairs, and one more for each so many
#: pairs of products in blocks.
BLOCKS_COST = 100_000_000
PAIRS_IN_BLOCKS = 16
#: The pairs of a product with more viewers are counted before they meet in one task.
MANY_VIEWERS = 100_000


def also_viewed_products(clicks: DataFrame, k: int = 5, listed_products: int | None = None) -> DataFrame:
    """For every product the ``k`` others with the most common viewers:
    ``productId, rank, alsoViewedId, viewers``.

    Ties go to the lower ``alsoViewedId``.  Views without a product and repeated views add
    nothing.  Users with more than ``listed_products`` are counted by blocks of products, which
    changes only the work to do; by default the number with the least work is taken.
    """
    views = stored(filter_event(clicks).where("productId is not null").select("userId", "productId").distinct())
    users = views.groupBy("userId").agg(F.count("*").alias("n"))
    sizes = users.groupBy(F.length(F.bin(F.col("n") - 1)).alias("bits"))
    sizes = sizes.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("pairs")).collect()
    if listed_products is None:
        listed_products = min((2**size.bits for size in sizes), key=lambda n: _cost(sizes, n), default=0)
    order = [F.desc("viewers"), F.asc("alsoViewedId")]
    pairs = sum(size.pairs for size in sizes if 2 ** (size.bits - 1) <= listed_products)
    many = measured(users.where(F.col("n") > listed_products).select("userId"))
    has_many = many.count() > 0
    listed = views.join(many, "userId", "left_anti") if has_many else views
    few, hot = (top_k_per_group(part, ["productId"], order, k) for part in _listed_pairs(listed, pairs))
    best = few.union(hot)
    if has_many:
        # A pair that its block leaves out has k better ones there, so it cannot come
        # back by the smaller count that it has among the listed users.
        views = views.join(many, "userId")
        both = listed.join(views.select("productId").distinct(), "productId", "left_semi")
        few, hot = _listed_pairs(both.select("userId", "productId"), pairs)
        best = best.drop("rank").union(_best_in_blocks(views, few.union(hot), k))
        best = best.groupBy("productId", "alsoViewedId").agg(F.max("viewers").alias("viewers"))
        best = top_k_per_group(best, ["productId"], order, k)
    return best.select("productId", "rank", "alsoViewedId", "viewers")


def _cost(sizes: list, listed_products: int) -> float:
    """Pairs to list for users with at most so many products, and the cost of blocks for others."""
    listed = sum(size.pairs for size in sizes if 2**size.bits <= listed_products)
    others = sum(size.n for size in sizes if 2**size.bits > listed_products)
    return listed + (BLOCKS_COST + others**2 / PAIRS_IN_BLOCKS if others else 0)


def _listed_pairs(views: DataFrame, pairs: int) -> tuple[DataFrame, DataFrame]:
    """``productId, alsoViewedId, viewers`` of every pair, from both sides, by listing each
    user's pairs, about so many in all: those of most products, and those of the products with
    many viewers.  All pairs of one of the former are in one partition."""
    lists = dealt(views, pairs // 8, "userId").groupBy("userId").agg(F.collect_list("productId").alias("others"))
    viewed = lists.select(F.explode("others").alias("productId"), "others")
    hot = views.groupBy("productId").count().where(F.col("count") > MANY_VIEWERS)
    hot = measured(hot.select("productId"))
    few = dealt(viewed.join(hot, "productId", "left_anti"), pairs // 2, "productId")
    return tuple(
        part.select("productId", F.explode("others").alias("alsoViewedId"))
        .where("productId <> alsoViewedId")
        .groupBy("productId", "alsoViewedId")
        .agg(F.count(F.lit(1)).alias("viewers"))
        for part in (few, viewed.join(hot, "productId"))
    )


def _best_in_blocks(views: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """For each product in ``views`` and each block of others the ``k`` with the most viewers,
    those counted in ``pairs`` included."""
    products = views.select("productId").distinct()
    blocks = products.count() // BLOCK_PRODUCTS + 1
    block = F.pmod(F.xxhash64("productId"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    views = views.select("userId", "productId", block.alias("own"))
    sides = (
        views.select("userId", "productId", F.col("own").alias("a"), every.alias("b"), F.lit(True).alias("is_a"))
        .union(views.select("userId", "productId", every.alias("a"), F.col("own").alias("b"), F.lit(False)))
    )
    placed = measured(products.withColumn("block", block))
    known = pairs.join(placed.withColumnRenamed("block", "a"), "productId").join(
        placed.select(F.col("productId").alias("alsoViewedId"), F.col("block").alias("b")), "alsoViewedId"
    )

    def best(rows: pa.Table, known: pa.Table) -> pa.Table:
        is_a = rows["is_a"].to_numpy()
        users, products = np.unique(rows["userId"].to_numpy(), return_inverse=True), rows["productId"].to_numpy()
        (names_a, a), (names_b, b) = (np.unique(products[side], return_inverse=True) for side in (is_a, ~is_a))
        counts = np.zeros((len(names_a), len(names_b)), np.float32)
        for start in range(0, len(users[0]), USERS_AT_ONCE):
            seen = []
            for names, place, user in ((names_a, a, users[1][is_a]), (names_b, b, users[1][~is_a])):
                own = (user >= start) & (user < start + USERS_AT_ONCE)
                seen.append(np.zeros((len(names), USERS_AT_ONCE), np.float32))
                seen[-1][place[own], user[own] - start] = 1
            counts += seen[0] @ seen[1].T
        counts = counts.astype(np.int64)
        if known.num_rows:
            at = [np.searchsorted(n, known[c].to_numpy()) for n, c in ((names_a, "productId"), (names_b, "alsoViewedId"))]
            counts[tuple(at)] += known["viewers"].to_numpy()
        counts[names_a[:, None] == names_b] = 0
        # The lower id is the better one of equal counts.
        order = counts * len(names_b) - np.arange(len(names_b))
        top = np.argpartition(-order, min(k, len(names_b)) - 1, axis=1)[:, :k] if len(names_b) else order.astype(int)
        row = np.repeat(np.arange(len(names_a)), top.shape[1])
        found = counts[row, top.ravel()]
        is_pair = found > 0
        columns = names_a[row], names_b[top.ravel()], found
        return pa.table([c[is_pair] for c in columns], ["productId", "alsoViewedId", "viewers"])

    return (
        sides.groupBy("a", "b")
        .cogroup(known.groupBy("a", "b"))
        .applyInArrow(best, "productId bigint, alsoViewedId bigint, viewers bigint")
    )
