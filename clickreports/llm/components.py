"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    A component is named by its smallest node.  Large-star and small-star steps
    point every node at ever smaller ones until nothing moves; each step groups
    and joins the links, which are saved between steps, and only their number and
    a checksum reach the driver.  Links to itself and repeated links do no harm;
    an empty table gives an empty one.
    """
    links = saved(_down(links.select("a", "b")), "links")
    state = _checksum(links)
    while True:
        links = saved(_small_star(_large_star(links)), "links")
        now = _checksum(links)
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, once each."""
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = both.where("b > a").join(least, "a")
    return _down(moved.select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _down(moved.union(least))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
