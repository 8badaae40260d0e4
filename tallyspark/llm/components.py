"""Connected components of a graph whose links are a DataFrame.

Every round points each node's neighbours at the smallest of them (the larger
ones first, then the smaller ones), which turns components into stars in a
number of rounds that grows with the logarithm of the graph. Links never leave
the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the least node around it.

    ``links`` has rows (a, b) with a > b. Only minima and links are joined, so
    a node with very many links costs no more than its rows.
    """
    around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(least, "a").filter(F.col("b") > F.col("a") if larger else F.col("b") != F.col("low"))
    pointed = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        pointed = pointed.unionAll(least.select("a", F.col("low").alias("b")))
    return pointed.filter("a != b").distinct()


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every node with a link.

    Links run both ways; repeated ones and links of a node to itself do no
    harm. Nodes without links, and links with a null end, are left out.
    """
    ends = [F.col(first), F.col(second)]
    current = stored(
        links.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b")).filter(ends[0] != ends[1]).select("a", "b").distinct(), "links"
    )
    before = None
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_toward_least(_toward_least(current, larger=True), larger=False), "links")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
