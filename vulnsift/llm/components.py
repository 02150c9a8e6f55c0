"""Connected components of links that may form long chains or very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsift.llm.storage import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Links (a, b) with the smallest end ``low`` that ``a`` sees, itself included."""
    low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member ``low`` of the component of every ``a`` that is not itself the smallest.

    ``links`` has columns a and b (BIGINT); order and repeats don't matter, and links of a value
    to itself say nothing. In turn, every value links its larger neighbours, then its smaller
    ones, to the smallest it sees (large-star and small-star), until all links of a component
    lead to its smallest member. No step gathers the neighbours of a value in one place.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        seen = _nearest(large.filter("a <> b").distinct())
        small = seen.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                            .alias("link")).select("link.*")
        links = stored(small.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("a", F.col("b").alias("low"))
        before = now
