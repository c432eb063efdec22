"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.llm.shared import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round hangs every node's neighbours under the smallest of them,
    first the larger neighbours and then the others.  That keeps components
    whole while their depth shrinks, so long chains need few rounds.  A node
    with very many links is summed up where its links lie; the joins split
    it when it is skewed.  Nodes linked only with themselves are left out.
    """
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = cut(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")))
        raised = cut(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        least = cut(raised.groupBy("a").agg(F.min("b").alias("root")))
        others = raised.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = cut(least.select("a", F.col("root").alias("b")).union(others).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
