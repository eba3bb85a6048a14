"""Connected components of a link table, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tasks import stored


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b) with the smallest node it can reach.

    Alternates the large-star and small-star steps until every component is a
    star around its smallest node. Each step is a grouped minimum and a join,
    so a node with very many links is pre-aggregated and its join can be split.
    Returns node and component; nodes without a link to another are not listed.
    Rows with a null end or equal ends are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("far"), F.least("a", "b").alias("near"))
                   .distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("far"), F.col("far").alias("near")))
        least = both.groupBy("far").agg(F.min("near").alias("least"))
        large = (both.join(least, "far").where("near > far")
                 .select(F.col("near").alias("far"), F.least("least", "far").alias("near")).distinct())
        least = large.groupBy("far").agg(F.min("near").alias("least"))
        small = large.join(least, "far")
        edges = stored(small.where("near <> least").select(F.col("near").alias("far"), F.col("least").alias("near"))
                       .unionByName(least.select("far", F.col("least").alias("near"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("far", "near").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("far").alias("node"), F.col("near").alias("component"))
        seen = state
