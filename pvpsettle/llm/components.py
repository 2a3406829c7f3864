"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_least(links: DataFrame, folder: str) -> DataFrame:
    """Each (node, other) with the least of the node and all its others.

    The minima are stored first, so that a node with very many links is split
    over tasks when they are joined back.
    """
    links.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("least")).write.parquet(folder)
    return links.join(links.sparkSession.read.parquet(folder).withColumnRenamed("node", "of"), F.col("node") == F.col("of"))


def connect(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``component``, for nodes of a component but that one.

    ``links`` has two bigint columns, in any order and with repeats. In turn,
    nodes pass the smallest node they know on to their larger and to their
    smaller neighbours, until each points straight at its smallest. ``folder``
    must be shared by the cluster and new; each turn is stored there.
    """
    spark = links.sparkSession
    a, b = (F.col(name) for name in links.columns)
    links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().write.parquet(f"{folder}/0")
    turn, before = 0, None
    while True:
        links = spark.read.parquet(f"{folder}/{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (with_least(both, f"{folder}/{turn}-larger").where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = with_least(larger, f"{folder}/{turn}-smaller")
        (smaller.select("node", F.col("least").alias("other"))
         .unionByName(smaller.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other")))
         .distinct().write.parquet(f"{folder}/{turn + 1}"))
        turn, before = turn + 1, state
