"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.sources.store import new_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node`` and ``component``.

    ``links`` has the integer columns ``a`` and ``b``. Each round points the larger
    neighbours of every node to its smallest neighbour, then the smaller ones too,
    so chains shrink fast and components end as stars. A round is written to shared
    storage, which keeps plans short and survives lost executors. Nodes without a
    link to another node are not returned.
    """
    spark = links.sparkSession
    folder, n, before = new_folder(spark, "components"), 0, None

    def stored(stars: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal n
        stars.distinct().write.parquet(f"{folder}/{n}")
        back, n = spark.read.parquet(f"{folder}/{n}"), n + 1
        return back, tuple(back.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())

    stars, now = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")))
    while now != before and now[0]:
        before = now
        both = stars.union(stars.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")) \
            .select("node", F.least("low", "node").alias("low"))
        larger = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        stars, now = stored(smaller.union(lowest))
    return stars.select("node", F.col("to").alias("component"))
