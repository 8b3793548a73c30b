"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import work_path


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the component's smallest node.

    ``links`` has two long columns, ``a`` and ``b``.  Each round points all
    neighbours of a node at its smallest neighbour, first the larger ones, then the
    smaller ones, until nothing changes.  Rounds are stored in the shared work
    folder, so a lost executor never costs more than one of them.  An empty table
    gives no rows.
    """
    spark = links.sparkSession
    path = work_path(links.sparkSession, "components", unique=True)

    def stored(table: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        table.write.parquet(f"{path}/{number}")
        kept = spark.read.schema("a long, b long").parquet(f"{path}/{number}")
        state = kept.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return kept, tuple(state)

    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a != b").distinct(), 0)
    number, before = 0, None
    while state != before and state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        found = (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        number, before = number + 1, state
        edges, state = stored(found, number)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
