"""Connected groups of linked things, found by joins at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import StepTables


def connected_components(links: DataFrame, tables: StepTables | None = None) -> DataFrame:
    """(node, label): the smallest node that each linked node can reach.

    ``links`` holds one link a row in its first two columns; nodes may be of any type that has
    an order, and a link with a null end counts for nothing. Every pass hands labels to the
    neighbours and then follows each label to its own label, so a long chain takes a number of
    passes that grows with the logarithm of its length. Minima are taken before the shuffle,
    which keeps a node with very many links from filling one task.
    """
    tables = tables or StepTables(links.sparkSession)
    one, other = links.columns[:2]
    ends = links.select(F.col(one).alias("a"), F.col(other).alias("b")).dropna()
    both = tables.write(ends.union(ends.select("b", "a")).distinct())
    labels = tables.write(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                          .select("node", F.least("node", "b").alias("label")))
    while True:
        now = labels.select("node", "label")
        heard = (both.join(now.toDF("b", "label"), "b").groupBy(F.col("a").alias("node"))
                 .agg(F.min("label").alias("heard")))
        step = now.join(heard, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "heard").alias("mid"))
        after = tables.write(step.join(now.toDF("mid", "far"), "mid", "left").select(
            "node", F.least("mid", F.coalesce("far", "mid")).alias("label"),
            (F.col("old") != F.least("mid", F.coalesce("far", "mid"))).alias("moved")))
        tables.drop(labels)
        labels = after
        if after.filter("moved").isEmpty():
            tables.drop(both)
            return labels.select("node", "label")
