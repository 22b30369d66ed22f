"""Connected groups of linked items, by joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import stable


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node it is connected with.

    Each round gives a node the smallest root among its neighbours, and then
    its root's root, so long chains shorten by half each time. A node with
    many links is reduced before the shuffle. No links give no rows.
    """
    both = stable(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = stable(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).withColumn("root", F.least("node", "root")))
    while True:
        near = (
            both.join(roots, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("root").alias("near"))
        )
        nearer = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("_n"), F.col("root").alias("_r"))
        jumped = stable(nearer.join(above, F.col("next") == F.col("_n")).select("node", "root", F.least("next", "_r").alias("next")))
        changed = jumped.where("next <> root").limit(1).count()
        roots = jumped.select("node", F.col("next").alias("root"))
        if not changed:
            return roots
