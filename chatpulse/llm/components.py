"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root): every node of the links (a, b) with the smallest node it
    can reach, under the order of the values. Nulls are not nodes.

    Each round gives a node the smallest root among its neighbours, then the
    root of that root, so long chains shrink by doubling. Rounds end when no
    root changes. Each is written to the shared folder, so a lost executor
    costs only the round at hand."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a is not null and b is not null").distinct(), "links")
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = stored(roots.select("node", F.least("node", "root").alias("root")), "roots")
    while True:
        seen = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        hooked = roots.join(seen, roots["node"] == seen["a"]).select("node", F.least("root", "near").alias("next"), "root")
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = hooked.join(above, hooked["next"] == above["up"])
        after = stored(jumped.select("node", F.least("next", "top").alias("root"), (F.least("next", "top") != F.col("root")).alias("moved")), "roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
