"""Connected components of a graph given as a table of links.

Each round every node hooks to its smallest neighbour, chains of hooks are cut short
by pointer jumping, and the links are redrawn between the remaining roots. At least
half of the nodes with links disappear in a round, so a chain of any length settles in
a number of rounds that grows with its logarithm. Each step is stored in the shared
checkpoint folder: lineage stays short and a lost executor repeats one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace


def _mapped(frame: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``frame`` with ``column`` replaced by the node it hooks to, if any."""
    to = hooks.select(F.col("node").alias("_from"), F.col("parent").alias("_to"))
    return (frame.join(to, frame[column] == to["_from"], "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node of the component.

    Null ends are ignored; links may repeat and may join a node to itself.
    """
    path, steps = new_workspace(links.sparkSession, "components"), count()

    def stored(frame: DataFrame) -> DataFrame:
        step = f"{path}/{next(steps)}"
        frame.write.parquet(step)
        return links.sparkSession.read.parquet(step)

    ends = stored(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))
    labels = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while True:
        ends = stored(ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if ends.isEmpty():
            return labels
        hooks = stored(ends.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        while True:
            further = hooks.select(F.col("node").alias("_from"), F.col("parent").alias("_to"))
            jumped = stored(hooks.join(further, hooks["parent"] == further["_from"], "left")
                            .select("node", F.coalesce("_to", "parent").alias("parent"), F.col("_to").isNotNull().alias("moved")))
            hooks = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        labels = stored(_mapped(labels, "root", hooks))
        ends = _mapped(_mapped(ends, "a", hooks), "b", hooks)


def address_links(sales: DataFrame) -> DataFrame:
    """Distinct (store_number, site) pairs; a site is the trimmed lower-case address and zip5."""
    site = F.concat_ws("|", F.lower(F.trim("address")), F.substring("zip_code", 1, 5))
    return (sales.where(F.col("store_number").isNotNull() & F.col("address").isNotNull()
                        & F.col("zip_code").isNotNull())
            .select("store_number", site.alias("site")).distinct())


def store_identity_groups(sales: DataFrame) -> DataFrame:
    """(store_number, group_id, group_size): store numbers linked through shared addresses.

    The group is named by its smallest store number in text order.
    """
    sites = address_links(sales)
    # All stores of a site are one group, so a link to the first of them says it all.
    first = sites.groupBy("site").agg(F.min("store_number").alias("b"))
    groups = connected_components(sites.join(first, "site").select(F.col("store_number").alias("a"), "b"))
    stores = sales.where(F.col("store_number").isNotNull()).select("store_number").distinct()
    labelled = stores.join(groups, stores["store_number"] == groups["node"], "left").select(
        "store_number", F.coalesce("root", "store_number").alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("store_number", "group_id", "group_size")
