"""Connected components of an undirected graph kept in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.session import fresh_work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node named in ``edges`` (a, b): node, component (its smallest node).

    Each round takes the smallest label among a node's neighbours and then
    follows that label to its own, so long chains shorten quickly. Every round
    is a written table: lost executors cost at most one round, and joins on
    popular nodes read plain scans, whose skewed partitions Spark splits.
    Repeated edges and loops do no harm; null ends are ignored; no edges give no rows.
    """
    spark = edges.sparkSession
    folder = fresh_work_path(spark, "components")
    both = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
    (edges.where("a IS NOT NULL AND b IS NOT NULL").select(both.alias("e")).select("e.*").distinct()
     .write.parquet(f"{folder}/edges"))
    links = spark.read.parquet(f"{folder}/edges")

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, object]:
        frame.write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        return table, table.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]

    labels, total = stored(links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels-0")
    step = 0
    while total is not None:
        step += 1
        heard = links.join(labels.select(F.col("node").alias("other"), "component"), "other")
        lower, _ = stored(heard.select("node", "component").union(labels).groupBy("node")
                          .agg(F.min("component").alias("component")), f"heard-{step}")
        onward = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels, new_total = stored(lower.join(onward, "component").select("node", F.col("next").alias("component")),
                                   f"labels-{step}")
        if new_total == total:  # labels only ever fall
            break
        total = new_total
    return labels
