"""Random survival forest baseline on Spark ML.

Spark ML has no log-rank split criterion, so the forest regresses log-rank
scores instead: event minus the Nelson-Aalen cumulative hazard at the
company's time (Hothorn and Lausen, 2003). This approximates, not reproduces,
the log-rank split rule. Each leaf then gets its own Kaplan-Meier curve from the
training companies that fall into it, and a company's survival at a horizon is
the mean over trees of its leaves' curves.

Hazard tables are bounded by the number of distinct ages; leaf curves by
trees x leaves. Both are small, broadcast tables; the company rows are only
ever scanned, exploded by tree and aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even


def nelson_aalen(rows: DataFrame) -> DataFrame:
    """Cumulative hazard at each distinct time: sum of deaths / at-risk up to it."""
    per = rows.groupBy("time").agg(F.count_if(F.col("event") == 1).alias("_d"), F.count(F.lit(1)).alias("_n"))
    desc = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.withColumn("_at_risk", F.sum("_n").over(desc))
    return per.withColumn("cumhaz", F.sum(F.col("_d") / F.col("_at_risk")).over(asc)).select("time", "cumhaz")


def fit_forest(train: DataFrame, trees: int = 50, depth: int = 8, min_split: int = 100, seed: int = 42
               ) -> RandomForestRegressionModel:
    """Fit the forest on log-rank scores; ``min_split`` rows are needed to split a node."""
    scores = train.join(F.broadcast(nelson_aalen(train)), "time").withColumn(
        "_score", F.col("event") - F.col("cumhaz"))
    rf = RandomForestRegressor(featuresCol="features", labelCol="_score", numTrees=trees, maxDepth=depth,
                               minInstancesPerNode=max(1, min_split // 2), seed=seed, leafCol="leaf")
    return rf.fit(scores)


def leaf_curves(model: RandomForestRegressionModel, train: DataFrame, horizons: Sequence[float]) -> DataFrame:
    """Kaplan-Meier survival at each horizon for every (tree, leaf)."""
    leaves = model.transform(train).select("time", "event", F.posexplode(vector_to_array("leaf")).alias("tree", "leaf_id"))
    leaves = leaves.withColumn("leaf_id", F.col("leaf_id").cast("int"))
    per = leaves.groupBy("tree", "leaf_id", "time").agg(F.count_if(F.col("event") == 1).alias("_d"),
                                                         F.count(F.lit(1)).alias("_n"))
    win = Window.partitionBy("tree", "leaf_id").orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per = per.withColumn("_r", F.sum("_n").over(win))
    wiped = F.col("_d") >= F.col("_r")
    logf = F.when(wiped, F.lit(0.0)).otherwise(F.log1p(-F.col("_d") / F.col("_r")))
    aggs = []
    for i, h in enumerate(horizons):
        before = F.col("time") <= F.lit(float(h))
        aggs.append(F.when(F.max(F.when(before, wiped.cast("int"))) == 1, F.lit(0.0))
                    .otherwise(F.exp(F.coalesce(F.sum(F.when(before, logf)), F.lit(0.0)))).alias(f"s{i}"))
    return per.groupBy("tree", "leaf_id").agg(*aggs)


def forest_risk(model: RandomForestRegressionModel, curves: DataFrame, rows: DataFrame,
                horizons: Sequence[float], id_col: str = "siren") -> DataFrame:
    """100 * (1 - S(h)) per company, S the mean of its leaves' curves, 2 decimals."""
    leaves = model.transform(rows).select(id_col, F.posexplode(vector_to_array("leaf")).alias("tree", "leaf_id"))
    leaves = leaves.withColumn("leaf_id", F.col("leaf_id").cast("int"))
    joined = leaves.join(F.broadcast(curves), ["tree", "leaf_id"], "left")
    per = joined.groupBy(id_col).agg(*[F.avg(F.col(f"s{i}")).alias(f"s{i}") for i in range(len(horizons))])
    return per.select(id_col, *[round_half_even(F.lit(100.0) * (F.lit(1.0) - F.col(f"s{i}")), 2)
                                .alias(f"risk_{int(h)}y") for i, h in enumerate(horizons)])
