"""What drives a fitted tree ensemble: split importance and Shapley contributions.

Contributions are the Shapley values of the tree's expected prediction when only some features are known (an
unknown feature follows both branches by their share of the training rows). A leaf's part of that game depends
only on which of the few features on its path point to it, so the values for all such patterns are tabulated once
per leaf, and a row looks its own up. Leaves are bounded by the model, not the data. Companies are first counted
by profile, since many share one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .boosting import BoostedTrees


def feature_importance(nodes: DataFrame, names: Sequence[str], kind: str = "gain", n: int = 20) -> DataFrame:
    """Features ranked by mean split gain ('gain') or by number of splits ('split')."""
    name_df = _names(nodes.sparkSession, names)
    per = (nodes.where(F.col("feature") >= 0).groupBy("feature")
           .agg(F.avg("gain").alias("mean_gain"), F.count(F.lit(1)).alias("splits")))
    per = per.join(F.broadcast(name_df), "feature", "right").fillna({"mean_gain": 0.0, "splits": 0})
    key = F.col("mean_gain") if kind == "gain" else F.col("splits")
    win = Window.orderBy(key.desc(), F.col("feature"))
    out = per.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= n)
    return out.select("rank", F.col("name").alias("feature"), "mean_gain", F.col("splits").cast("long"))


def _names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(names)), "feature int, name string")


def _shapley_table(shares: np.ndarray, value: float) -> np.ndarray:
    """Contribution of each path feature to a leaf, for every pattern of features that point to it."""
    k = len(shares)
    bits = (np.arange(2 ** k)[:, None] >> np.arange(k)) & 1
    size = bits.sum(axis=1)
    # worth[p, s]: the leaf's part of the prediction for pattern p when the features in s are known
    worth = value * np.where(bits[None], bits[:, None], shares).prod(axis=2)
    joins = [factorial(max(s - 1, 0)) * factorial(k - max(s, 1)) / factorial(k) for s in size]
    stays = [factorial(s) * factorial(max(k - s - 1, 0)) / factorial(k) for s in size]
    return worth @ np.where(bits == 1, np.array(joins)[:, None], -np.array(stays)[:, None])


def leaf_tables(model: BoostedTrees) -> list[tuple[list[int], list[tuple[int, int, float, bool]], np.ndarray]]:
    """Per leaf: its path features, the conditions on its path as (position, feature, threshold, holds), its table.

    Leaves of different trees that have the same path share a table, which holds the sum of theirs.
    """
    found: dict[tuple, tuple] = {}
    for feature, threshold, value, rows in zip(*(model.nodes[k] for k in ("feature", "threshold", "value", "rows"))):
        open_nodes = [(0, {}, [])]
        while open_nodes:
            node, shares, path = open_nodes.pop()
            f = int(feature[node])
            if f >= 0:
                for child, holds in ((2 * node + 1, True), (2 * node + 2, False)):
                    share = rows[child] / (rows[2 * node + 1] + rows[2 * node + 2])
                    open_nodes.append((child, {**shares, f: shares.get(f, 1.0) * share},
                                       [*path, (f, float(threshold[node]), holds)]))
            elif path:
                used = list(shares)
                table = _shapley_table(np.array(list(shares.values())), model.params.rate * value[node])
                if (same := found.get(tuple(path))) is not None:
                    table = table + same[2]
                found[tuple(path)] = used, [(used.index(f), f, t, holds) for f, t, holds in path], table
    return list(found.values())


def contributions(x: np.ndarray, leaves: list) -> np.ndarray:
    """Shapley contribution of every feature (columns) to the prediction of every row."""
    out = np.zeros(x.shape)
    for used, path, table in leaves:
        pattern = np.full(len(x), 2 ** len(used) - 1)
        for position, feature, threshold, holds in path:
            pattern &= ~(((x[:, feature] <= threshold) != holds).astype(np.int64) << position)
        out[:, used] += table[pattern]
    return out


def expected_prediction(model: BoostedTrees) -> float:
    """The prediction when no feature is known."""
    feature, rows, worth = model.nodes["feature"], model.nodes["rows"], model.nodes["value"].copy()
    for node in range(worth.shape[1] // 2 - 1, -1, -1):
        left, right = 2 * node + 1, 2 * node + 2
        mean = (rows[:, left] * worth[:, left] + rows[:, right] * worth[:, right]) / np.maximum(rows[:, left] + rows[:, right], 1e-300)
        worth[:, node] = np.where(feature[:, node] >= 0, mean, worth[:, node])
    return float(model.base + model.params.rate * worth[:, 0].sum())


def explain_rows(rows: DataFrame, model: BoostedTrees, names: Sequence[str], id_col: str = "siren", features: str = "features") -> DataFrame:
    """A row for each company and feature: its value, its contribution to the prediction ``mu``, and the value that all start from.

    ``rows`` carries array<double> features. The starting value and a company's contributions add up to its mu.
    """
    leaves = rows.sparkSession.sparkContext.broadcast(leaf_tables(model))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.vstack(batch["value"].to_numpy())
                yield batch.assign(contribution=list(contributions(x, leaves.value)), mu=model.margins(x))

    id_type = dict(rows.dtypes)[id_col]
    found = rows.select(id_col, F.col(features).alias("value")).mapInPandas(
        explain, f"{id_col} {id_type}, value array<double>, contribution array<double>, mu double")
    each = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), "value", "contribution")
    return found.select(id_col, "mu", F.explode(each).alias("_f")).select(
        id_col, "_f.feature", "_f.value", "_f.contribution", F.lit(expected_prediction(model)).alias("base_value"), "mu")


def contributions_summary(rows: DataFrame, model: BoostedTrees, names: Sequence[str], features: str = "features"
                          ) -> DataFrame:
    """Mean absolute contribution of each feature over ``rows`` (array<double> features; nulls count as 0)."""
    leaves = rows.sparkSession.sparkContext.broadcast(leaf_tables(model))
    width = len(names)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                weight = batch["n"].to_numpy(float)
                parts = np.abs(contributions(np.vstack(batch["x"].to_numpy()), leaves.value))
                yield pd.DataFrame({"feature": np.arange(width), "total": weight @ parts, "n": weight.sum()})

    profiles = rows.groupBy(F.transform(features, lambda v: F.coalesce(v, F.lit(0.0))).alias("x")).agg(
        F.count(F.lit(1)).alias("n"))
    per = profiles.mapInPandas(add_up, "feature int, total double, n double").groupBy("feature").agg(
        (F.sum("total") / F.sum("n")).alias("mean_abs_contribution"))
    win = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature"))
    return per.join(F.broadcast(_names(rows.sparkSession, names)), "feature").select(
        F.row_number().over(win).alias("rank"), F.col("name").alias("feature"), "mean_abs_contribution")
