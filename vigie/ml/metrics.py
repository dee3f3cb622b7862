"""Exact evaluation metrics for survival and closure scores, without pair joins.

* Harrell's concordance counts, for every closed company i, the companies j
  that outlived it (or were still open at the same age) and how many of them
  have a lower risk. Scores are turned into dense ranks, and the set of lower
  ranks is split into O(log R) dyadic rank blocks (at each bit where a rank has
  a 1, the sibling block with a 0 there and the same higher bits); for each block a running sum
  over time, inside a window partitioned by (level, block), counts the
  comparable companies. Rows are first aggregated by (time, status, rank), so a
  window partition holds at most a few rows per distinct age, whatever the
  number of companies. The work is O(n log n) and fully distributed.
* The AUC uses the same global prefix sums over distinct scores.
* The AFT likelihood is one aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import prefix_counts
from ..session import written

LN_SQRT_2PI = 0.5 * math.log(2 * math.pi)


def _softplus(x: Column) -> Column:
    """ln(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def normal_sf(z: Column) -> Column:
    """1 - Phi(z) through erfc, accurate in the upper tail."""
    erfc = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           (z / F.lit(math.sqrt(2.0))).cast("double"))
    return F.lit(0.5) * erfc.cast("double")


def aft_loss(mu: Column, sigma: Column, t: Column, event: Column, distribution: str = "logistic") -> Column:
    """Negative log-likelihood of one company: density if closed, survival if open."""
    z = (F.log(t) - mu) / sigma
    if distribution == "normal":
        closed_loss = z * z / 2.0 + F.lit(LN_SQRT_2PI) + F.log(sigma * t)
        open_loss = -F.log(normal_sf(z))
    else:
        # ln p(1-p) = -|z| - 2 ln(1 + exp(-|z|)); ln(1 - p) = -softplus(z)
        closed_loss = F.abs(z) + F.lit(2.0) * F.log1p(F.exp(-F.abs(z))) + F.log(sigma * t)
        open_loss = _softplus(z)
    return F.when(event == 1, closed_loss).otherwise(open_loss)


def aft_nloglik(scored: DataFrame, distribution: str = "logistic", time: str = "age", event: str = "closed",
                mu: str = "mu", sigma: str = "sigma") -> DataFrame:
    """Rows used, closed rows, and the mean negative log-likelihood (null with no rows)."""
    rows = scored.where(F.col(time) > 0)
    loss = aft_loss(F.col(mu), F.col(sigma), F.col(time), F.col(event), distribution)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(event) == 1).alias("closed_rows"),
                    F.avg(loss).alias("nloglik"))


def roc_auc(df: DataFrame, label: str = "closed", score: Column | None = None) -> DataFrame:
    """Positives, negatives and the exact AUC with ties counted one half."""
    s = score if score is not None else -F.col("mu")
    per = df.select(s.cast("double").alias("_s"), F.col(label).alias("_y")).groupBy("_s").agg(
        F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg"))
    ranked = prefix_counts(per, "_s", ["_pos", "_neg"])
    # a positive beats every negative with a smaller score, and ties count one half
    sums = ranked.agg(F.coalesce(F.sum("_pos"), F.lit(0)).alias("positives"), F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
                      F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_w"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return sums.select("positives", "negatives", F.when(pairs > 0, F.col("_w") / pairs).alias("auc"))


def concordance_index(df: DataFrame, time: str = "age", event: str = "closed", risk: Column | None = None
                      ) -> DataFrame:
    """Harrell's C over all comparable pairs: counts and the index."""
    r = risk if risk is not None else -F.col("mu")
    base = df.select(F.col(time).cast("double").alias("t"), F.col(event).cast("int").alias("e"),
                     r.cast("double").alias("_r")).where(F.col("t").isNotNull() & F.col("_r").isNotNull())
    base = written(base, "concordance")
    # dense rank of the risk, ascending: a higher rank means a higher risk
    distinct = base.groupBy("_r").agg(F.lit(1).alias("_one"))
    levels = max(1, math.ceil(math.log2(max(distinct.count(), 2))))
    rank_of = prefix_counts(distinct, "_r", ["_one"]).select("_r", F.col("_one_before").cast("long").alias("rank"))
    rows = written(base.join(rank_of, "_r").groupBy("t", "e", "rank").agg(F.count(F.lit(1)).alias("n")), "concordance")
    points = rows.select("t", (1 - F.col("e")).alias("o"), "rank", "n")
    queries = rows.where(F.col("e") == 1).select("t", "rank", F.col("n").alias("w"))

    def running(frames: DataFrame, part: list[str]) -> DataFrame:
        # points with (t, o) above (t_i, 0) precede the query rows of t_i; equal keys put queries first
        win = Window.partitionBy(*part).orderBy(F.col("t").desc(), F.col("o").desc(), F.col("kind")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        out = frames.withColumn("_acc", F.sum("n").over(win))
        return out.where(F.col("kind") == 0).agg(F.sum(F.col("w") * F.col("_acc")).alias("_s"))

    lv = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("b")
    pts = points.select("t", "o", "rank", "n", lv).select(
        "b", F.expr("shiftright(rank, b)").alias("blk"), "t", "o", "n")
    pts = pts.groupBy("b", "blk", "t", "o").agg(F.sum("n").alias("n")).select(
        "b", "blk", "t", "o", "n", F.lit(1).alias("kind"), F.lit(0).alias("w"))
    qs = queries.select("t", "rank", "w", lv).where(
        F.expr("shiftright(rank, b)") % 2 == 1).select(
        "b", (F.expr("shiftright(rank, b)") - 1).alias("blk"), "t", F.lit(0).alias("o"),
        F.lit(0).cast("long").alias("n"), F.lit(0).alias("kind"), "w")
    qs = qs.groupBy("b", "blk", "t", "o", "n", "kind").agg(F.sum("w").alias("w"))
    lower = running(pts.unionByName(qs), ["b", "blk"])

    tie_pts = points.select(F.col("rank").alias("blk"), "t", "o", "n", F.lit(1).alias("kind"), F.lit(0).alias("w"))
    tie_qs = queries.select(F.col("rank").alias("blk"), "t", F.lit(0).alias("o"), F.lit(0).cast("long").alias("n"),
                            F.lit(0).alias("kind"), "w")
    tied = running(tie_pts.unionByName(tie_qs), ["blk"])

    # comparable counts need no rank: aggregate by (t, o), a table bounded by the distinct ages
    c_pts = points.groupBy("t", "o").agg(F.sum("n").alias("n")).select(
        F.lit(0).alias("blk"), "t", "o", "n", F.lit(1).alias("kind"), F.lit(0).alias("w"))
    c_qs = queries.groupBy("t").agg(F.sum("w").alias("w")).select(
        F.lit(0).alias("blk"), "t", F.lit(0).alias("o"), F.lit(0).cast("long").alias("n"), F.lit(0).alias("kind"), "w")
    comparable = running(c_pts.unionByName(c_qs), ["blk"])

    out = (comparable.select(F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("comparable_pairs"), F.lit(1).alias("_k"))
           .join(lower.select(F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("concordant_pairs"),
                               F.lit(1).alias("_k")), "_k")
           .join(tied.select(F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("tied_pairs"),
                             F.lit(1).alias("_k")), "_k"))
    c = F.when(F.col("comparable_pairs") > 0,
               (F.col("concordant_pairs") + F.col("tied_pairs") * 0.5) / F.col("comparable_pairs"))
    return out.select("comparable_pairs", "concordant_pairs", "tied_pairs", c.alias("c_index"))

