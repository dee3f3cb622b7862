"""Global ranks, exact quantiles, top-k, reproducible splits and samples.

A rank over all companies must not become a window without ``partitionBy``,
which would sort every row in one task. ``prefix_counts`` instead counts per
distinct key, cuts the key range into buckets at approximate quantiles, sums
each bucket (a bounded table of at most a few thousand rows), and finishes with
a running sum inside each bucket. Exact ranks, quantiles, AUC and concordance
are all built on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

# Target number of distinct keys handled by one running-sum task.
KEYS_PER_BUCKET = 500_000
MAX_BUCKETS = 4096


def _with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add ``_bucket``: the range of ``key`` that a row falls into, with about KEYS_PER_BUCKET rows each."""
    buckets = max(1, min(MAX_BUCKETS, math.ceil(df.count() / KEYS_PER_BUCKET)))
    edges = df.approxQuantile(key, [i / buckets for i in range(1, buckets)], 1.0 / (8 * buckets)) if buckets > 1 else []
    if not edges:
        return df.withColumn("_bucket", F.lit(0))
    splits = [-math.inf, *sorted({e for e in edges if not math.isnan(e)}), math.inf]
    placed = Bucketizer(splits=splits, inputCol="_keyd", outputCol="_bucketd", handleInvalid="keep").transform(
        df.withColumn("_keyd", F.col(key).cast("double")))
    return placed.withColumn("_bucket", F.col("_bucketd").cast("int")).drop("_keyd", "_bucketd")


def prefix_counts(df: DataFrame, key: str, weights: Sequence[str], descending: bool = False,
                  groups: Sequence[str] = ()) -> DataFrame:
    """Add ``<w>_before``, the sum of ``w`` over all rows of the group whose key sorts strictly before, and
    ``<w>_total``, the sum over the whole group.

    ``df`` must hold one row per distinct group and non-null, numeric ``key``. Groups may be of any number and
    size: one that holds most rows is cut into the same buckets as everything else.
    """
    rows = _with_bucket(written(df, "ranked"), key)
    if descending:
        rows = rows.withColumn("_bucket", -F.col("_bucket"))
    parts = rows.groupBy(*groups, "_bucket").agg(*[F.sum(w).alias(w) for w in weights])
    whole = Window.partitionBy(*(groups or [F.lit(0)]))  # one row for each group and bucket
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*groups, "_bucket", *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights],
                         *[F.sum(w).over(whole).alias(f"{w}_total") for w in weights])
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.col(key).desc() if descending else F.col(key).asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    out = rows.join(parts if groups else F.broadcast(parts), [*groups, "_bucket"])  # at most MAX_BUCKETS rows without groups
    out = out.withColumns({f"{w}_before": F.coalesce(F.sum(w).over(within), F.lit(0)) + F.col(f"_off_{w}") for w in weights})
    return out.drop("_bucket", *[f"_off_{w}" for w in weights])


def average_rank_percentile(df: DataFrame, key: str, id_col: str = "siren",
                            out: str = "risk_index") -> DataFrame:
    """100 * (average descending rank of ``key``) / n; tied keys share their mean rank.

    The largest key ranks 1, so with ``key`` = mu the shortest predicted life
    scores highest (mu 1, 2, 2, 3 gives 100, 62.5, 62.5, 25).
    """
    # the narrow (id, key) input is read twice: once for the counts, once to attach the result
    df = written(df.select(id_col, key), "rank-keys")
    ranked = prefix_counts(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c")), key, ["_c"], descending=True)
    ranked = ranked.select(key, (F.lit(100.0) * (F.col("_c_before") + (F.col("_c") + 1) / 2.0) / F.col("_c_total")).alias(out))
    return df.join(ranked, key).select(id_col, key, out)


def approx_rank_percentile(df: DataFrame, key: str, id_col: str = "siren", out: str = "risk_index",
                           grid: int = 1000, accuracy: int = 20000) -> DataFrame:
    """Sketch-based version of ``average_rank_percentile``: one pass, no shuffle of rows.

    One ``percentile_approx`` pass gives ``grid + 1`` quantile edges. Each value's
    share of smaller and of not-larger rows is read off the edges, interpolating
    between distinct edges; a value repeated over several edges (a heavy tie) is
    placed at the middle of its block. The error is about 100 / grid plus
    100 / accuracy points; equal keys always get equal results.
    """
    probs = [i / grid for i in range(grid + 1)]
    df = written(df.select(id_col, key), "rank-keys")
    row = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, accuracy).alias("e"),
                 F.count(F.col(key)).alias("n")).collect()[0]
    n = int(row["n"])
    if n == 0:
        return df.select(id_col, key, F.lit(None).cast("double").alias(out)).limit(0)
    edges = [float(e) for e in row["e"]]
    uniq = sorted(set(edges))
    # one row per distinct edge j: the edge, the next edge, and how many edges are below / not above it
    table = []
    for j, u in enumerate(uniq):
        nxt = uniq[j + 1] if j + 1 < len(uniq) else math.inf
        table.append((j + 1, u, nxt, float(sum(1 for e in edges if e < u)), float(sum(1 for e in edges if e <= u))))
    spark = df.sparkSession
    edge_df = spark.createDataFrame(table, "_b int, _u double, _u_next double, _lo double, _hi double")
    splits = [-math.inf] + uniq + [math.inf]
    base = df.select(id_col, key).withColumn("_v", F.col(key).cast("double"))
    base = Bucketizer(splits=splits, inputCol="_v", outputCol="_bd", handleInvalid="keep").transform(base)
    base = base.withColumn("_b", F.col("_bd").cast("int")).join(F.broadcast(edge_df), "_b", "left")
    v, k = F.col("_v"), float(grid)
    below = F.col("_b") == 0  # smaller than every edge
    on_edge = v == F.col("_u")
    f_lo_edge = F.when(F.col("_lo") == 0, 0.0).otherwise((F.col("_lo") - 0.5) / k)
    f_hi_edge = F.when(F.col("_hi") >= k + 1, 1.0).otherwise((F.col("_hi") - 0.5) / k)
    between = (F.col("_hi") - 1 + (v - F.col("_u")) / (F.col("_u_next") - F.col("_u"))) / k
    f_lo = F.when(below, 0.0).when(on_edge, f_lo_edge).otherwise(between)
    f_hi = F.when(below, 0.0).when(on_edge, f_hi_edge).otherwise(between)
    f_lo = F.least(F.greatest(f_lo, F.lit(0.0)), F.lit(1.0))
    f_hi = F.least(F.greatest(f_hi, F.lit(0.0)), F.lit(1.0))
    idx = F.lit(100.0) * (F.lit(1.0) - (f_lo + f_hi) / 2.0 + F.lit(0.5 / n))
    return base.select(id_col, key, idx.alias(out))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics, computed distributed.

    Only the handful of order statistics needed reach the driver.
    """
    return grouped_exact_quantiles(df.select(F.lit(0).alias("_g"), col), "_g", col, probs).get(0, [None] * len(probs))


def grouped_exact_quantiles(df: DataFrame, group: str, col: str, probs: Sequence[float]) -> dict[object, list[float]]:
    """Exact interpolated quantiles of ``col`` for each of a few groups (horizons, strata)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(group, col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_counts(counts, col, ["_c"], groups=[group])
    places = F.array(*[f(F.lit(float(p)) * (F.col("_c_total") - 1)) for p in probs for f in (F.floor, F.ceil)])
    held = F.exists(places, lambda at: (at >= F.col("_c_before")) & (at < F.col("_c_before") + F.col("_c")))
    found: dict[object, list] = {}
    for row in ranked.where(held).collect():
        found.setdefault(row[group], []).append(row)

    def value(rows: list, place: int) -> float:
        return next(float(r[col]) for r in rows if r["_c_before"] <= place < r["_c_before"] + r["_c"])

    out = {}
    for name, rows in found.items():
        at = [p * (rows[0]["_c_total"] - 1) for p in probs]
        ends = [(value(rows, math.floor(a)), value(rows, math.ceil(a))) for a in at]
        out[name] = [low + (a - math.floor(a)) * (high - low) for a, (low, high) in zip(at, ends)]
    return out


def grouped_medians(df: DataFrame, groups: Sequence[str], col: str, out: str = "median") -> DataFrame:
    """The exact median of the non-null values of ``col`` in each group; groups without any have no row.

    Works for any number of groups, however uneven: no task has to hold a whole group.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*groups, col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_counts(counts, col, ["_c"], groups=groups)
    middle = F.array(F.floor((F.col("_c_total") - 1) / 2), F.floor(F.col("_c_total") / 2))  # the same place twice in groups of odd size
    held = F.exists(middle, lambda at: (at >= F.col("_c_before")) & (at < F.col("_c_before") + F.col("_c")))
    return ranked.where(held).groupBy(*groups).agg(((F.min(col) + F.max(col)) / 2).alias(out))


def right_closed_bucket(value: Column, edges: Sequence[float]) -> Column:
    """Smallest k >= 1 with value <= edges[k]; the minimum falls in bucket 1."""
    expr = None
    for k in range(1, len(edges)):
        cond = value <= F.lit(edges[k])
        expr = F.when(cond, k) if expr is None else expr.when(cond, k)
    return expr


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank (a bounded top-k, no full sort)."""
    top = df.orderBy(*order).limit(n)
    win = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(win))


def unit_hash(col: Column, seed: int) -> Column:
    """A reproducible uniform number in [0, 1) from a key and a seed."""
    h = F.xxhash64(col, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


THREE_WAY = {"test": 0.15, "validation": 0.85 * 0.176, "train": 0.85 * (1 - 0.176)}


def split_of(position: Column, fractions: dict[str, float]) -> Column:
    """The split that a position in [0, 1) falls into; ``fractions`` names the splits in cut order."""
    *names, last = fractions
    expr, reached = F.lit(last), sum(fractions[name] for name in names)
    for name in reversed(names):
        expr = F.when(position < reached, name).otherwise(expr)
        reached -= fractions[name]
    return expr


def id_split(fractions: dict[str, float], seed: int = 42, id_col: str = "siren") -> Column:
    """'train', 'validation' or 'test' from nothing but the id and the seed, so no row has to be looked up or moved."""
    return split_of(unit_hash(F.col(id_col), seed), fractions)


def split_dataset(df: DataFrame, fractions: dict[str, float] | None = None, seed: int = 42,
                  stratify: str | None = None, id_col: str = "siren") -> DataFrame:
    """Assign each id to 'train', 'validation' or 'test', by default a fifth to 'test' and the rest to 'train'.

    Without strata this is ``id_split``. With ``stratify``, ids are ranked by the same hash inside each stratum and
    cut at exact quotas, so every split keeps the stratum shares.
    """
    fractions = fractions or {"test": 0.2, "train": 0.8}
    if not stratify:
        return df.select(id_col, id_split(fractions, seed, id_col).alias("split"))
    base = df.select(id_col, stratify, unit_hash(F.col(id_col), seed).alias("_u"))
    counts = base.groupBy(stratify, "_u").agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_counts(counts, "_u", ["_c"], groups=[stratify])
    place = (F.col("_c_before") + 0.5) / F.col("_c_total")
    return base.join(ranked, [stratify, "_u"]).select(id_col, split_of(place, fractions).alias("split"))
