"""Analytics over the master predictions table (scored portfolio).

Inputs are master rows (see ``scoring.build_master``); callers choose the
perimeter. Aggregations group by department or sector, both bounded code
domains, so windows over their results stay small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import risk as R
from ..functions.codes import LEGAL_FORM_SAS, is_mainland
from ..functions.numeric import count_where, round_half_even
from .history import attach_scalars
from .ranking import exact_quantiles, grouped_exact_quantiles, right_closed_bucket

HORIZONS = (1, 2, 3)


def _prob(h: int):
    return F.col(f"prob_{h}y")


def fragility_projection(master: DataFrame, horizon: int = 3, threshold: float = 10) -> DataFrame:
    """Per mainland department: share fragile at the horizon, newly fragile volume and index."""
    rows = master.where((F.col("closed") == 0) & is_mainland(F.col("department")))
    frag_h = _prob(horizon) > threshold
    frag_1 = _prob(1) > threshold
    volume = count_where(frag_1) if horizon == 1 else count_where(frag_h & ~frag_1)
    per = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("companies"),
        (F.lit(100.0) * F.avg(frag_h.cast("double"))).alias("pct_fragile"),
        volume.alias("volume"))
    whole = Window.partitionBy()
    mean = F.avg("pct_fragile").over(whole)
    per = per.withColumn("fragility_index", F.when(mean == 0, 100.0).otherwise(
        F.lit(100.0) * F.col("pct_fragile") / mean))
    return per.withColumn("total_volume", F.sum("volume").over(whole))


def fragile_sectors(master: DataFrame, horizon: int = 3, threshold: float = 10, n: int = 5) -> DataFrame:
    rows = master.where((F.col("closed") == 0) & is_mainland(F.col("department")))
    per = rows.groupBy("sector_code").agg(
        F.count(F.lit(1)).alias("companies"),
        (F.lit(100.0) * F.avg((_prob(horizon) > threshold).cast("double"))).alias("pct_fragile"))
    top = per.orderBy(F.col("pct_fragile").desc(), "sector_code").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("pct_fragile").desc(), "sector_code")))


def segment_summary(master: DataFrame) -> DataFrame:
    """Size, mean age and share of each 3-year band among open companies."""
    rows = master.where(F.col("closed") == 0).withColumn("band", R.three_year_band(_prob(3)))
    per = rows.groupBy("band").agg(F.count(F.lit(1)).alias("companies"), F.avg("age").alias("mean_age"))
    return per.withColumn("pct", F.lit(100.0) * F.col("companies") / F.sum("companies").over(Window.partitionBy()))


PROFILE_FEATURES = ("headcount_band", "is_ess", "age", "cj_5710")


def profile_contrast(master: DataFrame, high: float = 90, low: float = 75) -> DataFrame:
    """Mean feature values of open companies with 3-year risk above ``high`` and below ``low``."""
    rows = master.where(F.col("closed") == 0).withColumn(
        "cj_5710", (F.col("legal_form") == LEGAL_FORM_SAS).cast("int"))
    hi = _prob(3) > high
    lo = _prob(3) < low
    aggs = []
    for f in PROFILE_FEATURES:
        aggs += [F.avg(F.when(hi, F.col(f).cast("double"))).alias(f"h_{f}"),
                 F.avg(F.when(lo, F.col(f).cast("double"))).alias(f"l_{f}")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{f}', h_{f}, l_{f}" for f in PROFILE_FEATURES)
    long = wide.selectExpr(f"stack({len(PROFILE_FEATURES)}, {stack}) as (feature, mean_high, mean_low)")
    return long.withColumn("difference", F.col("mean_high") - F.col("mean_low"))


def critical_sectors(master: DataFrame, n: int = 5, status: str = R.STATUS_CRITICAL) -> DataFrame:
    per = master.where(F.col("status") == status).groupBy("sector_code").agg(F.count(F.lit(1)).alias("companies"))
    top = per.orderBy(F.col("companies").desc(), "sector_code").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("companies").desc(), "sector_code")))


STATUS_COLUMNS = (("pct_sain", R.STATUS_HEALTHY), ("pct_observation", R.STATUS_OBSERVATION),
                  ("pct_vigilance", R.STATUS_VIGILANCE), ("pct_critique", R.STATUS_CRITICAL),
                  ("pct_closed", R.STATUS_CLOSED))


def department_alert_rate(master: DataFrame) -> DataFrame:
    """Status mix per department; alert rate = critical + vigilance shares."""
    aggs = [F.count(F.lit(1)).alias("companies")]
    aggs += [(F.lit(100.0) * F.avg((F.col("status") == s).cast("double"))).alias(name) for name, s in STATUS_COLUMNS]
    per = master.groupBy("department").agg(*aggs)
    return per.withColumn("alert_rate", F.col("pct_critique") + F.col("pct_vigilance"))


def horizon_summary(master: DataFrame) -> DataFrame:
    """Distribution of risk per horizon and the mean and total increase between horizons.

    Moments come from one aggregate; exact quartiles come from the distributed
    order-statistic search of ``exact_quantiles``.
    """
    aggs = []
    for h in HORIZONS:
        p = _prob(h)
        aggs += [F.count(p).alias(f"count_{h}"), F.avg(p).alias(f"mean_{h}"), F.stddev_samp(p).alias(f"std_{h}"),
                 F.min(p).alias(f"min_{h}"), F.max(p).alias(f"max_{h}")]
        if h > 1:
            inc = p - _prob(h - 1)
            aggs += [F.avg(inc).alias(f"minc_{h}"), F.sum(inc).alias(f"tinc_{h}")]
    wide = master.agg(*aggs)
    long = None
    for h in HORIZONS:
        part = master.select(F.lit(h).alias("horizon"), _prob(h).alias("p"))
        long = part if long is None else long.unionByName(part)
    quartiles = grouped_exact_quantiles(long, "horizon", "p", [0.25, 0.5, 0.75])
    rows = [(h, *quartiles.get(h, [None, None, None])) for h in HORIZONS]
    spark = master.sparkSession
    quart = spark.createDataFrame(rows, "horizon int, q25 double, median double, q75 double")
    parts = []
    for h in HORIZONS:
        inc_m = F.col(f"minc_{h}") if h > 1 else F.lit(None).cast("double")
        inc_t = F.col(f"tinc_{h}") if h > 1 else F.lit(None).cast("double")
        parts.append(wide.select(F.lit(h).alias("horizon"), F.col(f"count_{h}").alias("count"),
                                 F.col(f"mean_{h}").alias("mean"), F.col(f"std_{h}").alias("std"),
                                 F.col(f"min_{h}").alias("min"), F.col(f"max_{h}").alias("max"),
                                 inc_m.alias("mean_increase"), inc_t.alias("total_increase")))
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = long.join(F.broadcast(quart), "horizon")
    return out.select("horizon", "count", "mean", "std", "min", "q25", "median", "q75", "max",
                      "mean_increase", "total_increase")


def department_drift(master: DataFrame) -> DataFrame:
    per = master.groupBy("department").agg(*[F.avg(_prob(h)).alias(f"mean_{h}y") for h in HORIZONS])
    per = per.withColumn("drift", F.col("mean_3y") - F.col("mean_1y"))
    whole = Window.partitionBy()
    per = per.withColumn("rank", F.row_number().over(Window.orderBy(F.col("drift").desc(), "department")))
    return per.withColumn("rising", F.sum((F.col("drift") > 0).cast("long")).over(whole))


def threshold_exceedance(master: DataFrame, threshold: float = 10) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")] + [count_where(_prob(h) > threshold).alias(f"a{h}") for h in HORIZONS]
    wide = master.agg(*aggs)
    long = wide.selectExpr("_rows", "stack(3, 1, a1, 2, a2, 3, a3) as (horizon, above)")
    return long.select(F.col("horizon").cast("int"), F.col("above").cast("long"),
                       (F.lit(100.0) * F.col("above") / F.col("_rows")).alias("pct"))


def transition_matrix(master: DataFrame) -> DataFrame:
    """Row-normalised counts of 1-year class against 3-year class."""
    c1 = R.interval_bands(_prob(1), R.TRANSITION_BANDS)
    c3 = R.interval_bands(_prob(3), R.TRANSITION_BANDS)
    rows = master.select(c1.alias("class_1y"), c3.alias("class_3y")).where(
        F.col("class_1y").isNotNull() & F.col("class_3y").isNotNull())
    per = rows.groupBy("class_1y", "class_3y").agg(F.count(F.lit(1)).alias("companies"))
    tot = F.sum("companies").over(Window.partitionBy("class_1y"))
    return per.withColumn("pct", round_half_even(F.lit(100.0) * F.col("companies") / tot, 2))


def risk_acceleration(master: DataFrame, threshold: float = 10, n: int = 10) -> DataFrame:
    per = master.groupBy("department").agg(
        (F.lit(100.0) * (F.avg((_prob(3) > threshold).cast("double"))
                         - F.avg((_prob(1) > threshold).cast("double")))).alias("acceleration"))
    top = per.orderBy(F.col("acceleration").desc(), "department").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("acceleration").desc(), "department")))


def compare_departments(master: DataFrame, departments: Sequence[str] = ("21", "13"),
                        threshold: float = 10) -> DataFrame:
    rows = master.where(F.col("department").isin(list(departments)))
    per = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("companies"), F.avg(_prob(1)).alias("mean_1y"), F.avg(_prob(3)).alias("mean_3y"),
        (count_where(_prob(3) > threshold) - count_where(_prob(1) > threshold)).alias("newly_above"))
    return per.withColumn("difference", F.col("mean_3y") - F.col("mean_1y")).select(
        "department", "companies", "mean_1y", "mean_3y", "difference", "newly_above")


def risk_histogram(master: DataFrame, bins: int = 30, by: str | None = None) -> DataFrame:
    """Equal-width bins over [0, 100] per horizon (and group); the last bin holds 100."""
    width = 100.0 / bins
    group = F.coalesce(F.col(by).cast("string"), F.lit("")) if by else F.lit("")
    parts = []
    for h in HORIZONS:
        v = _prob(h)
        b = F.least(F.floor(v / F.lit(width)) + 1, F.lit(bins)).cast("int")
        parts.append(master.where(v.isNotNull() & (v >= 0) & (v <= 100))
                     .select(F.lit(h).alias("horizon"), group.alias("group"), b.alias("bin")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per = rows.groupBy("horizon", "group", "bin").agg(F.count(F.lit(1)).alias("companies"))
    return per.select("horizon", "group", "bin",
                      ((F.col("bin") - 1) * F.lit(width)).alias("lower"),
                      (F.col("bin") * F.lit(width)).alias("upper"), "companies")


def risk_density(master: DataFrame, horizons: Sequence[int] = (1, 3), grid_max: int = 100) -> DataFrame:
    """Gaussian kernel density on the grid 0..grid_max with Scott's bandwidth.

    Values are first counted per distinct value (map-side combined), then each
    distinct value is spread over the fixed grid; the work is grid size times
    distinct values, and the grid is a parameter, not data.
    """
    parts = []
    for h in horizons:
        v = _prob(h)
        stats = master.agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_sd"))
        bw = F.lit(1.06) * F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
        counts = master.where(v.isNotNull()).groupBy(v.alias("x")).agg(F.count(F.lit(1)).alias("_c"))
        spread = counts.select("x", "_c", F.explode(F.sequence(F.lit(0), F.lit(grid_max))).alias("g"))
        spread = attach_scalars(spread, stats.withColumn("_h", bw))
        z = (F.col("g") - F.col("x")) / F.col("_h")
        kern = F.col("_c") * F.exp(-(z * z) / 2.0) / (F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
        per = spread.groupBy("g").agg(F.sum(kern).alias("_s"), F.first("_n").alias("_n"), F.first("_h").alias("_h"))
        dens = F.when((F.col("_h") > 0) & (F.col("_n") >= 2), F.col("_s") / F.col("_n"))
        parts.append(per.select(F.lit(h).alias("horizon"), F.col("g").cast("double").alias("grid"),
                                dens.alias("density")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mature_critical(master: DataFrame, min_age: float = 10) -> DataFrame:
    rows = master.where((F.col("status") == R.STATUS_CRITICAL) & (F.col("age") > min_age)).select(
        "siren", "name", "department", "sector_code", "age", "prob_3y")
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return attach_scalars(rows, total)


def riskiest_companies(master: DataFrame, n: int = 10) -> DataFrame:
    rows = master.where(F.col("closed") == 0).select("siren", "name", "department", "sector_code", "age", "prob_3y")
    hi_order = [F.col("prob_3y").desc(), F.col("siren")]
    lo_order = [F.col("prob_3y").asc(), F.col("siren")]
    hi = rows.orderBy(*hi_order).limit(n).withColumn("side", F.lit("riskiest")).withColumn(
        "rank", F.row_number().over(Window.orderBy(*hi_order)))
    lo = rows.orderBy(*lo_order).limit(n).withColumn("side", F.lit("safest")).withColumn(
        "rank", F.row_number().over(Window.orderBy(*lo_order)))
    cols = ["side", "rank", "siren", "name", "department", "sector_code", "age", "prob_3y"]
    return hi.select(*cols).unionByName(lo.select(*cols))


def top_sectors_per_department(master: DataFrame, n: int = 3) -> DataFrame:
    per = master.groupBy("department", "sector_code").agg(
        F.count(F.lit(1)).alias("companies"), F.avg(_prob(3)).alias("mean_3y"))
    win = Window.partitionBy("department").orderBy(F.col("mean_3y").desc(), "sector_code")
    per = per.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= n)
    return per.select("department", "rank", "sector_code", "companies", "mean_3y")


def risk_quintile_departments(master: DataFrame, dept_rates: DataFrame) -> DataFrame:
    """Mean department closure rate per quintile of open companies' 3-year risk."""
    rows = master.where(F.col("closed") == 0).join(
        F.broadcast(dept_rates.select("department", F.col("closure_rate").alias("dept_rate"))), "department", "left")
    edges = exact_quantiles(rows, "prob_3y", [k / 5 for k in range(6)])
    if edges[0] is None:
        return rows.select(F.lit(None).cast("int").alias("quintile"), F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("companies"),
                           F.lit(None).cast("double").alias("mean_dept_rate")).limit(0)
    q = right_closed_bucket(F.col("prob_3y"), edges)
    per = rows.withColumn("quintile", q).where(F.col("quintile").isNotNull()).groupBy("quintile").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("dept_rate").alias("mean_dept_rate"))
    lower = F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("quintile"))
    upper = F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("quintile") + 1)
    return per.select(F.col("quintile").cast("int"), lower.alias("lower"), upper.alias("upper"),
                      "companies", "mean_dept_rate")


def sector_alert_summary(alerts: DataFrame, min_size: int = 100) -> DataFrame:
    per = alerts.groupBy("sector_code").agg(
        F.count(F.lit(1)).alias("volume"),
        *[(F.lit(100.0) * F.avg(F.col(f"alert_{h}y").cast("double"))).alias(f"alert_{h}y_pct") for h in HORIZONS])
    per = per.where(F.col("volume") > min_size)
    return per.withColumn("fragility", (F.col("alert_1y_pct") + F.col("alert_2y_pct") + F.col("alert_3y_pct")) / 3.0)


def risk_calibration_by_band(scored: DataFrame) -> DataFrame:
    """Predicted 3-year risk against observed closure share per expert band, closed rows included."""
    from .scoring import with_horizon_risks
    rows = with_horizon_risks(scored).withColumn("status", R.expert_status(F.col("prob_2y")))
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("prob_3y").alias("mean_prob_3y"),
        (F.lit(100.0) * F.avg(F.col("closed").cast("double"))).alias("closed_share"),
        F.avg("age").alias("mean_age"))
