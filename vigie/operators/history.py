"""Historical closure analytics over the companies table.

Every report is one or two aggregations. Windows without ``partitionBy`` only
ever run over already-aggregated tables whose size is bounded by a code domain
(departments, sectors, legal forms, bands, months, ages), never over company rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import is_mainland
from ..functions.numeric import count_where, round_half_even

DASH = " – "  # separator of a code and its label in display strings


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (broadcast on a constant key)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one").drop("_one")


def select_perimeter(df: DataFrame, department: str | None = None,
                     sector_codes: Sequence[str] | None = None, mainland_only: bool = False,
                     open_only: bool = False) -> Column:
    """The shared report filter as a boolean column."""
    cond = F.lit(True)
    if department is not None:
        cond = cond & (F.col("department") == F.lit(department))
    if sector_codes is not None:
        cond = cond & F.col("sector_code").isin(list(sector_codes))
    if mainland_only:
        cond = cond & is_mainland(F.col("department"))
    if open_only:
        cond = cond & (F.col("closed") == 0)
    return F.coalesce(cond, F.lit(False))


def _span(min_year: Column, max_year: Column) -> Column:
    return F.coalesce(max_year - min_year + 1, F.lit(1)).cast("int")


def closure_kpis(df: DataFrame, department: str | None = None, sector_codes: Sequence[str] | None = None,
                 mainland_only: bool = False) -> DataFrame:
    """Closures, annualised closure rate and mean age at closure for a perimeter."""
    sel = df.where(select_perimeter(df, department, sector_codes, mainland_only))
    closed = F.col("closed") == 1
    year = F.year("closed_on")
    agg = sel.agg(
        F.count(F.lit(1)).alias("companies"),
        count_where(closed).alias("closures"),
        _span(F.min(year), F.max(year)).alias("span"),
        F.avg(F.col("closed").cast("double")).alias("_mean_closed"),
        F.avg(F.when(closed, F.col("age"))).alias("_mean_age"),
    )
    return agg.select(
        "companies", "closures", "span",
        (F.lit(100.0) * F.col("_mean_closed") / F.col("span")).alias("annual_rate"),
        F.coalesce(F.col("_mean_age"), F.lit(0.0)).alias("mean_closure_age"),
    )


def age_distribution(df: DataFrame, max_age: int = 50) -> DataFrame:
    """Companies by half-even rounded age and status."""
    age_years = round_half_even(F.col("age")).cast("int")
    return (df.select(age_years.alias("age_years"), "closed")
            .where(F.col("age_years") <= max_age)
            .groupBy("age_years", "closed").agg(F.count(F.lit(1)).alias("companies")))


def closure_rate_by_age(df: DataFrame, max_age: int = 35) -> DataFrame:
    """Closures, observations and closure share by truncated age."""
    return (df.select(F.col("age").cast("int").alias("age_years"), "closed")
            .where((F.col("age_years") >= 0) & (F.col("age_years") <= max_age))
            .groupBy("age_years")
            .agg(count_where(F.col("closed") == 1).alias("closures"),
                 F.count(F.lit(1)).alias("observations"))
            .withColumn("rate", F.col("closures") / F.col("observations")))


def vulnerability_by_age(df: DataFrame, max_age: int = 49, department: str | None = None,
                         sector_codes: Sequence[str] | None = None, mainland_only: bool = False) -> DataFrame:
    """Closure flow per year against the open stock, by rounded age, with the first peak."""
    sel = df.where(select_perimeter(df, department, sector_codes, mainland_only))
    year = F.year("closed_on")
    span = sel.agg(_span(F.min(year), F.max(year)).alias("span"))
    by_age = (sel.select(round_half_even(F.col("age")).cast("int").alias("age_years"), "closed")
              .where((F.col("age_years") >= 0) & (F.col("age_years") <= max_age))
              .groupBy("age_years")
              .agg(count_where(F.col("closed") == 1).alias("_closed"),
                   count_where(F.col("closed") == 0).alias("stock")))
    out = attach_scalars(by_age, span)
    out = out.withColumn("flow", F.col("_closed") / F.col("span"))
    out = out.withColumn("risk", F.lit(100.0) * F.col("flow") / (F.col("stock") + F.col("flow")))
    win = Window.orderBy(F.col("risk").desc_nulls_last(), F.col("age_years"))
    out = out.withColumn("is_peak", F.row_number().over(win) == 1)
    phase = (F.when(F.col("age_years") < 7, "early").when(F.col("age_years") > 25, "end_of_cycle")
             .otherwise("maturity"))
    out = out.withColumn("phase", F.when(F.col("is_peak"), phase))
    return out.select("age_years", "flow", "stock", "risk", "is_peak", "phase")


def sector_hazard(df: DataFrame, sector_codes: Sequence[str] | None = None, min_exposed: int = 30,
                  max_age: int = 35) -> DataFrame:
    """Deaths at exactly age a over companies aged a or more, per sector and integer age.

    A company is exposed at integer a when age >= a, that is floor(age) >= a. One aggregation by
    (sector, floor(age)) therefore gives all counts; older companies than max_age share one
    floor, so a sector's list of counts has at most max_age + 2 entries.
    """
    base = df.where(F.col("sector_code").isNotNull() & (F.col("age") >= 0))
    if sector_codes is not None:
        base = base.where(F.col("sector_code").isin(list(sector_codes)))
    died = (F.col("age") == F.floor(F.col("age"))) & (F.col("closed") == 1)
    counts = (base.groupBy("sector_code", F.least(F.floor(F.col("age")), F.lit(max_age + 1)).cast("int").alias("a"))
              .agg(F.count(F.lit(1)).alias("n"), count_where(died).alias("deaths"))
              .groupBy("sector_code").agg(F.collect_list(F.struct("a", "n", "deaths")).alias("counts")))

    def total(field: str, where: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("counts", where), F.lit(0).cast("long"), lambda s, c: s + c[field])

    out = counts.withColumn("age_years", F.explode(F.sequence(F.lit(0), F.lit(max_age)))).select(
        "sector_code", "age_years", total("deaths", lambda c: c["a"] == F.col("age_years")).alias("deaths"),
        total("n", lambda c: c["a"] >= F.col("age_years")).alias("exposed"))
    return out.where(F.col("exposed") > min_exposed).withColumn("hazard", F.lit(100.0) * F.col("deaths") / F.col("exposed"))


def largest_groups(df: DataFrame, key: str, n: int, where: Column | None = None) -> DataFrame:
    """The ``n`` most frequent non-null keys (ties: smaller key), counted over ``where`` rows."""
    base = df.where(F.col(key).isNotNull())
    if where is not None:
        base = base.where(where)
    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    return counts.orderBy(F.col("_cnt").desc(), F.col(key)).limit(n)


def sector_age_rates(df: DataFrame, top_n: int = 5, max_age: float = 35) -> DataFrame:
    """Closure rate by sector and stored age, for the largest sectors."""
    top = largest_groups(df, "sector_code", top_n).select("sector_code")
    sel = df.join(F.broadcast(top), "sector_code", "left_semi").where(F.col("age") <= max_age)
    return (sel.groupBy("sector_code", "age")
            .agg(F.count(F.lit(1)).alias("companies"),
                 (F.lit(100.0) * F.avg(F.col("closed").cast("double"))).alias("rate_pct")))


def monthly_closures(df: DataFrame, start: str = "2023-01-01", end: str = "2025-09-01") -> DataFrame:
    """Closures per calendar month inside [start, end]; empty months are omitted."""
    d = F.col("closed_on")
    sel = df.where(d.isNotNull() & (d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))
    return sel.groupBy(F.trunc(d, "month").alias("month")).agg(F.count(F.lit(1)).alias("closures"))


def month_year_closures(df: DataFrame, from_year: int = 2023) -> DataFrame:
    """Zero-filled month-by-year grid of closures from ``from_year`` to the latest closure year."""
    d = F.col("closed_on")
    sel = df.where(d.isNotNull() & (F.year(d) >= from_year)).select(
        F.year(d).alias("year"), F.month(d).alias("month"))
    counts = sel.groupBy("year", "month").agg(F.count(F.lit(1)).alias("closures"))
    latest = sel.agg(F.max("year").alias("_last")).where(F.col("_last").isNotNull())
    grid = latest.select(F.explode(F.sequence(F.lit(from_year), F.col("_last"))).alias("year"))
    grid = grid.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = grid.join(counts, ["year", "month"], "left")
    return out.select("year", "month", F.coalesce(F.col("closures"), F.lit(0)).cast("long").alias("closures"))


def monthly_year_over_year(df: DataFrame, from_year: int = 2023) -> DataFrame:
    """Percent change of each month on the same month a year before, on the zero-filled grid."""
    grid = month_year_closures(df, from_year)
    win = Window.partitionBy("month").orderBy("year")
    prev = F.lag("closures").over(win)
    cur = F.col("closures")
    pct = (F.when(prev.isNull(), 0.0)
           .when((prev == 0) & (cur == 0), 0.0)
           .when(prev == 0, F.lit(float("inf")))
           .otherwise(F.lit(100.0) * (cur - prev) / prev))
    return grid.withColumn("pct_change", pct)


def annual_closure_totals(df: DataFrame, from_year: int = 2023) -> DataFrame:
    """Closures per year and percent change on the previous calendar year."""
    d = F.col("closed_on")
    per_year = (df.where(d.isNotNull() & (F.year(d) >= from_year))
                .groupBy(F.year(d).alias("year")).agg(F.count(F.lit(1)).alias("closures")))
    win = Window.orderBy("year")
    prev_year = F.lag("year").over(win)
    prev = F.lag("closures").over(win)
    pct = F.when(prev_year == F.col("year") - 1,
                 F.lit(100.0) * (F.col("closures") - prev) / prev)
    return per_year.withColumn("pct_change", pct)


def clean_lookup_labels(lookup: DataFrame) -> DataFrame:
    """One label per trimmed code from the raw nomenclature (smallest label on repeats)."""
    from ..functions.codes import strip_all
    rows = lookup.where(F.col("code").isNotNull() & ~F.col("code").contains("SECTION"))
    rows = rows.select(strip_all(F.col("code")).alias("code"), strip_all(F.col("label")).alias("label"))
    return rows.groupBy("code").agg(F.min("label").alias("label"))


def top_sectors_by_closures(df: DataFrame, lookup: DataFrame, n: int = 10) -> DataFrame:
    """Sectors with the most closures, with their label and display text."""
    top = largest_groups(df, "sector_code", n, F.col("closed") == 1)
    labels = clean_lookup_labels(lookup).withColumnRenamed("code", "sector_code")
    out = top.join(labels, "sector_code", "left")
    win = Window.orderBy(F.col("_cnt").desc(), F.col("sector_code"))
    return out.select(
        "sector_code", F.col("_cnt").alias("closures"), "label",
        F.concat(F.col("sector_code"), F.lit(DASH), F.col("label")).alias("display"),
        F.row_number().over(win).alias("rank"))


def latest_complete_year(df: DataFrame, today: dt.date) -> int:
    """Latest closure year, or the year before when the latest is the current year and
    the one before has closures; 2025 when there is no closure. One bounded aggregate."""
    row = df.where(F.col("closed_on").isNotNull()).agg(
        F.max(F.year("closed_on")).alias("last"),
        F.collect_set(F.year("closed_on")).alias("years")).collect()[0]
    last = row["last"]
    if last is None:
        return 2025
    if last == today.year and (last - 1) in set(row["years"]):
        return last - 1
    return int(last)


def sector_seasonality(df: DataFrame, n: int = 10, today: dt.date = dt.date(2026, 5, 11),
                       year: int | None = None) -> DataFrame:
    """Closures per month of one year for the sectors with the most closures of all time."""
    use_year = year if year is not None else latest_complete_year(df, today)
    top = largest_groups(df, "sector_code", n, F.col("closed") == 1).select("sector_code")
    d = F.col("closed_on")
    counts = (df.where(d.isNotNull() & (F.year(d) == use_year))
              .join(F.broadcast(top), "sector_code", "left_semi")
              .groupBy("sector_code", F.month(d).alias("month")).agg(F.count(F.lit(1)).alias("closures")))
    grid = top.select("sector_code", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = grid.join(counts, ["sector_code", "month"], "left")
    return out.select("sector_code", "month", F.lit(use_year).alias("year"),
                      F.coalesce(F.col("closures"), F.lit(0)).cast("long").alias("closures"))


def top_sectors_by_rate(df: DataFrame, min_size: int = 500, n: int = 10) -> DataFrame:
    """Highest closure rates among sectors with at least ``min_size`` companies."""
    per = (df.where(F.col("sector_code").isNotNull()).groupBy("sector_code")
           .agg(F.count(F.lit(1)).alias("companies"),
                (F.lit(100.0) * F.avg(F.col("closed").cast("double"))).alias("_rate"))
           .where(F.col("companies") >= min_size))
    top = per.orderBy(F.col("_rate").desc(), F.col("sector_code")).limit(n)
    win = Window.orderBy(F.col("_rate").desc(), F.col("sector_code"))
    return top.select("sector_code", "companies", round_half_even(F.col("_rate"), 1).alias("rate_pct"),
                      F.row_number().over(win).alias("rank"))


def sector_deterioration(df: DataFrame, base: int = 2023, current: int = 2024, min_size: int = 500,
                         n: int = 10) -> DataFrame:
    """Change in closures between two years, in points of each sector's company count."""
    y = F.year("closed_on")
    per = (df.where(F.col("sector_code").isNotNull()).groupBy("sector_code")
           .agg(F.count(F.lit(1)).alias("companies"),
                count_where(y == base).alias("base_closures"),
                count_where(y == current).alias("current_closures"))
           .where(F.col("companies") >= min_size))
    raw = F.lit(100.0) * (F.col("current_closures") - F.col("base_closures")) / F.col("companies")
    per = per.withColumns({"_raw": raw, "change_pts": round_half_even(raw, 2)})
    top = per.orderBy(F.col("change_pts").desc(), F.col("_raw").desc(), F.col("sector_code")).limit(n)
    return top.select("sector_code", "companies", "base_closures", "current_closures", "change_pts")


def _panels(df: DataFrame, key: str) -> DataFrame:
    """Counts per (panel, key) for the 'total', 'closed' and 'open' panels, in one aggregation."""
    per = df.groupBy(key, "closed").agg(F.count(F.lit(1)).alias("_n"))
    panel = F.explode(F.array(F.lit("total"),
                              F.when(F.col("closed") == 1, "closed").when(F.col("closed") == 0, "open")))
    exploded = per.select(key, "_n", panel.alias("panel")).where(F.col("panel").isNotNull())
    return exploded.groupBy("panel", key).agg(F.sum("_n").alias("companies"))


def legal_form_mix(df: DataFrame) -> DataFrame:
    """Legal form counts and shares per panel, with the dominant form among closures."""
    per = _panels(df, "legal_form")
    tot = Window.partitionBy("panel")
    per = per.withColumn("share_pct", F.lit(100.0) * F.col("companies") / F.sum("companies").over(tot))
    rank = F.row_number().over(Window.partitionBy("panel").orderBy(F.col("companies").desc(), "legal_form"))
    per = per.withColumn("dominant", (F.col("panel") == "closed") & (rank == 1))
    return per.select("panel", "legal_form", "companies", "share_pct", "dominant")


PANELS = ("total", "closed", "open")


def headcount_mix(df: DataFrame) -> DataFrame:
    """Band counts and shares per panel over all twelve bands, zero-filled."""
    per = _panels(df, "headcount_band")
    spark = df.sparkSession
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in PANELS])).alias("panel"))
    grid = grid.select("panel", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("headcount_band"))
    out = grid.join(per, ["panel", "headcount_band"], "left").withColumn(
        "companies", F.coalesce(F.col("companies"), F.lit(0)).cast("long"))
    tot = F.sum("companies").over(Window.partitionBy("panel"))
    out = out.withColumn("share_pct", F.when(tot > 0, F.lit(100.0) * F.col("companies") / tot).otherwise(0.0))
    small = F.sum(F.when(F.col("headcount_band") <= 1, F.col("share_pct")).otherwise(0.0)).over(
        Window.partitionBy("panel"))
    return out.withColumn("small_share_pct", small).select(
        "panel", "headcount_band", "companies", "share_pct", "small_share_pct")


def closure_rate_by_headcount(df: DataFrame) -> DataFrame:
    per = df.groupBy("headcount_band").agg(F.count(F.lit(1)).alias("total"),
                                           count_where(F.col("closed") == 1).alias("closed"))
    return per.withColumn("pct", round_half_even(F.lit(100.0) * F.col("closed") / F.col("total"), 2))


def social_economy_resilience(df: DataFrame) -> DataFrame:
    per = df.groupBy("is_ess").agg(F.count(F.lit(1)).alias("companies"),
                                   F.avg(F.col("closed").cast("double")).alias("_m"))
    return per.select("is_ess", "companies",
                      round_half_even(F.lit(100.0) * (F.lit(1.0) - F.col("_m")), 2).alias("survival_pct"))


def department_closure_rate(df: DataFrame) -> DataFrame:
    """Annualised closure rate per department, the company-weighted national rate and p5/p95."""
    y = F.year("closed_on")
    per = (df.where(F.col("department").isNotNull()).groupBy("department")
           .agg(F.count(F.lit(1)).alias("companies"),
                count_where(F.col("closed") == 1).alias("closures"),
                F.sum(F.col("closed").cast("double")).alias("_sum_closed"),
                F.min(y).alias("_y0"), F.max(y).alias("_y1")))
    whole = Window.partitionBy()
    span = _span(F.min("_y0").over(whole), F.max("_y1").over(whole))
    per = per.withColumn("_span", span)
    per = per.withColumn("rate", round_half_even(
        F.lit(100.0) * F.col("_sum_closed") / F.col("companies") / F.col("_span"), 2))
    national = F.lit(100.0) * F.sum("_sum_closed").over(whole) / F.sum("companies").over(whole) / F.col("_span")
    per = per.withColumn("national", national).withColumn("gap", F.col("rate") - F.col("national"))
    per = per.withColumn("p5", F.percentile(F.col("rate"), F.lit(0.05)).over(whole))
    per = per.withColumn("p95", F.percentile(F.col("rate"), F.lit(0.95)).over(whole))
    return per.select("department", "companies", "closures", "rate", "national", "gap", "p5", "p95")


def department_leaders(rates: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest ('worst') and lowest ('best') mainland department rates."""
    main = rates.where(is_mainland(F.col("department")))
    worst = main.orderBy(F.col("rate").desc(), "department").limit(n).withColumn("side", F.lit("worst"))
    best = main.orderBy(F.col("rate").asc(), "department").limit(n).withColumn("side", F.lit("best"))
    w_rank = F.row_number().over(Window.orderBy(F.col("rate").desc(), "department"))
    b_rank = F.row_number().over(Window.orderBy(F.col("rate").asc(), "department"))
    cols = ["side", "rank", "department", "rate", "gap"]
    return worst.withColumn("rank", w_rank).select(*cols).unionByName(
        best.withColumn("rank", b_rank).select(*cols))


def department_maturity(df: DataFrame, years: float = 10) -> DataFrame:
    per = (df.where((F.col("closed") == 0) & F.col("department").isNotNull()).groupBy("department")
           .agg(F.count(F.lit(1)).alias("open_companies"),
                F.avg((F.col("age") > years).cast("double")).alias("_share")))
    per = per.withColumn("mature_pct", round_half_even(F.lit(100.0) * F.col("_share"), 2))
    return per.withColumn("national", F.avg("mature_pct").over(Window.partitionBy())).select(
        "department", "open_companies", "mature_pct", "national")


def department_longevity(df: DataFrame) -> DataFrame:
    per = (df.where((F.col("closed") == 1) & F.col("department").isNotNull()).groupBy("department")
           .agg(F.count(F.lit(1)).alias("closures"), F.avg("age").alias("mean_closure_age")))
    return per.withColumn("national", F.avg("mean_closure_age").over(Window.partitionBy()))


def longevity_deciles(df: DataFrame) -> DataFrame:
    """Decile of each department's mean age at closure, on right-closed interpolated edges."""
    lon = department_longevity(df)
    probs = F.array(*[F.lit(k / 10) for k in range(11)])
    lon = lon.withColumn("_edges", F.percentile(F.col("mean_closure_age"), probs).over(Window.partitionBy()))
    upper = F.slice(F.col("_edges"), 2, 10)
    decile = F.size(F.filter(upper, lambda e: e < F.col("mean_closure_age"))) + 1
    return lon.select("department", "mean_closure_age", F.least(decile, F.lit(10)).cast("int").alias("decile"))


def large_employers(df: DataFrame, min_band: int = 10) -> DataFrame:
    large = F.col("headcount_band") >= min_band
    open_ = F.col("closed") == 0
    return (df.where(F.col("department").isNotNull()).groupBy("department")
            .agg(F.count(F.lit(1)).alias("companies"), count_where(large).alias("large"),
                 count_where(large & open_).alias("large_open"), count_where(open_).alias("open_companies")))


def department_scorecard(df: DataFrame, mature_years: float = 10, large_band: int = 10) -> DataFrame:
    """Raw closure rate of every department beside the plain mean of all, its lasting companies and large employers."""
    open_ = F.col("closed") == 0
    per = df.groupBy("department").agg(
        F.count(F.lit(1)).alias("companies"),
        round_half_even(F.lit(100.0) * F.avg("closed"), 2).alias("closure_pct"),
        count_where(open_).alias("open_companies"),
        round_half_even(F.lit(100.0) * F.avg(F.when(open_, (F.col("age") > mature_years).cast("int"))), 2).alias("mature_pct"),
        count_where(open_ & (F.col("headcount_band") >= large_band)).alias("large_open"))
    national = F.avg("closure_pct").over(Window.partitionBy())  # one row for each department
    return per.withColumn("national_closure_pct", national).select(
        "department", "companies", "closure_pct", "national_closure_pct",
        (F.col("closure_pct") - F.col("national_closure_pct")).alias("gap"), "open_companies", "mature_pct", "large_open")


def department_benchmark(df: DataFrame, department: str = "75") -> DataFrame:
    """One department's closure percent and lifespan beside the plain means of departments."""
    per = (df.where(F.col("department").isNotNull()).groupBy("department")
           .agg((F.lit(100.0) * F.avg(F.col("closed").cast("double"))).alias("_pct"),
                F.avg(F.when(F.col("closed") == 1, F.col("age"))).alias("_life")))
    whole = Window.partitionBy()
    per = per.withColumns({"_npct": F.avg("_pct").over(whole), "_nlife": F.avg("_life").over(whole)})
    return per.where(F.col("department") == department).select(
        "department",
        round_half_even(F.col("_pct"), 2).alias("closure_pct"),
        round_half_even(F.col("_life"), 1).alias("lifespan"),
        round_half_even(F.col("_npct"), 2).alias("national_closure_pct"),
        round_half_even(F.col("_nlife"), 1).alias("national_lifespan"))


def local_summary(df: DataFrame, department: str = "75", sector_code: str | None = None) -> DataFrame:
    """Count, annualised rate (span from the whole table) and mean closure age of a selection.

    One pass: the whole-table span and the selection figures are conditional
    aggregates of the same scan.
    """
    sel = select_perimeter(df, department, [sector_code] if sector_code is not None else None)
    y = F.year("closed_on")
    closed = F.col("closed") == 1
    agg = df.agg(
        count_where(sel).alias("companies"),
        F.avg(F.when(sel, F.col("closed").cast("double"))).alias("_m"),
        F.avg(F.when(sel & closed, F.col("age"))).alias("_age"),
        _span(F.min(y), F.max(y)).alias("_span"),
    )
    return agg.select("companies",
                      (F.lit(100.0) * F.col("_m") / F.col("_span")).alias("annual_rate"),
                      F.coalesce(F.col("_age"), F.lit(0.0)).alias("mean_closure_age"))


def local_points(df: DataFrame, department: str = "75", sector_code: str | None = None) -> DataFrame:
    sel = select_perimeter(df, department, [sector_code] if sector_code is not None else None)
    return df.where(sel).select(
        "siren", "name", "latitude", "longitude", "closed",
        round_half_even(F.col("age")).cast("int").alias("age_years"),
        F.coalesce(F.col("headcount_band"), F.lit(1)).cast("int").alias("headcount_band"))


def department_target_encoding(df: DataFrame, key: str = "department") -> DataFrame:
    """Mean of ``closed`` per department, the model's department-risk feature."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("companies"),
                               F.avg(F.col("closed").cast("double")).alias("closure_rate"))


def check_status_dates(df: DataFrame) -> DataFrame:
    open_ = F.col("closed") == 0
    no_date = F.col("closed_on").isNull()
    agg = df.agg(count_where(open_).alias("open_companies"), count_where(no_date).alias("null_closure_dates"),
                 count_where(open_ & ~no_date).alias("open_with_date"),
                 count_where((F.col("closed") == 1) & no_date).alias("closed_without_date"))
    return agg.select("open_companies", "null_closure_dates",
                      (F.col("open_companies") == F.col("null_closure_dates")).alias("consistent"),
                      "open_with_date", "closed_without_date")


def sector_life_table(companies: DataFrame, last_year: int = 35) -> DataFrame:
    """Product-limit survival of every sector at each whole year of age that one of its companies reached.

    ``companies`` holds one row per company. Closed ones ended at their age, open ones are only known to have reached it.
    """
    by_age = companies.where(F.col("age") > 0).groupBy("sector_code", "age").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("closed").cast("long")).alias("d"))
    reached = Window.partitionBy("sector_code").orderBy(F.col("age").desc())  # one row for each distinct age
    by_age = by_age.withColumn("stay", 1 - F.col("d") / F.sum("n").over(reached))
    years = by_age.groupBy("sector_code", F.ceil("age").cast("int").alias("year")).agg(
        F.sum("n").alias("n"), F.sum("d").alias("d"), F.product("stay").alias("stay"),
        F.sum(F.when(F.col("age") == F.ceil("age"), F.col("n")).otherwise(0)).alias("at_birthday"))
    span = by_age.groupBy("sector_code").agg(F.sum("n").alias("total"), F.least(F.floor(F.max("age")).cast("int"), F.lit(last_year)).alias("last"))
    grid = span.where("last >= 1").select("sector_code", "total", F.explode(F.sequence(F.lit(1), "last")).alias("year"))
    so_far = Window.partitionBy("sector_code").orderBy("year")
    rows = grid.join(years, ["sector_code", "year"], "left").fillna({"n": 0, "d": 0, "stay": 1.0, "at_birthday": 0})
    return rows.select("sector_code", "year", (F.col("total") - F.sum("n").over(so_far) + F.col("at_birthday")).alias("at_risk"),
                       F.col("d").alias("closures"), (F.lit(100.0) * F.product("stay").over(so_far)).alias("survival_pct"))
