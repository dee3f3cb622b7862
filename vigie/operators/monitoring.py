"""How scores move between scorings: status changes per company and drift per week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import risk as R
from .relational import dedup_companies, top_per_key


def distinct_scorings(scores: DataFrame) -> DataFrame:
    """One row per company and time of scoring; repeated deliveries of a score count once."""
    once = scores.groupBy("siren", "scored_at").agg(F.min(F.struct("mu", "sigma")).alias("_s"))
    return once.select("siren", "scored_at", "_s.mu", "_s.sigma")


def status_changes(companies: DataFrame, scores: DataFrame) -> DataFrame:
    """Open companies whose status differs between their two latest scorings, with both statuses and 2-year risks.

    Failed scorings (null ``mu``) are ignored. ``worse`` says whether the risk rose.
    """
    latest = top_per_key(distinct_scorings(scores.where(F.col("mu").isNotNull())), ["siren"], [F.col("scored_at").desc()], 2)
    risk = R.horizon_risk(F.col("mu"), F.col("sigma"), 2.0)
    pairs = latest.select("siren", F.struct("scored_at", risk.alias("risk"), R.expert_status(risk).alias("status")).alias("_s")).groupBy("siren").agg(
        F.min("_s").alias("old"), F.max("_s").alias("new"))  # a company scored once has the same status twice
    changed = pairs.where(F.col("old.status") != F.col("new.status"))
    still_open = dedup_companies(companies, ["closed"]).where(F.col("closed") == 0).select("siren")
    return changed.join(still_open, "siren").select(
        "siren", F.col("old.scored_at").alias("previous_scored_at"), F.col("new.scored_at").alias("scored_at"),
        F.col("old.status").alias("previous_status"), F.col("new.status").alias("status"),
        F.col("old.risk").alias("previous_prob_2y"), F.col("new.risk").alias("prob_2y"),
        (F.col("new.risk") > F.col("old.risk")).alias("worse"))


def monday(time: Column) -> Column:
    """The Monday, in UTC, of the week that holds ``time``, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def model_drift(scores: DataFrame) -> DataFrame:
    """Per scoring week: scores, failures, the mean 3-year risk, and how far rescored companies moved.

    A score is compared with the company's latest earlier one that did not fail, however long ago.
    """
    history = distinct_scorings(scores).withColumn("risk", R.horizon_risk(F.col("mu"), F.col("sigma"), 3.0))
    earlier = Window.partitionBy("siren").orderBy("scored_at").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("risk") - F.last("risk", ignorenulls=True).over(earlier)
    return history.select(monday(F.col("scored_at")).alias("week"), "risk", change.alias("change")).groupBy("week").agg(
        F.count(F.lit(1)).alias("scores"), F.count_if(F.col("risk").isNull()).alias("failed"), F.avg("risk").alias("mean_prob_3y"),
        F.count("change").alias("rescored"), F.avg("change").alias("mean_change"))


#: Fewest employees in each headcount band, from band 0.
FEWEST_STAFF = [0, 1, 3, 6, 10, 20, 50, 100, 200, 250, 500, 1000]


def jobs_at_risk(scored: DataFrame) -> DataFrame:
    """Expected closures within one and three years, and the jobs behind them, by department and sector.

    The chance to close is the one that remains at the age a company has reached. Subtotals have null in place of
    the department, the sector or both. A company without department or sector counts only in totals over it.
    """
    def survival(age: Column) -> Column:
        z = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), (F.ln(age) - F.col("mu")) / F.col("sigma")))
        return F.when(age <= 0, 1.0).otherwise(1 / (1 + F.exp(z)))

    age = F.col("age")
    staff = F.coalesce(F.get(F.array(*map(F.lit, FEWEST_STAFF)), F.col("headcount_band")), F.lit(0))
    chances = scored.where("closed = 0").select("department", "sector_code", staff.cast("long").alias("staff"),
                                                *[(1 - survival(age + years) / survival(age)).alias(f"p_{years}") for years in (1, 3)])
    totals = chances.cube("department", "sector_code").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("p_1").alias("closures_1y"), F.sum("p_3").alias("closures_3y"),
        F.sum("staff").alias("jobs"), F.sum(F.col("staff") * F.col("p_3")).alias("jobs_at_risk_3y"),
        *[F.grouping(key).alias(f"all_{key}") for key in ("department", "sector_code")])
    named = [F.col(key).isNotNull() | (F.col(f"all_{key}") == 1) for key in ("department", "sector_code")]
    return totals.where(named[0] & named[1]).drop("all_department", "all_sector_code")
