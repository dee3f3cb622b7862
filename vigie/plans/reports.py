"""Named historical and territorial reports over the companies table.

Each function takes a session and the folder holding the tables and returns a
DataFrame; parameters are keyword arguments with the report defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..operators import relational as J
from ..tables import companies, read_table

_CORE = ["siren", "closed", "closed_on", "age", "department", "sector_code"]


def closure_kpis(spark: SparkSession, data_dir: str, department: str | None = None,
                 sector_codes: Sequence[str] | None = None, mainland_only: bool = False) -> DataFrame:
    df = companies(spark, data_dir, ["closed", "closed_on", "age", "department", "sector_code"])
    return H.closure_kpis(df, department, sector_codes, mainland_only)


def age_distribution(spark: SparkSession, data_dir: str, max_age: int = 50) -> DataFrame:
    return H.age_distribution(companies(spark, data_dir, ["age", "closed"]), max_age)


def closure_rate_by_age(spark: SparkSession, data_dir: str, max_age: int = 35) -> DataFrame:
    return H.closure_rate_by_age(companies(spark, data_dir, ["age", "closed"]), max_age)


def vulnerability_by_age(spark: SparkSession, data_dir: str, max_age: int = 49, department: str | None = None,
                         sector_codes: Sequence[str] | None = None, mainland_only: bool = False) -> DataFrame:
    df = companies(spark, data_dir, ["closed", "closed_on", "age", "department", "sector_code"])
    return H.vulnerability_by_age(df, max_age, department, sector_codes, mainland_only)


def sector_hazard(spark: SparkSession, data_dir: str, sector_codes: Sequence[str] | None = None,
                  min_exposed: int = 30) -> DataFrame:
    return H.sector_hazard(companies(spark, data_dir, ["sector_code", "age", "closed"]), sector_codes, min_exposed)


def sector_age_rates(spark: SparkSession, data_dir: str, top_n: int = 5, max_age: float = 35) -> DataFrame:
    return H.sector_age_rates(companies(spark, data_dir, ["sector_code", "age", "closed"]), top_n, max_age)


def monthly_closures(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                     end: str = "2025-09-01") -> DataFrame:
    return H.monthly_closures(companies(spark, data_dir, ["closed_on"]), start, end)


def month_year_closures(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    return H.month_year_closures(companies(spark, data_dir, ["closed_on"]), from_year)


def monthly_year_over_year(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    return H.monthly_year_over_year(companies(spark, data_dir, ["closed_on"]), from_year)


def annual_closure_totals(spark: SparkSession, data_dir: str, from_year: int = 2023) -> DataFrame:
    return H.annual_closure_totals(companies(spark, data_dir, ["closed_on"]), from_year)


def top_sectors_by_closures(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    df = companies(spark, data_dir, ["sector_code", "closed"])
    return H.top_sectors_by_closures(df, read_table(spark, data_dir, "activity_codes_raw"), n)


def sector_seasonality(spark: SparkSession, data_dir: str, n: int = 10, today: dt.date = dt.date(2026, 5, 11),
                       year: int | None = None) -> DataFrame:
    return H.sector_seasonality(companies(spark, data_dir, ["sector_code", "closed", "closed_on"]), n, today, year)


def top_sectors_by_rate(spark: SparkSession, data_dir: str, min_size: int = 500, n: int = 10) -> DataFrame:
    return H.top_sectors_by_rate(companies(spark, data_dir, ["sector_code", "closed"]), min_size, n)


def sector_deterioration(spark: SparkSession, data_dir: str, base: int = 2023, current: int = 2024,
                         min_size: int = 500, n: int = 10) -> DataFrame:
    return H.sector_deterioration(companies(spark, data_dir, ["sector_code", "closed_on"]), base, current,
                                  min_size, n)


def legal_form_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.legal_form_mix(companies(spark, data_dir, ["legal_form", "closed"]))


def headcount_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.headcount_mix(companies(spark, data_dir, ["headcount_band", "closed"]))


def closure_rate_by_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.closure_rate_by_headcount(companies(spark, data_dir, ["headcount_band", "closed"]))


def social_economy_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.social_economy_resilience(companies(spark, data_dir, ["is_ess", "closed"]))


def department_closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.department_closure_rate(companies(spark, data_dir, ["department", "closed", "closed_on"]))


def department_leaders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return H.department_leaders(department_closure_rate(spark, data_dir), n)


def department_maturity(spark: SparkSession, data_dir: str, years: float = 10) -> DataFrame:
    return H.department_maturity(companies(spark, data_dir, ["department", "closed", "age"]), years)


def department_longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.department_longevity(companies(spark, data_dir, ["department", "closed", "age"]))


def longevity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.longevity_deciles(companies(spark, data_dir, ["department", "closed", "age"]))


def large_employers(spark: SparkSession, data_dir: str, min_band: int = 10) -> DataFrame:
    return H.large_employers(companies(spark, data_dir, ["department", "headcount_band", "closed"]), min_band)


def department_benchmark(spark: SparkSession, data_dir: str, department: str = "75") -> DataFrame:
    return H.department_benchmark(companies(spark, data_dir, ["department", "closed", "age"]), department)


def local_summary(spark: SparkSession, data_dir: str, department: str = "75",
                  sector_code: str | None = None) -> DataFrame:
    df = companies(spark, data_dir, ["department", "sector_code", "closed", "closed_on", "age"])
    return H.local_summary(df, department, sector_code)


def local_points(spark: SparkSession, data_dir: str, department: str = "75",
                 sector_code: str | None = None) -> DataFrame:
    df = companies(spark, data_dir, ["siren", "name", "latitude", "longitude", "closed", "age",
                                     "headcount_band", "department", "sector_code"])
    return H.local_points(df, department, sector_code)


def department_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.department_target_encoding(companies(spark, data_dir, ["department", "closed"]))


def check_status_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.check_status_dates(companies(spark, data_dir, ["closed", "closed_on"]))


def department_sector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    df = companies(spark, data_dir, ["department", "sector_code", "sector"])
    return J.distinct_options(df, ["department", "sector_code", "sector"])


def dedup_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.dedup_companies(companies(spark, data_dir))


def relative_size(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.features import relative_size as rel
    return rel(companies(spark, data_dir, ["siren", "sector_code", "headcount_band"]))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.features import category_frequencies as cf
    return cf(companies(spark, data_dir, ["sector_code", "legal_form"]))


def sector_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.features import sector_mapping as sm
    return sm(companies(spark, data_dir, ["siren", "sector_code", "sector"]))


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which departments have lasting companies and large employers, and how often companies close there."""
    return H.department_scorecard(companies(spark, data_dir))


def sector_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of each sector's companies survives each year of age."""
    return H.sector_life_table(J.dedup_companies(companies(spark, data_dir), ["sector_code", "age", "closed"]))
