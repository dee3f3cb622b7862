"""Projected table reads from a folder of ``<name>.parquet`` tables.

Every report reads only the columns it uses, so Catalyst prunes the Parquet
scan (``ReadSchema``) and pushes filters into it (``PushedFilters``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def companies(spark: SparkSession, data_dir: str,
              columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "companies", columns)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores", ["siren", "mu", "sigma", "scored_at"])


COMPANY_COLUMNS = [
    "siren", "name", "postal_code", "commune", "department", "region", "legal_form",
    "activity_code", "sector_code", "sector", "is_ess", "headcount_band", "closed",
    "closed_on", "age", "age_uncertain", "latitude", "longitude",
]

MASTER_COLUMNS = [c for c in COMPANY_COLUMNS if c != "age_uncertain"] + [
    "status", "risk_index", "prob_1y", "prob_2y", "prob_3y",
]
