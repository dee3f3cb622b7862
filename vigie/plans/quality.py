"""Named profiling and audit jobs over raw and cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..tables import companies, read_table


def missing_report(spark: SparkSession, data_dir: str, sentinels: Sequence[str] = ()) -> DataFrame:
    return Q.missing_report(read_table(spark, data_dir, "register_extract"), sentinels)


def profile_table(spark: SparkSession, data_dir: str, table: str = "register_extract") -> DataFrame:
    return Q.profile_table(read_table(spark, data_dir, table))


def check_ids(spark: SparkSession, data_dir: str, prefix: str = "0") -> DataFrame:
    df = read_table(spark, data_dir, "register_extract", ["siren", "codedepartementetablissement"])
    return Q.check_ids(df, prefix)


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.compare_datasets({"companies": companies(spark, data_dir),
                               "register_extract": read_table(spark, data_dir, "register_extract")})


def value_counts(spark: SparkSession, data_dir: str, column: str = "trancheeffectifsunitelegale") -> DataFrame:
    return Q.value_counts(read_table(spark, data_dir, "register_extract", [column]), column)


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "register_extract",
                    ["siren", "codedepartementetablissement", "activiteprincipaleunitelegale"])
    return Q.approx_distinct_companies(df)
