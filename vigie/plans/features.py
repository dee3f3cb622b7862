"""Named feature-engineering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as E
from ..operators import ranking as W
from ..operators import relational as J
from ..session import fresh_work_path
from ..tables import companies, read_table


def feature_rows(spark: SparkSession, data_dir: str, preset: str = "base") -> tuple[DataFrame, E.FeatureSpec]:
    """Deduplicated companies with age > 0 and their feature arrays, plus the fitted spec."""
    comp = companies(spark, data_dir)
    spec = E.fit_feature_spec(comp, preset)
    rows = J.dedup_companies(comp, E.SOURCE_COLUMNS).where(F.col("age") > 0)
    return E.company_features(rows, spec), spec


def feature_matrix(spark: SparkSession, data_dir: str, preset: str = "base",
                   names_output: str | None = None) -> DataFrame:
    """Per company, the ordered feature array; the names are saved to ``names_output`` (a fresh work path by default)."""
    rows, spec = feature_rows(spark, data_dir, preset)
    spark.createDataFrame(list(enumerate(spec.names())), "position int, feature string").coalesce(1).write.mode("overwrite").json(
        names_output or fresh_work_path(spark, "feature-names"))
    return rows.select("siren", "features")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, spec = feature_rows(spark, data_dir, "with_age")
    return E.target_correlation(rows, spec.names())


def survival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.survival_labels(J.dedup_companies(companies(spark, data_dir, ["siren", "name", "closed", "closed_on",
                                                                           "age"])))


def split_dataset(spark: SparkSession, data_dir: str, fractions: dict[str, float] | None = None, seed: int = 42,
                  stratify: str | None = None) -> DataFrame:
    rows = J.dedup_companies(companies(spark, data_dir), [stratify] if stratify else [])
    return W.split_dataset(rows, fractions, seed, stratify)


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "scoring_requests")
    comp = companies(spark, data_dir, ["department", "closed", "sector_code", "legal_form"])
    return E.prepare_requests(req, comp)
