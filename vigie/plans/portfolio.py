"""Named jobs over the scored portfolio: master table, risk indices and portfolio reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml import metrics as M
from ..operators import monitoring as N
from ..operators import portfolio as P
from ..operators import ranking as W
from ..operators import relational as J
from ..operators import scoring as S
from ..operators.history import department_target_encoding
from ..session import fresh_work_path, written
from ..tables import companies, risk_scores


def master(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Master predictions from the stored model scores, with the given company columns."""
    return S.build_master(companies(spark, data_dir), risk_scores(spark, data_dir), columns)


def scored(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Deduplicated companies with their latest usable score (mu, sigma) and the given company columns."""
    return J.scored_companies(companies(spark, data_dir), risk_scores(spark, data_dir), columns)


def build_master_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the master table as Parquet at ``output`` (a fresh work path by default)."""
    path = output or fresh_work_path(spark, "master")
    S.build_master(companies(spark, data_dir), risk_scores(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fragility_projection(spark: SparkSession, data_dir: str, horizon: int = 3, threshold: float = 10) -> DataFrame:
    return P.fragility_projection(master(spark, data_dir, "department"), horizon, threshold)


def fragile_sectors(spark: SparkSession, data_dir: str, horizon: int = 3, threshold: float = 10,
                    n: int = 5) -> DataFrame:
    return P.fragile_sectors(master(spark, data_dir, "department", "sector_code"), horizon, threshold, n)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.segment_summary(master(spark, data_dir, "age"))


def profile_contrast(spark: SparkSession, data_dir: str, high: float = 90, low: float = 75) -> DataFrame:
    return P.profile_contrast(master(spark, data_dir, "legal_form", "headcount_band", "is_ess", "age"), high, low)


def critical_sectors(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return P.critical_sectors(master(spark, data_dir, "sector_code"), n)


def department_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.department_alert_rate(master(spark, data_dir, "department"))


def horizon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.horizon_summary(written(master(spark, data_dir).select("prob_1y", "prob_2y", "prob_3y"), "risks"))


def department_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.department_drift(master(spark, data_dir, "department"))


def threshold_exceedance(spark: SparkSession, data_dir: str, threshold: float = 10) -> DataFrame:
    return P.threshold_exceedance(master(spark, data_dir), threshold)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.transition_matrix(master(spark, data_dir))


def risk_acceleration(spark: SparkSession, data_dir: str, threshold: float = 10, n: int = 10) -> DataFrame:
    return P.risk_acceleration(master(spark, data_dir, "department"), threshold, n)


def compare_departments(spark: SparkSession, data_dir: str, departments: Sequence[str] = ("21", "13"),
                        threshold: float = 10) -> DataFrame:
    return P.compare_departments(master(spark, data_dir, "department"), departments, threshold)


def risk_histogram(spark: SparkSession, data_dir: str, bins: int = 30, by: str | None = None) -> DataFrame:
    return P.risk_histogram(master(spark, data_dir, *([by] if by else [])), bins, by)


def risk_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.risk_density(written(master(spark, data_dir).select("prob_1y", "prob_3y"), "risks"))


def mature_critical(spark: SparkSession, data_dir: str, min_age: float = 10) -> DataFrame:
    return P.mature_critical(master(spark, data_dir, "name", "department", "sector_code", "age"), min_age)


def riskiest_companies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return P.riskiest_companies(master(spark, data_dir, "name", "department", "sector_code", "age"), n)


def top_sectors_per_department(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return P.top_sectors_per_department(master(spark, data_dir, "department", "sector_code"), n)


def risk_quintile_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = department_target_encoding(companies(spark, data_dir, ["department", "closed"]))
    risks = master(spark, data_dir, "department").select("department", "closed", "prob_3y")
    return P.risk_quintile_departments(written(risks, "risks"), rates)


def risk_calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.risk_calibration_by_band(scored(spark, data_dir, "closed", "age"))


def risk_band_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir, "closed").where(F.col("closed") == 0)
    return S.band_schemes_from_scored(s)


def compound_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.compound_risk(master(spark, data_dir))


def calibrated_risk(spark: SparkSession, data_dir: str, sigma: float = 1.5, shift: float = 2.5,
                    distribution: str = "logistic") -> DataFrame:
    s = scored(spark, data_dir, "closed").where(F.col("closed") == 0)
    return S.calibrated_risk(s, sigma, shift, distribution)


def remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.remaining_life(scored(spark, data_dir, "closed", "age").where(F.col("closed") == 0))


def risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.average_rank_percentile(scored(spark, data_dir).select("siren", "mu"), "mu")


def approx_risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_rank_percentile(scored(spark, data_dir).select("siren", "mu"), "mu")


def horizon_alerts(spark: SparkSession, data_dir: str, cuts: Sequence[float] = (85, 70, 55)) -> DataFrame:
    return S.horizon_alerts(risk_percentile(spark, data_dir), cuts)


def rank_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rank_probabilities(risk_percentile(spark, data_dir))


def sector_alert_summary(spark: SparkSession, data_dir: str, min_size: int = 100) -> DataFrame:
    s = written(scored(spark, data_dir, "sector_code").select("siren", "mu", "sector_code"), "scored-sectors")
    idx = W.average_rank_percentile(s.select("siren", "mu"), "mu")
    alerts = S.horizon_alerts(idx).join(s.select("siren", "sector_code"), "siren")
    return P.sector_alert_summary(alerts, min_size)


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's C of the stored scores (risk = -mu) against ages and closures."""
    return M.concordance_index(scored(spark, data_dir, "age", "closed").select("age", "closed", "mu"))


def aft_nloglik(spark: SparkSession, data_dir: str, distribution: str = "logistic") -> DataFrame:
    return M.aft_nloglik(scored(spark, data_dir, "age", "closed").select("age", "closed", "mu", "sigma"), distribution)


def roc_auc_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(scored(spark, data_dir, "closed").select("closed", "mu"))


def jobs_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many open companies will close in every department and sector, and how many jobs depend on them."""
    return N.jobs_at_risk(scored(spark, data_dir, "department", "sector_code", "headcount_band", "age", "closed"))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open companies whose status changed between their two latest scorings."""
    return N.status_changes(companies(spark, data_dir), risk_scores(spark, data_dir))


def model_drift_by_scoring_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted 3-year risk per scoring week, and how far rescored companies moved."""
    return N.model_drift(risk_scores(spark, data_dir))
