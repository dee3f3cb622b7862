"""Horizon risks, the master predictions table and rank-based indices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import risk as R
from ..functions.numeric import round_half_even
from ..tables import MASTER_COLUMNS
from .relational import dedup_companies, latest_scores

HORIZONS = (1, 2, 3)


def with_horizon_risks(df: DataFrame, mu: str = "mu", sigma: str = "sigma",
                       horizons: Sequence[int] = HORIZONS, clip: float | None = 50.0,
                       digits: int | None = None, prefix: str = "prob_") -> DataFrame:
    """Add ``prob_<h>y`` = 100 / (1 + exp(-z)), z = clip((ln h - mu) / sigma)."""
    cols = {}
    for h in horizons:
        p = R.horizon_risk(F.col(mu), F.col(sigma), float(h), clip)
        cols[f"{prefix}{h}y"] = round_half_even(p, digits) if digits is not None else p
    return df.withColumns(cols)


def master_from_mu(companies: DataFrame, mu: str = "mu", sigma: str = "sigma") -> DataFrame:
    """Master rows from deduplicated companies carrying ``mu`` and ``sigma``.

    Open companies get their 1-3 year risks, risk index = 2-year risk and the
    expert status; closed companies get 100 everywhere and the closed status.
    Open companies without a score are left out.
    """
    closed = F.col("closed") == 1
    scored = companies.where(closed | F.col(mu).isNotNull())
    scored = with_horizon_risks(scored, mu, sigma)
    hundred = F.lit(100.0)
    out = scored.withColumns({
        "prob_1y": F.when(closed, hundred).otherwise(F.col("prob_1y")),
        "prob_2y": F.when(closed, hundred).otherwise(F.col("prob_2y")),
        "prob_3y": F.when(closed, hundred).otherwise(F.col("prob_3y")),
    })
    out = out.withColumns({
        "risk_index": F.col("prob_2y"),
        "status": F.when(closed, R.STATUS_CLOSED).otherwise(R.expert_status(F.col("prob_2y"))),
    })
    return out.select(*[c for c in MASTER_COLUMNS if c in out.columns])


def build_master(companies: DataFrame, scores: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The master predictions table: one row per company, closed companies marked.

    ``columns`` names the company columns wanted beside siren, closed and the scores; all by default.
    """
    comp = dedup_companies(companies, None if columns is None else ["closed", *columns])
    best = latest_scores(scores).drop("scored_at")
    return master_from_mu(comp.join(best, "siren", "left"))


def compound_risk(master: DataFrame, factors: Sequence[float] = (0.95, 0.92, 0.88)) -> DataFrame:
    """Compound the 1-year probability over three years with yearly survival factors."""
    p = F.col("prob_1y") / F.lit(100.0)
    cols = {"risk_index": round_half_even(p, 6)}
    prod = 1.0
    raw3 = None
    for i, f in enumerate(factors, start=1):
        prod *= f
        raw = F.lit(1.0) - (F.lit(1.0) - p) * F.lit(prod)
        cols[f"risk_{i}y"] = F.greatest(round_half_even(raw, 2), F.lit(0.0))
        raw3 = raw
    cols["status"] = R.classifier_status(raw3)
    return master.where(F.col("closed") == 0).withColumns(cols).select(
        "siren", "risk_index", "risk_1y", "risk_2y", "risk_3y", "status")


def calibrated_risk(scored: DataFrame, sigma: float = 1.5, shift: float = 2.5,
                    distribution: str = "logistic") -> DataFrame:
    """Horizon risks from ``mu - shift`` with a fixed scale and no clipping."""
    shifted = F.col("mu") - F.lit(shift)
    cols = {}
    for h in HORIZONS:
        cols[f"risk_{h}y"] = R.horizon_risk(shifted, F.lit(sigma), float(h), None, distribution)
    return scored.withColumns(cols).select("siren", "risk_1y", "risk_2y", "risk_3y")


def remaining_life(scored: DataFrame) -> DataFrame:
    """Expected life exp(mu), remaining = life - age floored at 0, with 1-3 year flags."""
    life = F.exp(F.col("mu"))
    raw = life - F.col("age")
    return scored.select(
        "siren",
        life.alias("expected_life"),
        F.greatest(raw, F.lit(0.0)).alias("remaining"),
        (raw <= 1).alias("within_1y"),
        (raw <= 2).alias("within_2y"),
        (raw <= 3).alias("within_3y"),
    )


def horizon_alerts(indexed: DataFrame, cuts: Sequence[float] = (85, 70, 55)) -> DataFrame:
    """Strict-threshold alerts per horizon from the risk index, and the advice text."""
    idx = F.col("risk_index")
    a1, a2, a3 = (idx > F.lit(c) for c in cuts)
    advice = (F.when(a1, R.ALERT_ADVICE[0]).when(a2, R.ALERT_ADVICE[1])
              .when(a3, R.ALERT_ADVICE[2]).otherwise(R.ALERT_ADVICE[3]))
    return indexed.select("siren", "risk_index", a1.alias("alert_1y"), a2.alias("alert_2y"),
                          a3.alias("alert_3y"), advice.alias("advice"))


# Centre and width of the logistic map from rank index to 1-, 2- and 3-year alert probability.
RANK_CURVES = ((85, 3), (70, 5), (55, 7))


def rank_probabilities(indexed: DataFrame) -> DataFrame:
    """Alert probabilities from the rank index and the rank status."""
    idx = F.col("risk_index")
    cols = [R.rank_probability(idx, c, w).alias(f"prob_{i}y") for i, (c, w) in enumerate(RANK_CURVES, 1)]
    return indexed.select("siren", "risk_index", *cols, R.rank_status(idx).alias("status"))


def band_schemes_from_scored(scored_open: DataFrame) -> DataFrame:
    """Label open scored companies under the 3-year, cascade, 5-year and transition schemes."""
    df = with_horizon_risks(scored_open, horizons=(1, 2, 3, 5))
    return df.select(
        "siren",
        F.col("prob_5y"),
        R.three_year_band(F.col("prob_3y")).alias("three_year"),
        R.cascade_band(F.col("prob_1y"), F.col("prob_2y"), F.col("prob_3y")).alias("cascade"),
        R.interval_bands(F.col("prob_5y"), R.FIVE_YEAR_BANDS).alias("five_year"),
        R.interval_bands(F.col("prob_2y"), R.TRANSITION_BANDS).alias("transition"),
    )
