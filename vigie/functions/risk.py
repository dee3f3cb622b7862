"""Risk formulas and status bands as JVM column expressions.

The survival model predicts ``mu``, the log of the lifetime in years, with a
logistic noise of scale ``sigma``: ln T = mu + sigma * noise. The closure risk
within ``h`` years is then P(T <= h) = F((ln h - mu) / sigma), measured from the
company's founding (not conditional on the age already reached).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import round_half_even

# Status labels of the served "expert" scheme, on the 2-year risk in percent.
STATUS_CRITICAL = "🔴 CRITIQUE"
STATUS_VIGILANCE = "🟠 VIGILANCE"
STATUS_OBSERVATION = "🟡 OBSERVATION"
STATUS_HEALTHY = "🟢 SAIN"
STATUS_CLOSED = "⚫ FERMÉ"


def logistic_cdf(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF, 0.5 * (1 + erf(z / sqrt 2)), evaluated in the JVM."""
    erf = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"),
                          F.lit("erf"), (z / F.lit(math.sqrt(2.0))).cast("double"))
    return F.lit(0.5) * (F.lit(1.0) + erf.cast("double"))


def horizon_z(mu: Column, sigma: Column, years: float, clip: float | None = 50.0) -> Column:
    z = (F.lit(math.log(years)) - mu) / sigma
    if clip is not None:
        z = F.when(z.isNotNull(), F.least(F.greatest(z, F.lit(-clip)), F.lit(clip)))  # least and greatest skip nulls
    return z


def horizon_risk(mu: Column, sigma: Column, years: float, clip: float | None = 50.0,
                 distribution: str = "logistic") -> Column:
    """Closure risk in percent within ``years``: 100 * F((ln years - mu) / sigma)."""
    z = horizon_z(mu, sigma, years, clip)
    cdf = normal_cdf(z) if distribution == "normal" else logistic_cdf(z)
    return F.lit(100.0) * cdf


def expert_status(prob_2y: Column) -> Column:
    """Served scheme on the 2-year risk: >20 critical, >10 vigilance, >5 observation."""
    return (F.when(prob_2y > 20, STATUS_CRITICAL)
            .when(prob_2y > 10, STATUS_VIGILANCE)
            .when(prob_2y > 5, STATUS_OBSERVATION)
            .otherwise(STATUS_HEALTHY))


def threshold_bands(value: Column, bands: Sequence[tuple[float, str]], default: str | None) -> Column:
    """Label by the first strict lower threshold exceeded, bands given highest first."""
    expr = None
    for threshold, label in bands:
        cond = value > F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def interval_bands(value: Column, bands: Sequence[tuple[float, float, str]]) -> Column:
    """Right-closed intervals (low, high]; values outside every interval give null."""
    expr = None
    for low, high, label in bands:
        cond = (value > F.lit(low)) & (value <= F.lit(high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


# Status scheme of the 3-year survival report, on the 3-year risk in percent.
THREE_YEAR_BANDS = [(30, "🔴 CRITIQUE"), (10, "🟠 SURVEILLANCE"), (1, "🟡 STABLE")]
THREE_YEAR_DEFAULT = "🟢 SOLIDE"

# Status scheme on the 5-year risk in percent, right-closed intervals.
FIVE_YEAR_BANDS = [(0, 5, "🟢 Très Solide"), (5, 10, "🟡 Stable"), (10, 20, "🟠 Fragile"),
                   (20, 100, "🔴 Critique")]

# Risk classes used for transitions between horizons, right-closed intervals.
TRANSITION_BANDS = [(0, 10, "Sain"), (10, 50, "Vigilance"), (50, 100, "Critique")]

# Advice texts of the rank-based alerts, most urgent first.
ALERT_ADVICE = [
    "🔴 CRITIQUE : Risque de fermeture imminent",
    "🟠 VIGILANCE : Fragilité à moyen terme",
    "🟡 OBSERVATION : Secteur/Profil instable",
    "🟢 SAIN : Profil de survie solide",
]


def three_year_band(prob_3y: Column) -> Column:
    return threshold_bands(prob_3y, THREE_YEAR_BANDS, THREE_YEAR_DEFAULT)


def cascade_band(p1: Column, p2: Column, p3: Column) -> Column:
    """Most urgent horizon first: 1-year > 15, else 2-year > 25, else 3-year > 35."""
    return (F.when(p1 > 15, "🔴 CRITIQUE (Immédiat)")
            .when(p2 > 25, "🟠 ALERTE (Moyen terme)")
            .when(p3 > 35, "🟡 FRAGILE (Long terme)")
            .otherwise("🟢 SOLIDE"))


def rank_status(index: Column) -> Column:
    """Status from a 0-100 rank index, upper bounds inclusive: 55, 70, 85."""
    return (F.when(index <= 55, STATUS_HEALTHY)
            .when(index <= 70, STATUS_OBSERVATION)
            .when(index <= 85, STATUS_VIGILANCE)
            .otherwise(STATUS_CRITICAL))


def classifier_status(prob_0_1: Column) -> Column:
    """Status of a 0-1 closure probability: below 0.10, 0.25, 0.50, else critical."""
    return (F.when(prob_0_1 < 0.10, STATUS_HEALTHY)
            .when(prob_0_1 < 0.25, STATUS_OBSERVATION)
            .when(prob_0_1 < 0.50, STATUS_VIGILANCE)
            .otherwise(STATUS_CRITICAL))


def binary_band(prob_0_1: Column) -> Column:
    return F.when(prob_0_1 > 0.5, "Risque Élevé").otherwise("Risque Modéré")


# Levels of the rank index in the second survival report, right-closed intervals.
RANK_LEVEL_BANDS = [(0, 50, "Faible"), (50, 75, "Modéré"), (75, 90, "Élevé"), (90, 100, "Critique")]


def rank_level(index: Column) -> Column:
    return interval_bands(index, RANK_LEVEL_BANDS)


def two_sided_band(prob: Column, years: int) -> Column:
    """Critical / solid flags of the 2-year (above 50 / at most 10) or 5-year (above 20 / at most 5) risk."""
    high, low, high_label = (50, 10, "critical") if years == 2 else (20, 5, "fragile")
    return F.when(prob > high, high_label).when(prob <= low, "solid")


def rank_probability(index: Column, center: float, width: float, digits: int = 2) -> Column:
    """100 * sigmoid((index - center) / width), rounded half to even."""
    return round_half_even(F.lit(100.0) / (F.lit(1.0) + F.exp(-(index - F.lit(center)) / F.lit(width))), digits)
