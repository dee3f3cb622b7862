"""Filed accounts beside the register: what sectors file, and how closures follow the figures.

Figures are those of ``filings.compute_financials``; 0 or null means that none was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .ranking import grouped_medians, prefix_counts
from .relational import dedup_companies


def _found(*figures: str) -> Column:
    """True where all the figures were found."""
    found = F.lit(True)
    for name in figures:
        found = found & F.coalesce(F.col(name) != 0, F.lit(False))
    return found


def _measures(**columns: tuple[str, ...]) -> Column:
    """A row for each measure whose figures were found: its name and value."""
    return F.explode(F.array_compact(F.array(*[F.when(_found(*figures), F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")))
                                               for name, figures in columns.items()])))


def sector_financial_profile(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector: filings, companies that filed, and the medians of assets, revenue and profitability."""
    filed = financials.join(dedup_companies(companies, ["sector_code"]), "siren").where(F.col("sector_code").isNotNull())
    filed = written(filed.select("sector_code", "siren", "total_assets", "revenue", "net_result", "profitability"), "sector-filings")
    counts = filed.groupBy("sector_code", "siren").agg(F.count(F.lit(1)).alias("n")).groupBy("sector_code").agg(
        F.sum("n").alias("filings"), F.count(F.lit(1)).alias("companies"))
    found = filed.select("sector_code", _measures(total_assets=("total_assets",), revenue=("revenue",),
                                                  profitability=("revenue", "net_result")).alias("m")).select("sector_code", "m.*")
    medians = grouped_medians(found, ["sector_code", "measure"], "value").groupBy("sector_code").agg(
        *[F.max(F.when(F.col("measure") == measure, F.col("median"))).alias(name) for measure, name in (
            ("total_assets", "median_assets"), ("revenue", "median_revenue"), ("profitability", "median_profitability"))])
    return counts.join(medians, "sector_code", "left")


def closure_risk_by_financials(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Closure share per decile of asset intensity and of profitability, each from a company's latest filing that has it.

    A decile comes from the exact number of companies with a smaller value, so equal values stay together and the
    ranges of deciles never overlap; a frequent value can leave deciles without a row.
    """
    found = financials.select("siren", "date_cloture", "id", _measures(
        asset_intensity=("total_assets", "revenue"), profitability=("net_result", "revenue")).alias("m"))
    latest = found.groupBy("siren", "m.measure").agg(F.max(F.struct("date_cloture", "id", "m.value")).alias("_f"))
    values = latest.select("siren", "measure", F.col("_f.value").alias("value")).join(dedup_companies(companies, ["closed"]), "siren")
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("closed").cast("long")).alias("closures"))
    ranked = prefix_counts(counts, "value", ["n"], groups=["measure"])
    others = F.greatest(F.col("n_total") - 1, F.lit(1))
    decile = F.greatest(F.ceil(F.lit(10) * F.col("n_before") / others), F.lit(1)).cast("int")
    return ranked.groupBy("measure", decile.alias("decile")).agg(
        F.sum("n").alias("companies"), F.sum("closures").alias("closures"),
        (F.lit(100.0) * F.sum("closures") / F.sum("n")).alias("closure_pct"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
