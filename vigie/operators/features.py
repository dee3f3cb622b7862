"""Model features: encodings, vocabularies, the ordered feature vector and survival labels.

Small lookups (department rates, sector vocabulary) are keyed by code domains
of bounded size (about a hundred departments, a hundred activity divisions),
so they are broadcast; the company rows themselves are never shuffled to build
a feature row.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import LEGAL_FORM_SAS, normalize_code
from .history import attach_scalars
from .relational import pick_one_per_key

RARE_PCT = 0.1          # a level under 0.1% of rows is rare and pooled
NICHE_ROWS = 6000       # a level under 6,000 rows is flagged as niche
POOLED_SECTOR = "Autres_Secteurs"
POOLED_FORM = "Autres_Status"
DEFAULT_DEPT_RISK = 0.05  # department risk served when a department is unknown


def category_frequencies(df: DataFrame, rare_pct: float = RARE_PCT, niche_rows: int = NICHE_ROWS) -> DataFrame:
    """Count and share per sector and legal form; rare and niche flags; pooled level."""
    long = df.selectExpr("stack(2, 'sector_code', cast(sector_code as string), "
                         "'legal_form', cast(legal_form as string)) as (variable, level)")
    per = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("rows"))
    var = Window.partitionBy("variable")
    per = per.withColumn("_total", F.sum("rows").over(var)).where(F.col("level").isNotNull())
    per = per.withColumn("pct", F.lit(100.0) * F.col("rows") / F.col("_total"))
    per = per.withColumn("_base", F.min("level").over(var))
    rare = F.col("pct") < rare_pct
    pooled = F.when(rare & (F.col("level") != F.col("_base")),
                    F.when(F.col("variable") == "sector_code", POOLED_SECTOR).otherwise(POOLED_FORM)
                    ).otherwise(F.col("level"))
    return per.select("variable", "level", "rows", "pct", rare.alias("rare"),
                      (F.col("rows") < niche_rows).alias("niche"), pooled.alias("pooled_level"))


def relative_size(df: DataFrame) -> DataFrame:
    """Headcount band minus the mean band of the company's sector, for every row."""
    means = (df.groupBy("sector_code").agg(F.avg(F.col("headcount_band").cast("double")).alias("_mean"))
             .withColumnRenamed("sector_code", "_sector"))
    joined = df.join(F.broadcast(means), F.col("sector_code").eqNullSafe(F.col("_sector")), "left")
    return joined.select("siren", "sector_code", "headcount_band",
                         (F.col("headcount_band") - F.col("_mean")).alias("relative_size"))


def sector_mapping(df: DataFrame) -> DataFrame:
    """Normalised sector code to label; the row with the greatest siren wins."""
    rows = df.where(F.col("sector_code").isNotNull()).select(
        normalize_code(F.col("sector_code"), 2).alias("code"), "siren", F.col("sector").alias("label"))
    best = rows.groupBy("code").agg(F.max(F.struct("siren", "label")).alias("_m"))
    return best.select("code", F.col("_m.label").alias("label"))


#: The company columns that features and survival labels come from.
SOURCE_COLUMNS = ("headcount_band", "department", "is_ess", "sector_code", "legal_form", "age", "closed")


@dataclass
class FeatureSpec:
    """Everything needed to rebuild the feature vector identically at training and serving."""

    sectors: list[str]                 # sector codes with a dummy, ascending
    rare_sectors: list[str]            # known sector codes pooled into the 'other' slot
    baseline: str | None               # the sector with every dummy at 0
    dept_rates: dict[str, float]       # department -> closure rate
    fallback_rate: float               # rate for departments absent from the map
    preset: str = "base"               # 'base', 'with_age' or 'no_leakage'
    sector_labels: dict[str, str] = field(default_factory=dict)
    pools_rare: bool = True            # else rare sectors have no input of their own

    def names(self) -> list[str]:
        out = [] if self.preset == "no_leakage" else ["headcount_band"]
        out += ["dept_rate", "is_ess"] + [f"sector_{c}" for c in self.sectors] + ["cj_5710"]
        if self.pools_rare:
            out.append("sector_other")
        if self.preset == "with_age":
            out.append("age")
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        return FeatureSpec(**json.loads(text))


def fit_feature_spec(companies_rows: DataFrame, preset: str = "base",
                     rate_rows: DataFrame | None = None, fallback: float | None = None) -> FeatureSpec:
    """Fit the sector vocabulary on ``companies_rows`` and department rates on ``rate_rows``.

    Both results are bounded by code domains and are collected as model metadata.
    """
    freq = category_frequencies(companies_rows.select("sector_code", "legal_form")).where(
        F.col("variable") == "sector_code").collect()
    levels = sorted(r["level"] for r in freq)
    baseline = levels[0] if levels else None
    rare = sorted(r["level"] for r in freq if r["rare"] and r["level"] != baseline)
    sectors = [c for c in levels if c != baseline and c not in set(rare)]
    rates_src = rate_rows if rate_rows is not None else companies_rows
    rates = rates_src.groupBy("department").agg(F.avg(F.col("closed").cast("double")).alias("r")).collect()
    dept_rates = {r["department"]: float(r["r"]) for r in rates if r["department"] is not None}
    if fallback is None:
        fallback = float(rates_src.agg(F.avg(F.col("closed").cast("double"))).collect()[0][0] or DEFAULT_DEPT_RISK)
    return FeatureSpec(sectors=sectors, rare_sectors=rare, baseline=baseline, dept_rates=dept_rates,
                       fallback_rate=fallback, preset=preset)


def _map_lit(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(float(v)))])


def feature_columns(spec: FeatureSpec, headcount: Column, department: Column, is_ess: Column,
                    sector: Column, legal_form_sas: Column, age: Column | None = None,
                    dept_rate: Column | None = None) -> list[Column]:
    """The ordered feature expressions for one row."""
    rate = dept_rate if dept_rate is not None else F.coalesce(
        F.try_element_at(_map_lit(spec.dept_rates), department), F.lit(spec.fallback_rate))
    cols = [] if spec.preset == "no_leakage" else [headcount.cast("double")]
    cols += [rate.cast("double"), F.coalesce(is_ess, F.lit(0)).cast("double")]
    cols += [F.coalesce((sector == F.lit(c)).cast("double"), F.lit(0.0)) for c in spec.sectors]
    # Rare sectors and sectors unseen at fitting time share the pooled slot.
    known = sorted(set(spec.sectors) | ({spec.baseline} if spec.baseline else set()))
    unseen = sector.isNotNull() & ~sector.isin(known)
    other = F.when(sector.isin(list(spec.rare_sectors)) | unseen, 1.0).otherwise(0.0)
    cols.append(F.coalesce(legal_form_sas, F.lit(0)).cast("double"))
    if spec.pools_rare:
        cols.append(other)
    if spec.preset == "with_age":
        cols.append(F.coalesce(age, F.lit(0.0)).cast("double"))
    return cols


def company_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``features`` (array<double>, in ``spec.names()`` order) to company rows."""
    cols = feature_columns(spec, F.col("headcount_band"), F.col("department"), F.col("is_ess"),
                           F.col("sector_code"), (F.col("legal_form") == LEGAL_FORM_SAS).cast("int"),
                           F.col("age"))
    return df.withColumn("features", F.array(*cols))


def survival_labels(dedup: DataFrame) -> DataFrame:
    """Interval-censored labels: [age, age] if closed, [age, +inf] if open; age > 0 only."""
    rows = dedup.where(F.col("age") > 0)
    upper = F.when(F.col("closed") == 1, F.col("age")).otherwise(F.lit(math.inf))
    return rows.select("siren", F.col("age").alias("lower"), upper.alias("upper"),
                       F.col("closed").cast("int").alias("event"))


def target_correlation(rows: DataFrame, names: list[str], target: str = "closed") -> DataFrame:
    """Sample Pearson correlation of each feature with the target; null when either is constant."""
    y = F.col(target).cast("double")
    aggs = []
    for i, _ in enumerate(names):
        x = F.col("features")[i]
        aggs += [F.covar_samp(x, y).alias(f"c{i}"), F.stddev_samp(x).alias(f"s{i}")]
    aggs.append(F.stddev_samp(y).alias("sy"))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{n}', c{i}, s{i}" for i, n in enumerate(names))
    long = wide.selectExpr("sy", f"stack({len(names)}, {stack}) as (feature, cov, sx)")
    corr = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return long.select("feature", corr.alias("correlation")).orderBy(F.col("correlation").desc_nulls_last())


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received (then smallest age) of its rows."""
    return pick_one_per_key(requests, ["request_id"], [F.col("received_at"), F.col("age_estime")])


def _request_inputs(requests: DataFrame) -> DataFrame:
    """One row per request with its defaults filled in, and its department and activity code in the tables' spelling."""
    code = F.trim(F.col("code_ape"))
    return dedup_requests(requests).select(
        "request_id", F.coalesce(F.col("age_estime"), F.lit(0.0)).alias("age"),
        F.coalesce(F.col("tranche_effectif_num"), F.lit(0)).cast("int").alias("headcount_band"),
        F.coalesce(F.col("is_ess"), F.lit(0)).cast("int").alias("is_ess"),
        F.upper(F.trim(F.col("code_departement"))).alias("_dept"),
        F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code).alias("_code"),
        F.when(F.substring(F.col("categorie_juridique"), 1, 4) == LEGAL_FORM_SAS, 1).otherwise(0).cast("int").alias("cj_5710"))


def _prepared(rows: DataFrame, dept_risk: Column, slot: Column) -> DataFrame:
    return rows.select("request_id", "age", "headcount_band", "is_ess", F.coalesce(dept_risk, F.lit(DEFAULT_DEPT_RISK)).alias("dept_risk"),
                       slot.alias("sector_slot"), "cj_5710")


def prepare_requests(requests: DataFrame, companies_rows: DataFrame) -> DataFrame:
    """Model inputs for scoring requests: defaults, department risk lookup, sector slot, SAS flag."""
    rates = companies_rows.groupBy(F.col("department").alias("_dept")).agg(F.avg(F.col("closed").cast("double")).alias("dept_risk"))
    freq = category_frequencies(companies_rows.select("sector_code", "legal_form")).where(
        F.col("variable") == "sector_code").select(F.col("level").alias("_code"), "rare", F.col("level").alias("_lvl"))
    out = _request_inputs(requests).join(F.broadcast(rates), "_dept", "left").join(F.broadcast(freq), "_code", "left")
    out = attach_scalars(out, freq.agg(F.min("_code").alias("_baseline")))
    slot = F.when((F.col("_code") != F.col("_baseline")) & F.col("_lvl").isNotNull(),
                  F.when(F.col("rare"), POOLED_SECTOR).otherwise(F.col("_code")))
    return _prepared(out, F.col("dept_risk"), slot)


def prepare_for_model(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``prepare_requests`` with the department rates and sectors that a model was saved with; reads no other table."""
    slot = F.when(F.col("_code").isin(list(spec.sectors)), F.col("_code")).when(F.col("_code").isin(list(spec.rare_sectors)), POOLED_SECTOR)
    return _prepared(_request_inputs(requests), F.try_element_at(_map_lit(spec.dept_rates), F.col("_dept")), slot)
