"""Reference SQL (DuckDB dialect) stating what the deterministic reports return.

Each constant is an independent, single-machine statement of a report over the
same tables registered as views under their names. The tests run both engines
and compare results; the Spark plans never use this SQL.
"""

from __future__ import annotations

# One row per company: closed first, latest closure, oldest, smallest name, then every column.
DEDUP_COMPANIES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY siren ORDER BY closed DESC, closed_on DESC NULLS LAST, age DESC,
    name, postal_code, commune, department, region, legal_form, activity_code, sector_code, sector, is_ess,
    headcount_band, age_uncertain, latitude, longitude) AS _rn
  FROM companies) WHERE _rn = 1
"""

# Latest usable score per company (ties: smallest mu).
LATEST_SCORES_SQL = """
SELECT siren, mu, sigma FROM (
  SELECT siren, mu, sigma, row_number() OVER (PARTITION BY siren ORDER BY scored_at DESC, mu, sigma) AS _rn
  FROM risk_scores WHERE mu IS NOT NULL) WHERE _rn = 1
"""

SCORED_COMPANIES_SQL = f"""
SELECT d.*, s.mu, s.sigma FROM ({DEDUP_COMPANIES_SQL}) d JOIN ({LATEST_SCORES_SQL}) s USING (siren)
"""


def _risk(h: int) -> str:
    return f"100.0 / (1 + exp(-greatest(least((ln({h}) - mu) / sigma, 50), -50)))"


# The master predictions table: horizon risks for open companies, 100 for closed ones.
MASTER_SQL = f"""
SELECT siren, name, postal_code, commune, department, region, legal_form, activity_code, sector_code, sector,
  is_ess, headcount_band, closed, closed_on, age, latitude, longitude,
  CASE WHEN closed = 1 THEN '⚫ FERMÉ' WHEN p2 > 20 THEN '🔴 CRITIQUE' WHEN p2 > 10 THEN '🟠 VIGILANCE'
       WHEN p2 > 5 THEN '🟡 OBSERVATION' ELSE '🟢 SAIN' END AS status,
  CASE WHEN closed = 1 THEN 100.0 ELSE p2 END AS risk_index,
  CASE WHEN closed = 1 THEN 100.0 ELSE p1 END AS prob_1y,
  CASE WHEN closed = 1 THEN 100.0 ELSE p2 END AS prob_2y,
  CASE WHEN closed = 1 THEN 100.0 ELSE p3 END AS prob_3y
FROM (
  SELECT d.*, s.mu, s.sigma, {_risk(1).replace('mu', 's.mu').replace('sigma', 's.sigma')} AS p1,
    {_risk(2).replace('mu', 's.mu').replace('sigma', 's.sigma')} AS p2,
    {_risk(3).replace('mu', 's.mu').replace('sigma', 's.sigma')} AS p3
  FROM ({DEDUP_COMPANIES_SQL}) d LEFT JOIN ({LATEST_SCORES_SQL}) s USING (siren)
  WHERE d.closed = 1 OR s.mu IS NOT NULL)
"""

CLOSURE_KPIS_SQL = """
SELECT count(*) AS companies, count(*) FILTER (WHERE closed = 1) AS closures,
  coalesce(max(year(closed_on)) - min(year(closed_on)) + 1, 1)::INTEGER AS span,
  100.0 * avg(closed) / coalesce(max(year(closed_on)) - min(year(closed_on)) + 1, 1) AS annual_rate,
  coalesce(avg(age) FILTER (WHERE closed = 1), 0) AS mean_closure_age
FROM companies
"""

AGE_DISTRIBUTION_SQL = """
SELECT round_even(age, 0)::INTEGER AS age_years, closed, count(*) AS companies
FROM companies WHERE round_even(age, 0) <= 50 GROUP BY ALL
"""

CLOSURE_RATE_BY_AGE_SQL = """
SELECT trunc(age)::INTEGER AS age_years, count(*) FILTER (WHERE closed = 1) AS closures, count(*) AS observations,
  count(*) FILTER (WHERE closed = 1) / count(*) AS rate
FROM companies WHERE trunc(age) BETWEEN 0 AND 35 GROUP BY 1
"""

VULNERABILITY_BY_AGE_SQL = """
WITH s AS (SELECT coalesce(max(year(closed_on)) - min(year(closed_on)) + 1, 1) AS span FROM companies),
a AS (SELECT round_even(age, 0)::INTEGER AS age_years, count(*) FILTER (WHERE closed = 1) AS c,
        count(*) FILTER (WHERE closed = 0) AS stock
      FROM companies WHERE round_even(age, 0) BETWEEN 0 AND 49 GROUP BY 1),
r AS (SELECT age_years, c / s.span AS flow, stock, 100.0 * (c / s.span) / (stock + c / s.span) AS risk FROM a, s),
k AS (SELECT *, row_number() OVER (ORDER BY risk DESC NULLS LAST, age_years) = 1 AS is_peak FROM r)
SELECT age_years, flow, stock, risk, is_peak,
  CASE WHEN NOT is_peak THEN NULL WHEN age_years < 7 THEN 'early' WHEN age_years > 25 THEN 'end_of_cycle'
       ELSE 'maturity' END AS phase
FROM k
"""

SECTOR_HAZARD_SQL = """
WITH ages AS (SELECT unnest(range(0, 36)) AS a),
sec AS (SELECT DISTINCT sector_code FROM companies WHERE sector_code IS NOT NULL),
g AS (SELECT sector_code, a FROM sec, ages),
c AS (SELECT g.sector_code, g.a::INTEGER AS age_years,
  (SELECT count(*) FROM companies c WHERE c.sector_code = g.sector_code AND c.closed = 1 AND c.age = g.a) AS deaths,
  (SELECT count(*) FROM companies c WHERE c.sector_code = g.sector_code AND c.age >= g.a) AS exposed FROM g)
SELECT sector_code, age_years, deaths, exposed, 100.0 * deaths / exposed AS hazard FROM c WHERE exposed > 30
"""

SECTOR_AGE_RATES_SQL = """
WITH top AS (SELECT sector_code FROM companies WHERE sector_code IS NOT NULL GROUP BY 1
             ORDER BY count(*) DESC, sector_code LIMIT 5)
SELECT sector_code, age, count(*) AS companies, 100.0 * avg(closed) AS rate_pct
FROM companies WHERE sector_code IN (SELECT sector_code FROM top) AND age <= 35 GROUP BY ALL
"""

MONTHLY_CLOSURES_SQL = """
SELECT date_trunc('month', closed_on)::DATE AS month, count(*) AS closures FROM companies
WHERE closed_on BETWEEN DATE '2023-01-01' AND DATE '2025-09-01' GROUP BY 1
"""

MONTH_YEAR_CLOSURES_SQL = """
WITH c AS (SELECT year(closed_on) AS y, month(closed_on) AS m FROM companies
           WHERE closed_on IS NOT NULL AND year(closed_on) >= 2023),
yrs AS (SELECT unnest(range(2023, max(y) + 1)) AS year FROM c HAVING max(y) IS NOT NULL),
grid AS (SELECT year, unnest(range(1, 13)) AS month FROM yrs)
SELECT grid.year::INTEGER AS year, grid.month::INTEGER AS month, count(c.y) AS closures
FROM grid LEFT JOIN c ON c.y = grid.year AND c.m = grid.month GROUP BY ALL
"""

MONTHLY_YEAR_OVER_YEAR_SQL = f"""
WITH g AS ({MONTH_YEAR_CLOSURES_SQL}),
l AS (SELECT *, lag(closures) OVER (PARTITION BY month ORDER BY year) AS prev FROM g)
SELECT year, month, closures,
  CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 AND closures = 0 THEN 0.0 WHEN prev = 0 THEN 'infinity'::DOUBLE
       ELSE 100.0 * (closures - prev) / prev END AS pct_change
FROM l
"""

ANNUAL_CLOSURE_TOTALS_SQL = """
WITH y AS (SELECT year(closed_on)::INTEGER AS year, count(*) AS closures FROM companies
           WHERE closed_on IS NOT NULL AND year(closed_on) >= 2023 GROUP BY 1)
SELECT a.year, a.closures, 100.0 * (a.closures - b.closures) / b.closures AS pct_change
FROM y a LEFT JOIN y b ON b.year = a.year - 1
"""

TOP_SECTORS_BY_CLOSURES_SQL = """
WITH lk AS (SELECT trim(code) AS code, min(trim(label)) AS label FROM activity_codes_raw
            WHERE code IS NOT NULL AND NOT contains(code, 'SECTION') GROUP BY 1),
t AS (SELECT sector_code, count(*) AS closures FROM companies WHERE closed = 1 AND sector_code IS NOT NULL
      GROUP BY 1 ORDER BY closures DESC, sector_code LIMIT 10)
SELECT t.sector_code, t.closures, lk.label, t.sector_code || ' – ' || lk.label AS display,
  row_number() OVER (ORDER BY t.closures DESC, t.sector_code)::INTEGER AS rank
FROM t LEFT JOIN lk ON lk.code = t.sector_code
"""

LEGAL_FORM_MIX_SQL = """
WITH p AS (SELECT 'total' AS panel, legal_form FROM companies
           UNION ALL SELECT CASE WHEN closed = 1 THEN 'closed' ELSE 'open' END, legal_form FROM companies
           WHERE closed IN (0, 1)),
c AS (SELECT panel, legal_form, count(*) AS companies FROM p GROUP BY ALL)
SELECT panel, legal_form, companies, 100.0 * companies / sum(companies) OVER (PARTITION BY panel) AS share_pct,
  panel = 'closed' AND row_number() OVER (PARTITION BY panel ORDER BY companies DESC, legal_form) = 1 AS dominant
FROM c
"""

HEADCOUNT_MIX_SQL = """
WITH p AS (SELECT 'total' AS panel, headcount_band FROM companies
           UNION ALL SELECT CASE WHEN closed = 1 THEN 'closed' ELSE 'open' END, headcount_band FROM companies
           WHERE closed IN (0, 1)),
grid AS (SELECT panel, unnest(range(0, 12)) AS headcount_band
         FROM (SELECT unnest(['total', 'closed', 'open']) AS panel)),
c AS (SELECT g.panel, g.headcount_band::INTEGER AS headcount_band, count(p.panel) AS companies
      FROM grid g LEFT JOIN p ON p.panel = g.panel AND p.headcount_band = g.headcount_band GROUP BY ALL),
s AS (SELECT *, CASE WHEN sum(companies) OVER (PARTITION BY panel) > 0
                 THEN 100.0 * companies / sum(companies) OVER (PARTITION BY panel) ELSE 0.0 END AS share_pct FROM c)
SELECT panel, headcount_band, companies, share_pct,
  sum(CASE WHEN headcount_band <= 1 THEN share_pct ELSE 0 END) OVER (PARTITION BY panel) AS small_share_pct
FROM s
"""

CLOSURE_RATE_BY_HEADCOUNT_SQL = """
SELECT headcount_band, count(*) AS total, count(*) FILTER (WHERE closed = 1) AS closed,
  round_even(100.0 * count(*) FILTER (WHERE closed = 1) / count(*), 2) AS pct
FROM companies GROUP BY 1
"""

SOCIAL_ECONOMY_RESILIENCE_SQL = """
SELECT is_ess, count(*) AS companies, round_even(100.0 * (1 - avg(closed)), 2) AS survival_pct
FROM companies GROUP BY 1
"""

DEPARTMENT_CLOSURE_RATE_SQL = """
WITH base AS (SELECT * FROM companies WHERE department IS NOT NULL),
s AS (SELECT coalesce(max(year(closed_on)) - min(year(closed_on)) + 1, 1) AS span, avg(closed) AS m FROM base),
d AS (SELECT department, count(*) AS companies, count(*) FILTER (WHERE closed = 1) AS closures, avg(closed) AS m
      FROM base GROUP BY 1),
r AS (SELECT d.department, d.companies, d.closures, round_even(100.0 * d.m / s.span, 2) AS rate,
        100.0 * s.m / s.span AS national FROM d, s)
SELECT department, companies, closures, rate, national, rate - national AS gap,
  quantile_cont(rate, 0.05) OVER () AS p5, quantile_cont(rate, 0.95) OVER () AS p95
FROM r
"""

DEPARTMENT_LEADERS_SQL = f"""
WITH r AS ({DEPARTMENT_CLOSURE_RATE_SQL}),
m AS (SELECT * FROM r WHERE NOT starts_with(department, '97'))
SELECT * FROM (
  SELECT 'worst' AS side, row_number() OVER (ORDER BY rate DESC, department)::INTEGER AS rank, department, rate, gap
  FROM m QUALIFY rank <= 3
  UNION ALL
  SELECT 'best', row_number() OVER (ORDER BY rate ASC, department)::INTEGER, department, rate, gap
  FROM m QUALIFY row_number() OVER (ORDER BY rate ASC, department) <= 3)
"""

DEPARTMENT_MATURITY_SQL = """
WITH d AS (SELECT department, count(*) AS open_companies, round_even(100.0 * avg((age > 10)::INTEGER), 2) AS mature_pct
           FROM companies WHERE closed = 0 AND department IS NOT NULL GROUP BY 1)
SELECT *, avg(mature_pct) OVER () AS national FROM d
"""

DEPARTMENT_LONGEVITY_SQL = """
WITH d AS (SELECT department, count(*) AS closures, avg(age) AS mean_closure_age
           FROM companies WHERE closed = 1 AND department IS NOT NULL GROUP BY 1)
SELECT *, avg(mean_closure_age) OVER () AS national FROM d
"""

LONGEVITY_DECILES_SQL = f"""
WITH d AS ({DEPARTMENT_LONGEVITY_SQL}),
e AS (SELECT quantile_cont(mean_closure_age, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges FROM d)
SELECT department, mean_closure_age,
  least(len(list_filter(edges, lambda x: x < mean_closure_age)) + 1, 10)::INTEGER AS decile
FROM d, e
"""

LARGE_EMPLOYERS_SQL = """
SELECT department, count(*) AS companies, count(*) FILTER (WHERE headcount_band >= 10) AS large,
  count(*) FILTER (WHERE headcount_band >= 10 AND closed = 0) AS large_open,
  count(*) FILTER (WHERE closed = 0) AS open_companies
FROM companies WHERE department IS NOT NULL GROUP BY 1
"""

DEPARTMENT_BENCHMARK_SQL = """
WITH d AS (SELECT department, 100.0 * avg(closed) AS pct, avg(age) FILTER (WHERE closed = 1) AS life
           FROM companies WHERE department IS NOT NULL GROUP BY 1),
n AS (SELECT avg(pct) AS npct, avg(life) AS nlife FROM d)
SELECT department, round_even(pct, 2) AS closure_pct, round_even(life, 1) AS lifespan,
  round_even(npct, 2) AS national_closure_pct, round_even(nlife, 1) AS national_lifespan
FROM d, n WHERE department = '75'
"""

LOCAL_SUMMARY_SQL = """
WITH s AS (SELECT coalesce(max(year(closed_on)) - min(year(closed_on)) + 1, 1) AS span FROM companies)
SELECT count(*) AS companies, 100.0 * avg(closed) / max(s.span) AS annual_rate,
  coalesce(avg(age) FILTER (WHERE closed = 1), 0) AS mean_closure_age
FROM companies, s WHERE department = '75'
"""

LOCAL_POINTS_SQL = """
SELECT siren, name, latitude, longitude, closed, round_even(age, 0)::INTEGER AS age_years,
  coalesce(headcount_band, 1) AS headcount_band
FROM companies WHERE department = '75'
"""

DEPARTMENT_TARGET_ENCODING_SQL = """
SELECT department, count(*) AS companies, avg(closed) AS closure_rate FROM companies GROUP BY 1
"""

CHECK_STATUS_DATES_SQL = """
SELECT count(*) FILTER (WHERE closed = 0) AS open_companies, count(*) FILTER (WHERE closed_on IS NULL)
    AS null_closure_dates,
  count(*) FILTER (WHERE closed = 0) = count(*) FILTER (WHERE closed_on IS NULL) AS consistent,
  count(*) FILTER (WHERE closed = 0 AND closed_on IS NOT NULL) AS open_with_date,
  count(*) FILTER (WHERE closed = 1 AND closed_on IS NULL) AS closed_without_date
FROM companies
"""

DEPARTMENT_SECTOR_OPTIONS_SQL = """
SELECT DISTINCT department, sector_code, sector FROM companies
WHERE department IS NOT NULL AND sector_code IS NOT NULL AND sector IS NOT NULL
"""

RELATIVE_SIZE_SQL = """
SELECT siren, sector_code, headcount_band,
  headcount_band - avg(headcount_band) OVER (PARTITION BY sector_code) AS relative_size
FROM companies
"""

CATEGORY_FREQUENCIES_SQL = """
WITH l AS (SELECT 'sector_code' AS variable, sector_code AS level FROM companies
           UNION ALL SELECT 'legal_form', legal_form FROM companies),
c AS (SELECT variable, level, count(*) AS rows FROM l GROUP BY ALL),
t AS (SELECT *, 100.0 * rows / sum(rows) OVER (PARTITION BY variable) AS pct,
        min(level) OVER (PARTITION BY variable) AS base FROM c)
SELECT variable, level, rows, pct, pct < 0.1 AS rare, rows < 6000 AS niche,
  CASE WHEN pct < 0.1 AND level <> base THEN
    CASE WHEN variable = 'sector_code' THEN 'Autres_Secteurs' ELSE 'Autres_Status' END ELSE level END
    AS pooled_level
FROM t WHERE level IS NOT NULL
"""

SECTOR_MAPPING_SQL = """
WITH r AS (SELECT CASE WHEN length(regexp_replace(trim(sector_code), '\\.0$', '')) < 2
                  THEN lpad(regexp_replace(trim(sector_code), '\\.0$', ''), 2, '0')
                  ELSE regexp_replace(trim(sector_code), '\\.0$', '') END AS code, siren, sector
           FROM companies WHERE sector_code IS NOT NULL)
SELECT code, arg_max(sector, (siren, sector)) AS label FROM r GROUP BY 1
"""

TOP_SECTORS_BY_RATE_SQL = """
WITH s AS (SELECT sector_code, count(*) AS companies, 100.0 * avg(closed) AS rate FROM companies
           WHERE sector_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 500)
SELECT sector_code, companies, round_even(rate, 1) AS rate_pct,
  row_number() OVER (ORDER BY rate DESC, sector_code)::INTEGER AS rank
FROM s QUALIFY rank <= 10
"""

SECTOR_DETERIORATION_SQL = """
WITH s AS (SELECT sector_code, count(*) AS companies,
             count(*) FILTER (WHERE year(closed_on) = 2023) AS base_closures,
             count(*) FILTER (WHERE year(closed_on) = 2024) AS current_closures
           FROM companies WHERE sector_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 500)
SELECT sector_code, companies, base_closures, current_closures,
  round_even(100.0 * (current_closures - base_closures) / companies, 2) AS change_pts
FROM s ORDER BY change_pts DESC, 100.0 * (current_closures - base_closures) / companies DESC, sector_code LIMIT 10
"""

DEDUP_COMPANIES_ORACLE_SQL = DEDUP_COMPANIES_SQL

CHECK_IDS_SQL = """
WITH s AS (SELECT * FROM register_extract WHERE starts_with(siren, '0')),
t AS (SELECT codedepartementetablissement AS d, count(*) AS c FROM s GROUP BY 1 ORDER BY c DESC, d LIMIT 10)
SELECT (SELECT count(*) FROM s) AS ids, (SELECT count(*) FROM s WHERE length(siren) <> 9) AS wrong_length,
  (SELECT count(*) - count(DISTINCT siren) FROM s) AS duplicates,
  (SELECT coalesce(list(d ORDER BY c DESC, d), []) FROM t) AS top_departments
"""

VALUE_COUNTS_SQL = """
SELECT trancheeffectifsunitelegale AS value, count(*) AS rows,
  count(*) / sum(count(*)) OVER () AS share
FROM register_extract WHERE trancheeffectifsunitelegale IS NOT NULL GROUP BY 1
"""

SURVIVAL_LABELS_SQL = f"""
SELECT siren, age AS lower, CASE WHEN closed = 1 THEN age ELSE 'infinity'::DOUBLE END AS upper,
  closed::INTEGER AS event
FROM ({DEDUP_COMPANIES_SQL}) WHERE age > 0
"""

BUILD_MASTER_PREDICTIONS_SQL = MASTER_SQL

FRAGILITY_PROJECTION_SQL = f"""
WITH m AS ({MASTER_SQL}),
d AS (SELECT department, count(*) AS companies, 100.0 * avg((prob_3y > 10)::INTEGER) AS pct_fragile,
        count(*) FILTER (WHERE prob_3y > 10 AND NOT prob_1y > 10) AS volume
      FROM m WHERE closed = 0 AND NOT starts_with(department, '97') GROUP BY 1)
SELECT department, companies, pct_fragile, volume,
  CASE WHEN avg(pct_fragile) OVER () = 0 THEN 100.0 ELSE 100.0 * pct_fragile / avg(pct_fragile) OVER () END
    AS fragility_index,
  sum(volume) OVER () AS total_volume
FROM d
"""

FRAGILE_SECTORS_SQL = f"""
WITH m AS ({MASTER_SQL}),
s AS (SELECT sector_code, count(*) AS companies, 100.0 * avg((prob_3y > 10)::INTEGER) AS pct_fragile
      FROM m WHERE closed = 0 AND NOT starts_with(department, '97') GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY pct_fragile DESC, sector_code)::INTEGER AS rank FROM s QUALIFY rank <= 5
"""

SEGMENT_SUMMARY_SQL = f"""
WITH m AS ({MASTER_SQL}),
b AS (SELECT CASE WHEN prob_3y > 30 THEN '🔴 CRITIQUE' WHEN prob_3y > 10 THEN '🟠 SURVEILLANCE'
                  WHEN prob_3y > 1 THEN '🟡 STABLE' ELSE '🟢 SOLIDE' END AS band, age FROM m WHERE closed = 0)
SELECT band, count(*) AS companies, avg(age) AS mean_age, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM b GROUP BY 1
"""

PROFILE_CONTRAST_SQL = f"""
WITH m AS (SELECT *, (legal_form = '5710')::INTEGER AS cj_5710 FROM ({MASTER_SQL}) WHERE closed = 0),
a AS (SELECT
  avg(headcount_band) FILTER (WHERE prob_3y > 90) AS h1, avg(headcount_band) FILTER (WHERE prob_3y < 75) AS l1,
  avg(is_ess) FILTER (WHERE prob_3y > 90) AS h2, avg(is_ess) FILTER (WHERE prob_3y < 75) AS l2,
  avg(age) FILTER (WHERE prob_3y > 90) AS h3, avg(age) FILTER (WHERE prob_3y < 75) AS l3,
  avg(cj_5710) FILTER (WHERE prob_3y > 90) AS h4, avg(cj_5710) FILTER (WHERE prob_3y < 75) AS l4 FROM m)
SELECT 'headcount_band' AS feature, h1 AS mean_high, l1 AS mean_low, h1 - l1 AS difference FROM a
UNION ALL SELECT 'is_ess', h2, l2, h2 - l2 FROM a
UNION ALL SELECT 'age', h3, l3, h3 - l3 FROM a
UNION ALL SELECT 'cj_5710', h4, l4, h4 - l4 FROM a
"""

CRITICAL_SECTORS_SQL = f"""
WITH m AS ({MASTER_SQL})
SELECT sector_code, count(*) AS companies,
  row_number() OVER (ORDER BY count(*) DESC, sector_code)::INTEGER AS rank
FROM m WHERE status = '🔴 CRITIQUE' GROUP BY 1 QUALIFY rank <= 5
"""

DEPARTMENT_ALERT_RATE_SQL = f"""
WITH m AS ({MASTER_SQL})
SELECT department, count(*) AS companies,
  100.0 * avg((status = '🟢 SAIN')::INTEGER) AS pct_sain,
  100.0 * avg((status = '🟡 OBSERVATION')::INTEGER) AS pct_observation,
  100.0 * avg((status = '🟠 VIGILANCE')::INTEGER) AS pct_vigilance,
  100.0 * avg((status = '🔴 CRITIQUE')::INTEGER) AS pct_critique,
  100.0 * avg((status = '⚫ FERMÉ')::INTEGER) AS pct_closed,
  pct_critique + pct_vigilance AS alert_rate
FROM m GROUP BY 1
"""

HORIZON_SUMMARY_SQL = f"""
WITH m AS ({MASTER_SQL}),
l AS (SELECT 1 AS horizon, prob_1y AS p, NULL::DOUBLE AS inc FROM m
      UNION ALL SELECT 2, prob_2y, prob_2y - prob_1y FROM m
      UNION ALL SELECT 3, prob_3y, prob_3y - prob_2y FROM m)
SELECT horizon, count(p) AS count, avg(p) AS mean, stddev_samp(p) AS std, min(p) AS min,
  quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q75, max(p) AS max,
  avg(inc) AS mean_increase, sum(inc) AS total_increase
FROM l GROUP BY 1
"""

DEPARTMENT_DRIFT_SQL = f"""
WITH m AS ({MASTER_SQL}),
d AS (SELECT department, avg(prob_1y) AS mean_1y, avg(prob_2y) AS mean_2y, avg(prob_3y) AS mean_3y,
        avg(prob_3y) - avg(prob_1y) AS drift FROM m GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY drift DESC, department)::INTEGER AS rank,
  count(*) FILTER (WHERE drift > 0) OVER () AS rising
FROM d
"""

THRESHOLD_EXCEEDANCE_SQL = f"""
WITH m AS ({MASTER_SQL})
SELECT 1 AS horizon, count(*) FILTER (WHERE prob_1y > 10) AS above, 100.0 * above / count(*) AS pct FROM m
UNION ALL SELECT 2, count(*) FILTER (WHERE prob_2y > 10), 100.0 * count(*) FILTER (WHERE prob_2y > 10) / count(*)
FROM m
UNION ALL SELECT 3, count(*) FILTER (WHERE prob_3y > 10), 100.0 * count(*) FILTER (WHERE prob_3y > 10) / count(*)
FROM m
"""


def _cls(col: str) -> str:
    return (f"CASE WHEN {col} > 0 AND {col} <= 10 THEN 'Sain' WHEN {col} > 10 AND {col} <= 50 THEN 'Vigilance' "
            f"WHEN {col} > 50 AND {col} <= 100 THEN 'Critique' END")


TRANSITION_MATRIX_SQL = f"""
WITH m AS ({MASTER_SQL}),
c AS (SELECT {_cls('prob_1y')} AS class_1y, {_cls('prob_3y')} AS class_3y FROM m),
g AS (SELECT class_1y, class_3y, count(*) AS companies FROM c
      WHERE class_1y IS NOT NULL AND class_3y IS NOT NULL GROUP BY ALL)
SELECT class_1y, class_3y, companies,
  round_even(100.0 * companies / sum(companies) OVER (PARTITION BY class_1y), 2) AS pct
FROM g
"""

RISK_ACCELERATION_SQL = f"""
WITH m AS ({MASTER_SQL}),
d AS (SELECT department, 100.0 * (avg((prob_3y > 10)::INTEGER) - avg((prob_1y > 10)::INTEGER)) AS acceleration
      FROM m GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY acceleration DESC, department)::INTEGER AS rank FROM d QUALIFY rank <= 10
"""

COMPARE_DEPARTMENTS_SQL = f"""
WITH m AS ({MASTER_SQL})
SELECT department, count(*) AS companies, avg(prob_1y) AS mean_1y, avg(prob_3y) AS mean_3y,
  avg(prob_3y) - avg(prob_1y) AS difference,
  count(*) FILTER (WHERE prob_3y > 10) - count(*) FILTER (WHERE prob_1y > 10) AS newly_above
FROM m WHERE department IN ('21', '13') GROUP BY 1
"""

RISK_HISTOGRAM_SQL = f"""
WITH m AS ({MASTER_SQL}),
l AS (SELECT 1 AS horizon, prob_1y AS p FROM m UNION ALL SELECT 2, prob_2y FROM m UNION ALL SELECT 3, prob_3y FROM m),
b AS (SELECT horizon, least(floor(p / (100.0 / 30)) + 1, 30)::INTEGER AS bin FROM l WHERE p BETWEEN 0 AND 100)
SELECT horizon, '' AS "group", bin, (bin - 1) * (100.0 / 30) AS lower, bin * (100.0 / 30) AS upper,
  count(*) AS companies
FROM b GROUP BY ALL
"""

MATURE_CRITICAL_SQL = f"""
WITH m AS ({MASTER_SQL})
SELECT siren, name, department, sector_code, age, prob_3y, count(*) OVER () AS total
FROM m WHERE status = '🔴 CRITIQUE' AND age > 10
"""

RISKIEST_COMPANIES_SQL = f"""
WITH m AS (SELECT * FROM ({MASTER_SQL}) WHERE closed = 0)
SELECT 'riskiest' AS side, row_number() OVER (ORDER BY prob_3y DESC, siren)::INTEGER AS rank, siren, name,
  department, sector_code, age, prob_3y FROM m QUALIFY rank <= 10
UNION ALL
SELECT 'safest', row_number() OVER (ORDER BY prob_3y ASC, siren)::INTEGER, siren, name, department, sector_code,
  age, prob_3y FROM m QUALIFY row_number() OVER (ORDER BY prob_3y ASC, siren) <= 10
"""

TOP_SECTORS_PER_DEPARTMENT_SQL = f"""
WITH m AS ({MASTER_SQL}),
g AS (SELECT department, sector_code, count(*) AS companies, avg(prob_3y) AS mean_3y FROM m GROUP BY ALL)
SELECT department, row_number() OVER (PARTITION BY department ORDER BY mean_3y DESC, sector_code)::INTEGER AS rank,
  sector_code, companies, mean_3y
FROM g QUALIFY rank <= 3
"""

RISK_CALIBRATION_BY_BAND_SQL = f"""
WITH s AS ({SCORED_COMPANIES_SQL}),
p AS (SELECT *, {_risk(2)} AS p2, {_risk(3)} AS p3 FROM s),
b AS (SELECT *, CASE WHEN p2 > 20 THEN '🔴 CRITIQUE' WHEN p2 > 10 THEN '🟠 VIGILANCE' WHEN p2 > 5 THEN '🟡 OBSERVATION'
                ELSE '🟢 SAIN' END AS status FROM p)
SELECT status, count(*) AS companies, avg(p3) AS mean_prob_3y, 100.0 * avg(closed) AS closed_share,
  avg(age) AS mean_age
FROM b GROUP BY 1
"""

RISK_BAND_SCHEMES_SQL = f"""
WITH s AS (SELECT *, {_risk(1)} AS p1, {_risk(2)} AS p2, {_risk(3)} AS p3, {_risk(5)} AS prob_5y
           FROM ({SCORED_COMPANIES_SQL}) WHERE closed = 0)
SELECT siren, prob_5y,
  CASE WHEN p3 > 30 THEN '🔴 CRITIQUE' WHEN p3 > 10 THEN '🟠 SURVEILLANCE' WHEN p3 > 1 THEN '🟡 STABLE'
       ELSE '🟢 SOLIDE' END AS three_year,
  CASE WHEN p1 > 15 THEN '🔴 CRITIQUE (Immédiat)' WHEN p2 > 25 THEN '🟠 ALERTE (Moyen terme)'
       WHEN p3 > 35 THEN '🟡 FRAGILE (Long terme)' ELSE '🟢 SOLIDE' END AS cascade,
  CASE WHEN prob_5y > 0 AND prob_5y <= 5 THEN '🟢 Très Solide' WHEN prob_5y > 5 AND prob_5y <= 10 THEN '🟡 Stable'
       WHEN prob_5y > 10 AND prob_5y <= 20 THEN '🟠 Fragile' WHEN prob_5y > 20 AND prob_5y <= 100 THEN '🔴 Critique'
       END AS five_year,
  {_cls('p2')} AS transition
FROM s
"""

COMPOUND_RISK_SQL = f"""
WITH m AS (SELECT siren, prob_1y / 100.0 AS p FROM ({MASTER_SQL}) WHERE closed = 0)
SELECT siren, round_even(p, 6) AS risk_index,
  greatest(round_even(1 - (1 - p) * 0.95, 2), 0) AS risk_1y,
  greatest(round_even(1 - (1 - p) * (0.95 * 0.92), 2), 0) AS risk_2y,
  greatest(round_even(1 - (1 - p) * (0.95 * 0.92 * 0.88), 2), 0) AS risk_3y,
  CASE WHEN 1 - (1 - p) * (0.95 * 0.92 * 0.88) < 0.10 THEN '🟢 SAIN'
       WHEN 1 - (1 - p) * (0.95 * 0.92 * 0.88) < 0.25 THEN '🟡 OBSERVATION'
       WHEN 1 - (1 - p) * (0.95 * 0.92 * 0.88) < 0.50 THEN '🟠 VIGILANCE' ELSE '🔴 CRITIQUE' END AS status
FROM m
"""

CALIBRATED_RISK_SQL = f"""
SELECT siren, 100.0 / (1 + exp(-((ln(1) - (mu - 2.5)) / 1.5))) AS risk_1y,
  100.0 / (1 + exp(-((ln(2) - (mu - 2.5)) / 1.5))) AS risk_2y,
  100.0 / (1 + exp(-((ln(3) - (mu - 2.5)) / 1.5))) AS risk_3y
FROM ({SCORED_COMPANIES_SQL}) WHERE closed = 0
"""

REMAINING_LIFE_SQL = f"""
SELECT siren, exp(mu) AS expected_life, greatest(exp(mu) - age, 0) AS remaining,
  exp(mu) - age <= 1 AS within_1y, exp(mu) - age <= 2 AS within_2y, exp(mu) - age <= 3 AS within_3y
FROM ({SCORED_COMPANIES_SQL}) WHERE closed = 0
"""

RISK_PERCENTILE_SQL = f"""
SELECT siren, mu,
  100.0 * ((rank() OVER (ORDER BY mu DESC)) + (count(*) OVER (PARTITION BY mu) - 1) / 2.0) / count(*) OVER ()
    AS risk_index
FROM ({SCORED_COMPANIES_SQL})
"""

HORIZON_ALERTS_SQL = f"""
SELECT siren, risk_index, risk_index > 85 AS alert_1y, risk_index > 70 AS alert_2y, risk_index > 55 AS alert_3y,
  CASE WHEN risk_index > 85 THEN '🔴 CRITIQUE : Risque de fermeture imminent'
       WHEN risk_index > 70 THEN '🟠 VIGILANCE : Fragilité à moyen terme'
       WHEN risk_index > 55 THEN '🟡 OBSERVATION : Secteur/Profil instable'
       ELSE '🟢 SAIN : Profil de survie solide' END AS advice
FROM ({RISK_PERCENTILE_SQL})
"""

RANK_PROBABILITIES_SQL = f"""
SELECT siren, risk_index,
  round_even(100.0 / (1 + exp(-(risk_index - 85) / 3)), 2) AS prob_1y,
  round_even(100.0 / (1 + exp(-(risk_index - 70) / 5)), 2) AS prob_2y,
  round_even(100.0 / (1 + exp(-(risk_index - 55) / 7)), 2) AS prob_3y,
  CASE WHEN risk_index <= 55 THEN '🟢 SAIN' WHEN risk_index <= 70 THEN '🟡 OBSERVATION'
       WHEN risk_index <= 85 THEN '🟠 VIGILANCE' ELSE '🔴 CRITIQUE' END AS status
FROM ({RISK_PERCENTILE_SQL})
"""

SECTOR_ALERT_SUMMARY_SQL = f"""
WITH r AS ({RISK_PERCENTILE_SQL}),
j AS (SELECT r.risk_index, s.sector_code FROM r JOIN ({SCORED_COMPANIES_SQL}) s USING (siren))
SELECT sector_code, count(*) AS volume, 100.0 * avg((risk_index > 85)::INTEGER) AS alert_1y_pct,
  100.0 * avg((risk_index > 70)::INTEGER) AS alert_2y_pct, 100.0 * avg((risk_index > 55)::INTEGER) AS alert_3y_pct,
  (alert_1y_pct + alert_2y_pct + alert_3y_pct) / 3 AS fragility
FROM j GROUP BY 1 HAVING count(*) > 100
"""

RISK_QUINTILE_DEPARTMENTS_SQL = f"""
WITH m AS (SELECT * FROM ({MASTER_SQL}) WHERE closed = 0),
r AS (SELECT department, avg(closed) AS dept_rate FROM companies GROUP BY 1),
j AS (SELECT m.prob_3y, r.dept_rate FROM m LEFT JOIN r USING (department)),
e AS (SELECT quantile_cont(prob_3y, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS edges FROM j),
q AS (SELECT j.*, e.edges, len(list_filter(list_slice(e.edges, 2, 6), lambda x: x < prob_3y)) + 1 AS quintile FROM j, e)
SELECT quintile::INTEGER AS quintile, edges[quintile] AS lower, edges[quintile + 1] AS upper, count(*) AS companies,
  avg(dept_rate) AS mean_dept_rate
FROM q WHERE quintile <= 5 GROUP BY quintile, edges
"""

CONCORDANCE_INDEX_SQL = f"""
WITH s AS (SELECT age AS t, closed AS e, -mu AS r FROM ({SCORED_COMPANIES_SQL})),
p AS (SELECT count(*) AS comparable_pairs, count(*) FILTER (WHERE a.r > b.r) AS concordant_pairs,
        count(*) FILTER (WHERE a.r = b.r) AS tied_pairs
      FROM s a JOIN s b ON a.e = 1 AND (a.t < b.t OR (a.t = b.t AND b.e = 0)))
SELECT *, CASE WHEN comparable_pairs > 0 THEN (concordant_pairs + 0.5 * tied_pairs) / comparable_pairs END
  AS c_index
FROM p
"""

ROC_AUC_CLOSURE_SQL = f"""
WITH s AS (SELECT closed AS y, -mu AS sc FROM ({SCORED_COMPANIES_SQL})),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s),
w AS (SELECT sum(CASE WHEN a.sc > b.sc THEN 1.0 WHEN a.sc = b.sc THEN 0.5 ELSE 0 END) AS wins
      FROM s a JOIN s b ON a.y = 1 AND b.y = 0)
SELECT pos AS positives, neg AS negatives, CASE WHEN pos > 0 AND neg > 0 THEN wins / (pos * neg) END AS auc FROM c, w
"""

AFT_NLOGLIK_SQL = f"""
WITH s AS (SELECT closed, age AS t, mu, sigma, 1 / (1 + exp(-((ln(age) - mu) / sigma))) AS p
           FROM ({SCORED_COMPANIES_SQL}) WHERE age > 0)
SELECT count(*) AS rows, count(*) FILTER (WHERE closed = 1) AS closed_rows,
  avg(CASE WHEN closed = 1 THEN -ln(p * (1 - p) / (sigma * t)) ELSE -ln(1 - p) END) AS nloglik
FROM s
"""

PREPARE_REQUESTS_SQL = """
WITH r AS (SELECT * EXCLUDE (_rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, age_estime NULLS FIRST) AS _rn
             FROM scoring_requests) WHERE _rn = 1),
rates AS (SELECT department, avg(closed) AS rate FROM companies GROUP BY 1),
freq AS (SELECT sector_code AS code, 100.0 * count(*) / (SELECT count(*) FROM companies) AS pct FROM companies
         WHERE sector_code IS NOT NULL GROUP BY 1),
base AS (SELECT min(code) AS b FROM freq),
p AS (SELECT r.*, upper(trim(code_departement)) AS dept,
        CASE WHEN length(trim(code_ape)) < 2 THEN lpad(trim(code_ape), 2, '0') ELSE trim(code_ape) END AS code
      FROM r)
SELECT request_id, coalesce(age_estime, 0.0) AS age, coalesce(tranche_effectif_num, 0) AS headcount_band,
  coalesce(is_ess, 0) AS is_ess, coalesce(rates.rate, 0.05) AS dept_risk,
  CASE WHEN p.code = base.b THEN NULL WHEN freq.code IS NULL THEN NULL WHEN freq.pct < 0.1 THEN 'Autres_Secteurs'
       ELSE p.code END AS sector_slot,
  CASE WHEN substr(categorie_juridique, 1, 4) = '5710' THEN 1 ELSE 0 END AS cj_5710
FROM p LEFT JOIN rates ON rates.department = p.dept LEFT JOIN freq ON freq.code = p.code, base
"""

SECTOR_SEASONALITY_SQL = """
WITH c AS (SELECT * FROM companies WHERE closed_on IS NOT NULL),
l AS (SELECT max(year(closed_on)) AS last FROM c),
y AS (SELECT CASE WHEN l.last IS NULL THEN 2025
                  WHEN l.last = 2026 AND EXISTS (SELECT 1 FROM c WHERE year(closed_on) = l.last - 1) THEN l.last - 1
                  ELSE l.last END AS year FROM l),
top AS (SELECT sector_code FROM companies WHERE closed = 1 AND sector_code IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, sector_code LIMIT 10),
grid AS (SELECT sector_code, unnest(range(1, 13)) AS month FROM top)
SELECT g.sector_code, g.month::INTEGER AS month, y.year::INTEGER AS year,
  (SELECT count(*) FROM c WHERE c.sector_code = g.sector_code AND year(c.closed_on) = y.year
     AND month(c.closed_on) = g.month) AS closures
FROM grid g, y
"""

MISSING_REPORT_SQL = """
WITH u AS (FROM register_extract UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
m AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL OR regexp_full_match(v, '[\\s\\x{0B}\\p{Z}\\x{FEFF}]*'))
        AS missing FROM u GROUP BY 1),
n AS (SELECT count(*) AS n FROM register_extract)
SELECT column_name, 'string' AS data_type, missing, round_even(100.0 * missing / n, 2) AS missing_pct FROM m, n
"""

PROFILE_TABLE_SQL = """
WITH u AS (FROM register_extract UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
n AS (SELECT count(*) AS total FROM register_extract)
SELECT column_name, 'string' AS data_type, n.total AS rows, count(v) AS non_null, n.total - count(v) AS nulls,
  round_even(100.0 * (n.total - count(v)) / n.total, 2) AS null_pct, count(DISTINCT v) AS "distinct"
FROM u, n GROUP BY column_name, n.total
"""

FILING_INVENTORY_SQL = """
WITH b AS (SELECT file_name, arg_max(body, (fetched_at, body)) AS body FROM filing_responses GROUP BY 1),
o AS (SELECT file_name, body::JSON AS j FROM b WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT')
SELECT regexp_replace(file_name, '\\.json$', '') AS siren,
  coalesce(json_array_length(j, '$.bilans'), 0)::INTEGER AS pdf_filings,
  coalesce(json_array_length(j, '$.bilansSaisis'), 0)::INTEGER AS structured_filings,
  coalesce([substr(x, 1, 4) FOR x IN json_extract_string(j, '$.bilansSaisis[*].dateCloture') IF x IS NOT NULL],
           []::VARCHAR[]) AS years
FROM o
"""

FIRST_LINE_ITEM_SQL = """
WITH b AS (SELECT file_name, arg_max(body, (fetched_at, body)) AS body FROM filing_responses GROUP BY 1),
o AS (SELECT file_name, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j FROM b),
l AS (SELECT file_name, from_json(json_extract(j, '$.bilansSaisis[0].bilanSaisi.bilan.detail.pages[0].liasses'),
                                  '[{"code": "VARCHAR", "m1": "VARCHAR"}]') AS items FROM o),
h AS (SELECT file_name, trim(list_filter(items, lambda x: x.code = 'BJ')[1].m1) AS m1 FROM l)
SELECT regexp_replace(file_name, '\\.json$', '') AS siren,
  CASE WHEN regexp_full_match(m1, '[+-]?[0-9]+') THEN m1::BIGINT END AS value
FROM h
"""

PENDING_FILING_IDS_SQL = """
WITH listed AS (SELECT unnest(json_extract_string(body::JSON, '$[*]')) AS x FROM id_lists
                WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
cleaned AS (SELECT regexp_replace(trim(x), '\\.0$', '') AS v FROM listed WHERE x IS NOT NULL AND trim(x) <> ''),
ids AS (SELECT siren FROM filings_store
        UNION SELECT regexp_replace(file_name, '\\.json$', '') FROM filing_backups
        UNION SELECT CASE WHEN length(v) < 9 THEN lpad(v, 9, '0') ELSE v END FROM cleaned)
SELECT DISTINCT siren FROM companies
WHERE siren IS NOT NULL AND siren NOT IN (SELECT siren FROM ids WHERE siren IS NOT NULL)
"""

BUILD_ACTIVITY_LOOKUP_SQL = """
SELECT regexp_replace(code, '^[\\s\\x{0B}\\p{Z}\\x{FEFF}]+|[\\s\\x{0B}\\p{Z}\\x{FEFF}]+$', '', 'g') AS code_ape,
  regexp_replace(label, '^[\\s\\x{0B}\\p{Z}\\x{FEFF}]+|[\\s\\x{0B}\\p{Z}\\x{FEFF}]+$', '', 'g') AS libelle_ape
FROM activity_codes_raw WHERE code IS NOT NULL AND NOT contains(code, 'SECTION')
"""

COMPARE_DATASETS_SQL = """
WITH c AS (SELECT table_name, column_name FROM information_schema.columns
           WHERE table_name IN ('companies', 'register_extract')),
o AS (SELECT a.table_name AS dataset, count(*) AS columns,
        list(a.column_name ORDER BY a.column_name) FILTER (WHERE b.column_name IS NULL) AS only_here
      FROM c a LEFT JOIN c b ON b.column_name = a.column_name AND b.table_name <> a.table_name GROUP BY 1),
s AS (SELECT 'companies' AS dataset, count(*) AS rows, count(DISTINCT siren) AS distinct_ids FROM companies
      UNION ALL SELECT 'register_extract', count(*), count(DISTINCT siren) FROM register_extract)
SELECT o.dataset, s.rows, o.columns::INTEGER AS columns, s.distinct_ids, coalesce(o.only_here, []::VARCHAR[]) AS only_here
FROM o JOIN s USING (dataset)
"""

# Product-limit survival: each closing age thins the sector by the share of companies that reached it and closed there.
SECTOR_LIFE_TABLE_SQL = f"""
WITH c AS (SELECT sector_code, age, closed FROM ({DEDUP_COMPANIES_SQL}) WHERE age > 0),
y AS (SELECT s.sector_code, t.year FROM (SELECT DISTINCT sector_code FROM c) s, (SELECT unnest(range(1, 36)) AS year) t),
steps AS (SELECT a.sector_code, a.age, 1 - a.d / (SELECT count(*) FROM c WHERE c.sector_code = a.sector_code AND c.age >= a.age) AS stay
          FROM (SELECT sector_code, age, count(*) AS d FROM c WHERE closed = 1 GROUP BY ALL) a)
SELECT y.sector_code, y.year::INT AS year,
  (SELECT count(*) FROM c WHERE c.sector_code = y.sector_code AND c.age >= y.year) AS at_risk,
  (SELECT count(*) FROM c WHERE c.sector_code = y.sector_code AND c.closed = 1 AND c.age > y.year - 1 AND c.age <= y.year) AS closures,
  100.0 * coalesce((SELECT product(stay) FROM steps WHERE steps.sector_code = y.sector_code AND steps.age <= y.year), 1) AS survival_pct
FROM y WHERE at_risk > 0
"""

STATUS_CHANGES_SQL = f"""
WITH s AS (SELECT DISTINCT siren, scored_at, {_risk(2)} AS p FROM risk_scores WHERE mu IS NOT NULL),
l AS (SELECT *, CASE WHEN p > 20 THEN '🔴 CRITIQUE' WHEN p > 10 THEN '🟠 VIGILANCE' WHEN p > 5 THEN '🟡 OBSERVATION' ELSE '🟢 SAIN' END AS status FROM s),
b AS (SELECT *, lag(scored_at) OVER w AS old_at, lag(status) OVER w AS old_status, lag(p) OVER w AS old_p,
        row_number() OVER (PARTITION BY siren ORDER BY scored_at DESC) AS place FROM l WINDOW w AS (PARTITION BY siren ORDER BY scored_at))
SELECT siren, old_at AS previous_scored_at, scored_at, old_status AS previous_status, status, old_p AS previous_prob_2y, p AS prob_2y, p > old_p AS worse
FROM b JOIN ({DEDUP_COMPANIES_SQL}) USING (siren) WHERE place = 1 AND closed = 0 AND status <> old_status
"""

MODEL_DRIFT_BY_SCORING_DATE_SQL = f"""
WITH s AS (SELECT DISTINCT siren, scored_at, CASE WHEN mu IS NOT NULL THEN {_risk(3)} END AS p FROM risk_scores),
g AS (SELECT siren, scored_at, p - lag(p) OVER (PARTITION BY siren ORDER BY scored_at) AS change FROM s WHERE p IS NOT NULL)
SELECT CAST(date_trunc('week', s.scored_at) AS DATE) AS week, count(*) AS scores, count(*) FILTER (WHERE p IS NULL) AS failed,
  avg(p) AS mean_prob_3y, count(change) AS rescored, avg(change) AS mean_change
FROM s LEFT JOIN g ON s.siren = g.siren AND s.scored_at = g.scored_at GROUP BY 1
"""

JOBS_AT_RISK_SQL = f"""
WITH c AS (
  SELECT *, [0, 1, 3, 6, 10, 20, 50, 100, 200, 250, 500, 1000][headcount_band + 1] AS staff,
    CASE WHEN age <= 0 THEN 1 ELSE 1 / (1 + exp(greatest(-50, least(50, (ln(nullif(greatest(age, 0), 0)) - mu) / sigma)))) END AS s0,
    1 / (1 + exp(greatest(-50, least(50, (ln(age + 1) - mu) / sigma)))) AS s1,
    1 / (1 + exp(greatest(-50, least(50, (ln(age + 3) - mu) / sigma)))) AS s3
  FROM ({SCORED_COMPANIES_SQL}) WHERE closed = 0)
SELECT department, sector_code, count(*) AS companies, sum(1 - s1 / s0) AS closures_1y, sum(1 - s3 / s0) AS closures_3y,
  sum(staff)::BIGINT AS jobs, sum(staff * (1 - s3 / s0)) AS jobs_at_risk_3y
FROM c GROUP BY CUBE (department, sector_code)
"""

DEPARTMENT_SCORECARD_SQL = """
SELECT *, closure_pct - national_closure_pct AS gap FROM (
  SELECT *, avg(closure_pct) OVER () AS national_closure_pct FROM (
    SELECT department, count(*) AS companies, round_even(100.0 * avg(closed), 2) AS closure_pct,
      count(*) FILTER (closed = 0) AS open_companies,
      round_even(100.0 * avg((age > 10)::INTEGER) FILTER (closed = 0), 2) AS mature_pct,
      count(*) FILTER (closed = 0 AND headcount_band >= 10) AS large_open
    FROM companies GROUP BY department))
"""

CATALOG = {
    "compare_datasets": COMPARE_DATASETS_SQL,
    "build_activity_lookup": BUILD_ACTIVITY_LOOKUP_SQL,
    "pending_filing_ids": PENDING_FILING_IDS_SQL,
    "first_line_item": FIRST_LINE_ITEM_SQL,
    "filing_inventory": FILING_INVENTORY_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "missing_report": MISSING_REPORT_SQL,
    "prepare_requests": PREPARE_REQUESTS_SQL,
    "sector_seasonality": SECTOR_SEASONALITY_SQL,
    "concordance_index": CONCORDANCE_INDEX_SQL,
    "roc_auc_closure": ROC_AUC_CLOSURE_SQL,
    "aft_nloglik": AFT_NLOGLIK_SQL,
    "closure_kpis": CLOSURE_KPIS_SQL,
    "age_distribution": AGE_DISTRIBUTION_SQL,
    "closure_rate_by_age": CLOSURE_RATE_BY_AGE_SQL,
    "vulnerability_by_age": VULNERABILITY_BY_AGE_SQL,
    "sector_hazard": SECTOR_HAZARD_SQL,
    "sector_age_rates": SECTOR_AGE_RATES_SQL,
    "monthly_closures": MONTHLY_CLOSURES_SQL,
    "month_year_closures": MONTH_YEAR_CLOSURES_SQL,
    "monthly_year_over_year": MONTHLY_YEAR_OVER_YEAR_SQL,
    "annual_closure_totals": ANNUAL_CLOSURE_TOTALS_SQL,
    "top_sectors_by_closures": TOP_SECTORS_BY_CLOSURES_SQL,
    "legal_form_mix": LEGAL_FORM_MIX_SQL,
    "headcount_mix": HEADCOUNT_MIX_SQL,
    "closure_rate_by_headcount": CLOSURE_RATE_BY_HEADCOUNT_SQL,
    "social_economy_resilience": SOCIAL_ECONOMY_RESILIENCE_SQL,
    "department_closure_rate": DEPARTMENT_CLOSURE_RATE_SQL,
    "department_leaders": DEPARTMENT_LEADERS_SQL,
    "department_maturity": DEPARTMENT_MATURITY_SQL,
    "department_longevity": DEPARTMENT_LONGEVITY_SQL,
    "longevity_deciles": LONGEVITY_DECILES_SQL,
    "large_employers": LARGE_EMPLOYERS_SQL,
    "department_benchmark": DEPARTMENT_BENCHMARK_SQL,
    "local_summary": LOCAL_SUMMARY_SQL,
    "local_points": LOCAL_POINTS_SQL,
    "department_target_encoding": DEPARTMENT_TARGET_ENCODING_SQL,
    "check_status_dates": CHECK_STATUS_DATES_SQL,
    "department_sector_options": DEPARTMENT_SECTOR_OPTIONS_SQL,
    "dedup_companies": DEDUP_COMPANIES_ORACLE_SQL,
    "relative_size": RELATIVE_SIZE_SQL,
    "category_frequencies": CATEGORY_FREQUENCIES_SQL,
    "sector_mapping": SECTOR_MAPPING_SQL,
    "top_sectors_by_rate": TOP_SECTORS_BY_RATE_SQL,
    "sector_deterioration": SECTOR_DETERIORATION_SQL,
    "check_ids": CHECK_IDS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "survival_labels": SURVIVAL_LABELS_SQL,
    "build_master_predictions": BUILD_MASTER_PREDICTIONS_SQL,
    "fragility_projection": FRAGILITY_PROJECTION_SQL,
    "fragile_sectors": FRAGILE_SECTORS_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "profile_contrast": PROFILE_CONTRAST_SQL,
    "critical_sectors": CRITICAL_SECTORS_SQL,
    "department_alert_rate": DEPARTMENT_ALERT_RATE_SQL,
    "horizon_summary": HORIZON_SUMMARY_SQL,
    "department_drift": DEPARTMENT_DRIFT_SQL,
    "threshold_exceedance": THRESHOLD_EXCEEDANCE_SQL,
    "transition_matrix": TRANSITION_MATRIX_SQL,
    "risk_acceleration": RISK_ACCELERATION_SQL,
    "compare_departments": COMPARE_DEPARTMENTS_SQL,
    "risk_histogram": RISK_HISTOGRAM_SQL,
    "mature_critical": MATURE_CRITICAL_SQL,
    "riskiest_companies": RISKIEST_COMPANIES_SQL,
    "top_sectors_per_department": TOP_SECTORS_PER_DEPARTMENT_SQL,
    "risk_calibration_by_band": RISK_CALIBRATION_BY_BAND_SQL,
    "risk_band_schemes": RISK_BAND_SCHEMES_SQL,
    "compound_risk": COMPOUND_RISK_SQL,
    "calibrated_risk": CALIBRATED_RISK_SQL,
    "remaining_life": REMAINING_LIFE_SQL,
    "risk_percentile": RISK_PERCENTILE_SQL,
    "horizon_alerts": HORIZON_ALERTS_SQL,
    "rank_probabilities": RANK_PROBABILITIES_SQL,
    "sector_alert_summary": SECTOR_ALERT_SUMMARY_SQL,
    "risk_quintile_departments": RISK_QUINTILE_DEPARTMENTS_SQL,
    "sector_life_table": SECTOR_LIFE_TABLE_SQL,
    "status_changes": STATUS_CHANGES_SQL,
    "jobs_at_risk": JOBS_AT_RISK_SQL,
    "department_scorecard": DEPARTMENT_SCORECARD_SQL,
    "model_drift_by_scoring_date": MODEL_DRIFT_BY_SCORING_DATE_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every report that has an independent statement."""
    return dict(CATALOG)
