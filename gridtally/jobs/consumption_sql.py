"""DuckDB SQL equivalents of the jobs in ``jobs.consumption``."""

from gridtally.jobs.sql_fragments import CONSUMPTION_ROWS, USABLE_MONTHS

MONTHLY_FOSSIL_CONSUMPTION_SQL = f"""
WITH cells AS (
    SELECT area, month, fuel, count(*) AS records, max(value) AS value
    FROM {CONSUMPTION_ROWS} WHERE fuel IS NOT NULL AND year >= 1973 GROUP BY area, month, fuel
)
SELECT area, month,
       max(value) FILTER (fuel = 'Coal' AND records = 1) AS coal_consumption,
       max(value) FILTER (fuel = 'Natural Gas' AND records = 1) AS natural_gas_consumption,
       max(value) FILTER (fuel = 'Oil' AND records = 1) AS petroleum_consumption,
       max(records) > 1 AS duplicate
FROM cells GROUP BY area, month
"""

RESAMPLE_SUM_SQL = f"""
WITH sums AS (
    SELECT area, msn, year, sum(value) / 1000 AS qbtu, count(*) - count(DISTINCT month) AS repeats
    FROM {CONSUMPTION_ROWS} GROUP BY area, msn, year
)
SELECT area, msn, year, coalesce(qbtu, 0) AS qbtu, coalesce(repeats, 0) AS repeats
FROM (SELECT area, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM sums GROUP BY area)
JOIN (SELECT DISTINCT area, msn FROM sums) USING (area)
LEFT JOIN sums USING (area, msn, year)
"""

PREVIEW_ROWS_SQL = """
SELECT area,
       row_number() OVER (PARTITION BY area ORDER BY period, msn, value NULLS LAST, unit NULLS LAST)::INT AS position,
       period, msn, value, unit
FROM national_consumption QUALIFY position <= 5
"""

LOOKUP_PERIOD_SQL = f"""
SELECT area, month, value, coalesce(sum(value) OVER (PARTITION BY area), 0) / 1000 AS year_qbtu
FROM {CONSUMPTION_ROWS} WHERE msn = 'NNTCBUS' AND year = 2020
"""

YEAR_SPINE_SQL = f"""
WITH spans AS (
    SELECT area, year(min(month)) + (month(min(month)) > 1)::INTEGER AS first_year, max(year) AS last_year
    FROM {CONSUMPTION_ROWS} GROUP BY area
)
SELECT area, year, make_date(year, 1, 1) AS year_start, year::VARCHAR AS year_text, year || '-12' AS december_key
FROM (SELECT area, unnest(generate_series(first_year, last_year, 5))::INTEGER AS year FROM spans)
"""

CONSUMPTION_GAPS_SQL = f"""
WITH present AS (SELECT DISTINCT area, msn, month FROM {CONSUMPTION_ROWS} WHERE value IS NOT NULL),
steps AS (SELECT *, lead(month) OVER (PARTITION BY area, msn ORDER BY month) AS resumes FROM present)
SELECT area, msn, (month + INTERVAL 1 MONTH)::DATE AS gap_start, (resumes - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month, resumes) - 1)::INTEGER AS months
FROM steps WHERE months > 0
"""

CONSUMPTION_ANOMALIES_SQL = f"""
WITH usable AS (SELECT *, month(month) AS season FROM {USABLE_MONTHS}),
centres AS (SELECT area, msn, season, median(value) AS typical FROM usable GROUP BY ALL HAVING count(*) >= 5),
spreads AS (
    SELECT area, msn, season, typical, median(abs(value - typical)) AS spread
    FROM usable JOIN centres USING (area, msn, season) GROUP BY area, msn, season, typical
)
SELECT area, msn, month, value, typical, 0.6745 * (value - typical) / spread AS score
FROM usable JOIN spreads USING (area, msn, season) WHERE spread != 0 AND abs(score) > 3.5
"""
