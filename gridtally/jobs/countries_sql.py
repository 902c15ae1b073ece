"""DuckDB SQL equivalents of the jobs in ``jobs.countries``."""

from gridtally.jobs.sql_fragments import COUNTRY_ROWS, finite_or_null_sql

WORLD_GENERATION_SHARES_SQL = f"""
SELECT country, year, category, twh / nullif(total, 0) AS share FROM {COUNTRY_ROWS}
WHERE year >= 1985 QUALIFY count(reported) OVER (PARTITION BY country, year) > 0
"""

WORLD_GENERATION_TOTALS_SQL = f"""
SELECT country, year, category, twh, bool_or(twh > 0) OVER (PARTITION BY country, category) AS active
FROM {COUNTRY_ROWS} WHERE year >= 1985
"""

SHARES_CSV_EXPORT_SQL = f"""
SELECT year, country,
       max(share) FILTER (category = 'Coal') AS coal,
       max(share) FILTER (category = 'Oil') AS oil,
       max(share) FILTER (category = 'Gas') AS gas,
       max(share) FILTER (category = 'Nuclear') AS nuclear,
       max(share) FILTER (category = 'Hydro') AS hydro,
       max(share) FILTER (category = 'Wind') AS wind,
       max(share) FILTER (category = 'Solar') AS solar,
       max(share) FILTER (category = 'Bioenergy') AS bioenergy,
       max(share) FILTER (category = 'Other Renewables') AS other_renewables
FROM ({WORLD_GENERATION_SHARES_SQL}) GROUP BY year, country
"""

STACK_BANDS_SQL = f"""
WITH shares AS (
    SELECT *, twh / total AS share, list_position(
        ['Coal', 'Hydro', 'Gas', 'Oil', 'Nuclear', 'Wind', 'Solar', 'Bioenergy', 'Other Renewables'], category
    )::INTEGER AS ordinal
    FROM {COUNTRY_ROWS} WHERE year >= 1985 AND total != 0
)
SELECT country, year, category, ordinal,
       coalesce(sum(share) OVER (stack ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower_edge,
       sum(share) OVER stack AS upper_edge
FROM shares WINDOW stack AS (PARTITION BY country, year ORDER BY ordinal)
"""

FIRST_POSITIVE_PERIOD_SQL = f"""
SELECT country, category, min(year) FILTER (reported IS NOT NULL) AS first_reported_year,
       min(year) FILTER (twh > 0) AS first_positive_year, max(year) FILTER (twh > 0) AS last_positive_year,
       bool_or(twh > 0) AS active
FROM {COUNTRY_ROWS} GROUP BY country, category
"""

ELECTRICITY_MEASURE_COVERAGE_SQL = f"""
SELECT year, measure, count(*) AS countries, count({finite_or_null_sql("figure")}) AS reported, reported / countries AS fraction
FROM country_energy UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS('elec')))
GROUP BY year, measure
"""

SHARE_CHANGES_SQL = f"""
WITH shares AS (SELECT *, twh / total AS share FROM {COUNTRY_ROWS} WHERE year >= 1985 AND total > 0)
SELECT s.country, s.year, s.category, s.share,
       CASE WHEN abs(100 * (s.share - p.share)) < 1e-7 THEN 0 ELSE 100 * (s.share - p.share) END AS change_points,
       CASE WHEN p.twh > 0 THEN s.twh / p.twh - 1 END AS growth
FROM shares s JOIN shares p ON p.country = s.country AND p.category = s.category AND p.year = s.year - 1
"""

RENEWABLE_SHARE_RANKING_SQL = f"""
WITH shares AS (
    SELECT country, year, iso_code,
           sum(twh) FILTER (category NOT IN ('Coal', 'Oil', 'Gas', 'Nuclear')) / max(total) AS renewable_share
    FROM {COUNTRY_ROWS} WHERE year >= 1985 AND total > 0 GROUP BY country, year, iso_code
)
SELECT country, year, renewable_share,
       rank() OVER (PARTITION BY year ORDER BY round(renewable_share, 12) DESC)::INTEGER AS rank,
       count(*) OVER (PARTITION BY year) AS countries, world_share
FROM shares LEFT JOIN (SELECT year, renewable_share AS world_share FROM shares WHERE country = 'World') USING (year)
WHERE iso_code IS NOT NULL AND country != 'World'
"""

COAL_CROSSOVER_YEARS_SQL = f"""
WITH figures AS (SELECT * FROM {COUNTRY_ROWS} WHERE year >= 1985 AND reported IS NOT NULL),
duels AS (
    SELECT country, year, s.category AS challenger, s.twh > coal.twh AS leads
    FROM figures s JOIN figures coal USING (country, year)
    WHERE coal.category = 'Coal' AND s.category IN ('Gas', 'Wind', 'Solar')
),
marked AS (
    SELECT *, leads AND NOT lag(leads) OVER (PARTITION BY country, challenger ORDER BY year) AS crosses FROM duels
)
SELECT country, challenger, min(year) FILTER (crosses) AS first_crossover,
       (count(*) FILTER (crosses))::INTEGER AS crossovers,
       CASE WHEN last(leads ORDER BY year) THEN max(year) FILTER (crosses) END AS leading_since
FROM marked GROUP BY country, challenger HAVING bool_or(crosses)
"""

SHARE_TRENDS_SQL = f"""
WITH fits AS (
    SELECT country, category, count(*)::INTEGER AS years, covar_pop(twh / total, year) / var_pop(year) AS gradient,
           avg(twh / total) + gradient * (2030 - avg(year)) AS projection
    FROM {COUNTRY_ROWS} WHERE year >= 2000 AND total > 0 GROUP BY country, category HAVING count(*) >= 5
)
SELECT country, category, years, CASE WHEN abs(gradient) < 1e-9 THEN 0 ELSE gradient END AS slope,
       CASE WHEN abs(projection) < 1e-9 THEN 0 ELSE projection END AS share_2030
FROM fits
"""
