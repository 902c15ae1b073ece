"""DuckDB SQL equivalents of the jobs in ``jobs.generation``."""

from gridtally.jobs.sql_fragments import (
    GENERATION_ROWS,
    MONTH,
    SECTOR_ROWS,
    VALID_PERIOD,
)

_ANNUAL_GRID = f"""
WITH cells AS (SELECT location, year, category, sum(value) AS value FROM {GENERATION_ROWS} GROUP BY ALL),
slots AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM fuel_labels WHERE feed = 'generation')) AS category
    FROM (SELECT DISTINCT location, year FROM cells)
),
grid AS (
    SELECT location, year, category,
           CASE WHEN count(value) OVER (PARTITION BY location, category) = 0 THEN 0 ELSE value END AS value
    FROM slots LEFT JOIN cells USING (location, year, category)
)"""

GENERATION_SHARES_SQL = f"""{_ANNUAL_GRID}
SELECT *, value / nullif(sum(value) OVER (PARTITION BY location, year), 0) AS share FROM grid
"""

GENERATION_TOTALS_SQL = f"""{_ANNUAL_GRID},
units AS (
    SELECT location, generation_units AS unit FROM {GENERATION_ROWS} WHERE generation_units IS NOT NULL
    GROUP BY location, unit
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, unit) = 1
)
SELECT * FROM grid LEFT JOIN units USING (location)
"""

GENERATION_WIDE_TABLE_SQL = f"""
SELECT location, sectorid, year,
       sum(value) FILTER (category = 'Coal') AS coal,
       sum(value) FILTER (category = 'Hydro') AS hydro,
       sum(value) FILTER (category = 'Gas') AS gas,
       sum(value) FILTER (category = 'Oil') AS oil,
       sum(value) FILTER (category = 'Nuclear') AS nuclear,
       sum(value) FILTER (category = 'Wind') AS wind,
       sum(value) FILTER (category = 'Solar') AS solar,
       sum(value) FILTER (category = 'Wood/Waste') AS wood_waste,
       sum(value) FILTER (category = 'Geothermal') AS geothermal,
       sum(value) AS total
FROM {SECTOR_ROWS} GROUP BY location, sectorid, year
"""

RANK_CATEGORIES_SQL = f"""
WITH latest AS (SELECT * FROM {GENERATION_ROWS} QUALIFY year = max(year) OVER (PARTITION BY location)),
cells AS (SELECT location, category, year, sum(value) AS value FROM latest GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY location ORDER BY round(value, 6) DESC, category)::INTEGER AS rank FROM cells
"""

GENERATION_ROLLUP_SQL = f"""
SELECT CASE grouping(location, year, category)
           WHEN 0 THEN 'location_year_category' WHEN 1 THEN 'location_year' WHEN 4 THEN 'year_category'
           WHEN 5 THEN 'year' ELSE 'all' END AS level,
       location, year, category, sum(value) AS value, count(*) AS records, count(DISTINCT location) AS locations
FROM {GENERATION_ROWS}
GROUP BY GROUPING SETS ((location, year, category), (location, year), (year, category), (year), ())
HAVING count(*) > 0
"""

TRAILING_TWELVE_MONTH_MIX_SQL = f"""
WITH cells AS (
    SELECT location, {MONTH} AS month, category, sum(value) AS value
    FROM {GENERATION_ROWS} WHERE {VALID_PERIOD} GROUP BY ALL
),
windows AS (
    SELECT m.location, m.month, c.category, sum(c.value) AS value, count(*)::INTEGER AS months
    FROM (SELECT DISTINCT location, month FROM cells) m
    JOIN cells c ON c.location = m.location AND date_diff('month', c.month, m.month) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT *, value / nullif(sum(value) OVER (PARTITION BY location, month), 0) AS share FROM windows
"""
