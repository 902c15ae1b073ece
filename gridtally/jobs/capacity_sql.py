"""DuckDB SQL equivalents of the jobs in ``jobs.capacity``."""

from gridtally.jobs.sql_fragments import (
    GENERATION_ROWS,
    INVENTORY_ROWS,
    VALID_PERIOD,
    finite_or_null_sql,
    parse_number_sql,
    strip_whitespace_sql,
)

_DECEMBER_CAPACITY = f"""(
    SELECT stateid, year, category, sum(coalesce(capacity_mw, 0)) AS mw FROM {INVENTORY_ROWS}
    WHERE stateid IS NOT NULL AND listed IS NOT NULL AND period LIKE '%-12' AND year BETWEEN 2008 AND 2025
    GROUP BY ALL
)"""

_DECEMBER_GRID = f"""
WITH cells AS {_DECEMBER_CAPACITY},
slots AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM fuel_labels WHERE feed = 'technology')) AS category
    FROM (SELECT DISTINCT stateid, year FROM cells)
),
grid AS (
    SELECT stateid, year, category, sum(cells.mw) OVER (PARTITION BY stateid, year) AS total,
           CASE WHEN count(cells.mw) OVER (PARTITION BY stateid, category) = 0 THEN 0 ELSE cells.mw END AS mw
    FROM slots LEFT JOIN cells USING (stateid, year, category)
)"""

CAPACITY_SHARES_SQL = f"{_DECEMBER_GRID} SELECT stateid, year, category, mw / total AS share FROM grid WHERE total > 0"

CAPACITY_TOTALS_SQL = f"""{_DECEMBER_GRID}
SELECT stateid, year, category, mw / 1000 AS gw,
       bool_or(round(mw / 1000, 9) > 0) OVER (PARTITION BY stateid, category) AS active
FROM grid
"""

CLASSIFY_WITH_DEFAULT_SQL = f"""
SELECT stateid, month, category, count(*) AS records, sum(coalesce(capacity_mw, 0)) AS capacity_mw
FROM {INVENTORY_ROWS} WHERE stateid IS NOT NULL GROUP BY stateid, month, category
"""

_PUBLISHED_ROWS = f"""(
    SELECT area, yyyymm, yyyymm // 100 AS year, value, {strip_whitespace_sql("description")} AS series, {parse_number_sql("value")} AS gw
    FROM monthly_capacity WHERE description IS NOT NULL
)"""
_LAST_NON_NULL_GW = "first(gw ORDER BY yyyymm DESC, gw DESC) FILTER (gw IS NOT NULL)"

LAST_OBSERVATION_SQL = f"""
SELECT area, year, series AS description, {_LAST_NON_NULL_GW} AS gw FROM {_PUBLISHED_ROWS} GROUP BY area, year, series
"""

MERGE_CATEGORIES_SQL = f"""
SELECT area, year, category, sum(gw) AS gw
FROM ({LAST_OBSERVATION_SQL}) JOIN fuel_labels ON feed = 'description' AND label = description
WHERE gw IS NOT NULL GROUP BY area, year, category
"""

CAPACITY_SHARES_LAST_OBSERVED_SQL = f"""
WITH figures AS (
    SELECT area, year, series, {_LAST_NON_NULL_GW} AS gw FROM {_PUBLISHED_ROWS}
    WHERE value IS DISTINCT FROM 'Not Available' AND series NOT ILIKE '%total%'
    GROUP BY area, year, series
),
cells AS (
    SELECT area, year, category, sum(gw) AS gw
    FROM figures JOIN fuel_labels ON feed = 'description' AND label = series GROUP BY ALL
)
SELECT area, year, category, coalesce(gw, 0) / nullif(sum(gw) OVER (PARTITION BY area, year), 0) AS share
FROM (SELECT DISTINCT area, year FROM figures WHERE year >= 2000)
JOIN (SELECT DISTINCT area, category FROM cells) USING (area)
LEFT JOIN cells USING (area, year, category)
"""

_BREAKDOWN_GRID = f"""(
    WITH leaves AS (SELECT *, date AS year, series AS category FROM capacity_breakdown WHERE NOT is_aggregate_series),
    cells AS (
        SELECT entity, year, category, count(*) AS records,
               max({finite_or_null_sql("capacity_share_pct")}) / 100 AS share, max({finite_or_null_sql("capacity_gw")}) AS gw
        FROM leaves
        WHERE category IN (
            'Coal', 'Gas', 'Oil', 'Nuclear', 'Hydro', 'Wind', 'Solar', 'Bioenergy', 'Other fossil', 'Other renewables'
        )
        GROUP BY ALL
    )
    SELECT entity, year, category, CASE WHEN records = 1 THEN share END AS share,
           CASE WHEN records = 1 THEN gw END AS gw, coalesce(records > 1, false) AS duplicate
    FROM (SELECT DISTINCT entity, year FROM leaves WHERE year >= 2000)
    JOIN (SELECT DISTINCT entity, category FROM cells) USING (entity)
    LEFT JOIN cells USING (entity, year, category)
)"""

WORLD_CAPACITY_SHARES_SQL = (
    f"SELECT entity, year, category, share, duplicate FROM {_BREAKDOWN_GRID}"
)

WORLD_CAPACITY_TOTALS_SQL = (
    f"SELECT entity, year, category, gw, duplicate FROM {_BREAKDOWN_GRID}"
)

PIVOT_UNIQUE_SQL = f"""
SELECT entity, year,
       max(gw) FILTER (category = 'Coal') AS coal,
       max(gw) FILTER (category = 'Gas') AS gas,
       max(gw) FILTER (category = 'Oil') AS oil,
       max(gw) FILTER (category = 'Nuclear') AS nuclear,
       max(gw) FILTER (category = 'Hydro') AS hydro,
       max(gw) FILTER (category = 'Wind') AS wind,
       max(gw) FILTER (category = 'Solar') AS solar,
       max(gw) FILTER (category = 'Bioenergy') AS bioenergy,
       max(gw) FILTER (category = 'Other fossil') AS other_fossil,
       max(gw) FILTER (category = 'Other renewables') AS other_renewables,
       coalesce(bool_or(duplicate), false) AS duplicate
FROM (SELECT DISTINCT entity, date AS year FROM capacity_breakdown WHERE NOT is_aggregate_series AND date >= 2000)
LEFT JOIN {_BREAKDOWN_GRID} USING (entity, year) GROUP BY entity, year
"""

CAPACITY_FACTORS_SQL = f"""
WITH output AS (
    SELECT location AS stateid, year, category, sum(value) AS gwh, count(DISTINCT period)::INTEGER AS months
    FROM {GENERATION_ROWS} WHERE {VALID_PERIOD} GROUP BY ALL
)
SELECT stateid AS area, year, category, gwh AS generation_gwh, months, mw AS capacity_mw,
       CASE WHEN mw > 0 THEN 1000 * gwh / (mw * CASE WHEN year % 4 = 0 THEN 8784 ELSE 8760 END) END AS capacity_factor
FROM output JOIN {_DECEMBER_CAPACITY} USING (stateid, year, category)
"""

CAPACITY_SOURCE_COMPARISON_SQL = f"""
WITH published AS (
    SELECT area, year, category, gw AS published_gw FROM ({MERGE_CATEGORIES_SQL}) WHERE year BETWEEN 2008 AND 2025
),
summed AS (SELECT stateid AS area, year, category, mw / 1000 AS inventory_gw FROM {_DECEMBER_CAPACITY})
SELECT area, year, category, inventory_gw, published_gw, inventory_gw / nullif(published_gw, 0) AS ratio
FROM summed FULL JOIN published USING (area, year, category)
"""
