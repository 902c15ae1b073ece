"""DuckDB SQL equivalents of the jobs in ``jobs.fossil``."""

from gridtally.jobs.sql_fragments import (
    CONSUMPTION_ROWS,
    USABLE_MONTHS,
    YEAR,
    parse_number_sql,
)

_ANNUAL_ROWS = rf"""(
    SELECT *, {YEAR} AS year, {parse_number_sql("value")} AS qbtu FROM world_consumption
    WHERE activity_id = '2' AND unit = 'QBTU' AND regexp_full_match(period, '\d{{4}}')
)"""

_PUBLISHED_VALUES = f"""(
    SELECT country_region_id AS area, year, CASE WHEN count(*) = 1 THEN max(qbtu) END AS published_qbtu,
           CASE product_id WHEN '7' THEN 'Coal' WHEN '26' THEN 'Natural Gas' WHEN '5' THEN 'Oil' END AS fuel
    FROM {_ANNUAL_ROWS} WHERE fuel IS NOT NULL GROUP BY area, year, product_id
)"""

PRODUCT_CATALOG_RESOLUTION_SQL = """
WITH catalogs AS (
    SELECT response_id, area, CASE WHEN http_status = 200 AND json_valid(body) THEN body ELSE '{}' END AS document
    FROM api_responses WHERE route = 'facets'
),
searches AS (
    SELECT response_id, area, json_extract(document, '$.response.facets[*]') AS entries,
           unnest(['Coal', 'Natural gas', 'Petroleum and other liquids']) AS target,
           unnest(['7', '26', '5']) AS fallback_id
    FROM catalogs
),
hits AS (
    SELECT *, list_position(
        [contains(lower(json_extract_string(entry, '$.name')), lower(target)) FOR entry IN entries], true
    ) AS place
    FROM searches
)
SELECT response_id, target, area,
       CASE WHEN len(entries) = 0 THEN 'fallback' WHEN place IS NULL THEN 'none' ELSE 'catalog' END AS resolved_by,
       CASE WHEN len(entries) = 0 THEN fallback_id ELSE json_extract_string(entries[place], '$.id') END AS product_id,
       json_extract_string(entries[place], '$.name') AS product_name, (place - 1)::INTEGER AS position
FROM hits
"""

WORLD_FOSSIL_CONSUMPTION_SQL = f"""
WITH latest AS (
    SELECT * FROM ({PRODUCT_CATALOG_RESOLUTION_SQL}) QUALIFY response_id = max(response_id) OVER (PARTITION BY area)
),
cells AS (
    SELECT country_region_id, year, product_name AS product, count(*) AS records, max(qbtu) AS qbtu
    FROM {_ANNUAL_ROWS}
    LEFT JOIN (SELECT area AS country_region_id, list(product_id) AS ids FROM latest GROUP BY area)
    USING (country_region_id)
    WHERE product_name IS NOT NULL AND list_contains(coalesce(ids, ['7', '26', '5']), product_id)
    GROUP BY 1, 2, 3
)
SELECT country_region_id, year, product, CASE WHEN records = 1 THEN qbtu END AS qbtu,
       coalesce(records > 1, false) AS duplicate
FROM (SELECT DISTINCT country_region_id, year FROM cells)
JOIN (SELECT DISTINCT country_region_id, product FROM cells) USING (country_region_id)
LEFT JOIN cells USING (country_region_id, year, product)
"""

WORLD_VS_NATIONAL_CONSUMPTION_SQL = f"""
WITH world AS (
    SELECT CASE product_name WHEN 'Coal' THEN 'Coal' WHEN 'Dry natural gas' THEN 'Natural Gas'
                             WHEN 'Petroleum and other liquids' THEN 'Oil' END AS fuel,
           year, max(qbtu) AS qbtu, count(*) > 1 AS repeated
    FROM {_ANNUAL_ROWS} WHERE country_region_id = 'WORL' AND product_id IN ('7', '26', '5') AND fuel IS NOT NULL
    GROUP BY 1, 2
),
monthly AS (SELECT * FROM {CONSUMPTION_ROWS} WHERE fuel IS NOT NULL AND year >= 1980),
sums AS (
    SELECT area, fuel, year, sum(value) / 1000 AS qbtu, count(*) > count(DISTINCT month) AS repeated
    FROM monthly GROUP BY area, fuel, year
),
own AS (
    SELECT area, fuel, year, coalesce(qbtu, 0) AS qbtu, coalesce(repeated, false) AS repeated
    FROM (SELECT area, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM monthly GROUP BY area)
    JOIN (SELECT DISTINCT area, fuel FROM monthly) USING (area)
    LEFT JOIN sums USING (area, fuel, year)
),
common AS (
    SELECT area, unnest((SELECT list(world) FROM world), recursive := true) FROM (SELECT DISTINCT area FROM monthly)
)
SELECT area, fuel, year, CASE WHEN NOT common.repeated THEN common.qbtu END AS world_qbtu,
       CASE WHEN NOT own.repeated THEN own.qbtu END AS national_qbtu,
       coalesce(common.repeated OR own.repeated, false) AS duplicate
FROM own FULL JOIN common USING (area, fuel, year) WHERE year BETWEEN 1980 AND 2024
"""

RECONCILE_ROLLUP_SQL = f"""
WITH summed AS (
    SELECT area, fuel, year, sum(coalesce(value, 0)) / 1000 AS monthly_qbtu,
           count(DISTINCT month) FILTER (value IS NOT NULL) AS months
    FROM {CONSUMPTION_ROWS} WHERE fuel IS NOT NULL GROUP BY area, fuel, year
)
SELECT area, fuel, year, monthly_qbtu, coalesce(months, 0)::INTEGER AS months, published_qbtu,
       coalesce(round(abs(monthly_qbtu - published_qbtu), 9) < 0.0001, false) AS ok
FROM summed FULL JOIN {_PUBLISHED_VALUES} USING (area, fuel, year)
"""

NATIONAL_SHARE_OF_WORLD_SQL = f"""
WITH years AS (
    SELECT area, fuel, year, sum(value) / 1000 AS national_qbtu FROM {USABLE_MONTHS}
    WHERE fuel IS NOT NULL AND year BETWEEN 1980 AND 2024 GROUP BY area, fuel, year HAVING count(*) = 12
)
SELECT years.*, national_qbtu / nullif(published_qbtu, 0) AS world_share,
       rank() OVER (PARTITION BY fuel, year ORDER BY round(national_qbtu, 9) DESC)::INTEGER AS rank
FROM years LEFT JOIN (SELECT * EXCLUDE (area) FROM {_PUBLISHED_VALUES} WHERE area = 'WORL') USING (fuel, year)
"""

CLASSIFY_KEYWORDS_SQL = """
SELECT country_region_id, product_name,
       CASE WHEN product_name ILIKE '%coal%' THEN 'Coal' WHEN product_name ILIKE '%gas%' THEN 'Gas'
            WHEN product_name ILIKE '%petroleum%' OR product_name ILIKE '%oil%' THEN 'Oil' ELSE 'Other' END AS family,
       count(*) AS records
FROM world_consumption WHERE product_name IS NOT NULL GROUP BY country_region_id, product_name
"""

PRODUCT_FOLDER_EXPORT_SQL = """
SELECT replace(lower(product_name), ' ', '_') AS slug, count(*) AS records, count(DISTINCT country_region_id) AS regions
FROM world_consumption WHERE product_name != '' GROUP BY slug
"""
