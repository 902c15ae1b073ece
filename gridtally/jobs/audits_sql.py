"""DuckDB SQL reference queries for ``jobs.audits``."""

from gridtally.jobs.audits import RECORD_FEEDS
from gridtally.jobs.sql_fragments import (
    CONSUMPTION_ROWS,
    GENERATION_ROWS,
    INVENTORY_ROWS,
    MONTH,
    VALID_PERIOD,
    finite_or_null_sql,
    parse_number_sql,
    strip_whitespace_sql,
)

PROFILE_FEEDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS table_name, '{column}' AS column_name, {position} AS position,
           {len(feed.columns)} AS column_count, count(*) AS row_count,
           count(*) FILTER ("{column}" IS NULL) AS null_count, count(*) = 0 AS is_empty
    FROM {feed.name}"""
    for feed in RECORD_FEEDS
    for position, column in enumerate(feed.columns, start=1)
)

LABEL_INVENTORY_SQL = f"""
WITH labelled AS (
    SELECT 'generation' AS feed, fueltypeid AS label, location AS entity FROM monthly_generation
    UNION ALL SELECT 'technology', technology, stateid FROM plant_inventory
    UNION ALL SELECT 'description', {strip_whitespace_sql("description")}, area FROM monthly_capacity
)
SELECT feed, label, category, count(*) AS records, count(DISTINCT entity) AS entities
FROM labelled LEFT JOIN fuel_labels USING (feed, label) WHERE label IS NOT NULL GROUP BY ALL
"""

UNIT_AUDIT_SQL = """
WITH described AS (
    SELECT 'national' AS feed, area AS region, msn AS series, NULL AS activity, unit FROM national_consumption
    UNION ALL SELECT 'world', country_region_name, product_name, activity_name, unit FROM world_consumption
)
SELECT *, count(unit) OVER (PARTITION BY feed, region, series, activity) > 1 AS mixed_units
FROM (SELECT *, count(*) AS records FROM described GROUP BY ALL)
"""

NUMBER_PARSE_AUDIT_SQL = f"""
WITH texts AS (
    SELECT 'monthly_generation' AS table_name, generation AS raw_text FROM monthly_generation
    UNION ALL SELECT 'plant_inventory', coalesce(net_summer_capacity_mw, net_summer_capacity) FROM plant_inventory
    UNION ALL SELECT 'monthly_capacity', value FROM monthly_capacity
    UNION ALL SELECT 'national_consumption', value FROM national_consumption
    UNION ALL SELECT 'world_consumption', value FROM world_consumption
)
SELECT *, records / sum(records) OVER (PARTITION BY table_name) AS fraction
FROM (SELECT *, count(*) AS records FROM texts GROUP BY ALL)
QUALIFY raw_text IS NOT NULL AND {parse_number_sql("raw_text")} IS NULL
"""

DUPLICATE_KEYS_SQL = f"""
WITH keyed AS (
    SELECT 'national_consumption' AS table_name, area AS entity, period, msn AS series, {parse_number_sql("value")} AS measure
    FROM national_consumption
    UNION ALL SELECT 'world_consumption', country_region_id, period, product_name, {parse_number_sql("value")}
    FROM world_consumption WHERE activity_id = '2' AND unit = 'QBTU'
    UNION ALL SELECT 'capacity_breakdown', entity, date::VARCHAR, series, {finite_or_null_sql("capacity_gw")}
    FROM capacity_breakdown WHERE NOT is_aggregate_series
)
SELECT table_name, entity, period, series, count(*) AS records, min(measure) AS low, max(measure) AS high,
       count(DISTINCT coalesce(measure, 'NaN'::DOUBLE)) > 1 AS conflict
FROM keyed WHERE series IS NOT NULL GROUP BY table_name, entity, period, series HAVING count(*) > 1
"""

PERIOD_EXTENT_SQL = f"""
WITH keyed AS (
    SELECT 'monthly_generation' AS table_name, location AS entity, fueltypeid AS series, period
    FROM monthly_generation WHERE sectorid = '99'
    UNION ALL SELECT 'plant_inventory', stateid, technology, period FROM plant_inventory
    UNION ALL SELECT 'national_consumption', area, msn, period FROM national_consumption
),
extents AS (
    SELECT table_name, entity, series, min({MONTH}) AS first_month, max({MONTH}) AS last_month,
           count(DISTINCT period) AS months
    FROM keyed WHERE entity IS NOT NULL AND series IS NOT NULL AND {VALID_PERIOD} GROUP BY ALL
)
SELECT *, date_diff('month', last_month, max(last_month) OVER (PARTITION BY table_name))::INTEGER AS months_behind
FROM extents
"""

SECTOR_RECONCILIATION_SQL = f"""
WITH figures AS (
    SELECT *, {parse_number_sql("generation")} AS value FROM monthly_generation
    WHERE {VALID_PERIOD} AND fueltypeid IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, period, fueltypeid, sectorid ORDER BY fetched_at DESC, value DESC
    ) = 1
)
SELECT location, period, fueltypeid, whole.value AS published, sum(part.value) AS sector_sum,
       count(*)::INTEGER AS sectors
FROM figures whole JOIN figures part USING (location, period, fueltypeid)
WHERE whole.sectorid = '99' AND part.sectorid != '99'
GROUP BY 1, 2, 3, 4 HAVING round(abs(published - sector_sum), 9) >= 0.0001
"""

CANONICAL_OBSERVATIONS_SQL = f"""
WITH observed AS (
    SELECT 'generation' AS feed, location AS entity, {MONTH} AS day, category, {parse_number_sql("generation")} AS amount,
           'GWh' AS unit
    FROM {GENERATION_ROWS} WHERE {VALID_PERIOD}
    UNION ALL SELECT 'capacity', stateid, month, listed, capacity_mw / 1000, 'GW' FROM {INVENTORY_ROWS}
    UNION ALL SELECT 'consumption', area, month, replace(fuel, 'Natural ', ''), value / 1000, 'QBTU'
    FROM {CONSUMPTION_ROWS}
    UNION ALL SELECT 'published_capacity', entity, make_date(date, 1, 1), series, {finite_or_null_sql("capacity_gw")}, 'GW'
    FROM capacity_breakdown WHERE NOT is_aggregate_series AND date BETWEEN 1000 AND 9999
)
SELECT feed, entity, day AS period, category, sum(amount) AS value, unit
FROM observed WHERE entity IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""
