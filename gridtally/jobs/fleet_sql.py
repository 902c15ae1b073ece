"""DuckDB SQL equivalents of the jobs in ``jobs.fleet``."""

from gridtally.jobs.sql_fragments import CAPACITY_MW, INVENTORY_ROWS, LATEST_FETCHES

INVENTORY_STORE_BUILD_SQL = f"""
SELECT plantid, unitid, month, year, stateid, technology, category, capacity_mw, versions
FROM {LATEST_FETCHES}
JOIN (SELECT plantid, unitid, month, count(DISTINCT fetched_at) AS versions FROM {INVENTORY_ROWS} GROUP BY ALL)
USING (plantid, unitid, month)
"""

UNIT_HISTORY_SQL = f"""
WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY plantid, unitid ORDER BY month) -
           row_number() OVER (PARTITION BY plantid, unitid, stateid, entityid, technology, capacity_mw ORDER BY month)
           AS island
    FROM {LATEST_FETCHES}
),
versions AS (
    SELECT plantid, unitid, stateid, entityid, technology, capacity_mw, island,
           min(month) AS valid_from, count(*) AS snapshots
    FROM islands GROUP BY ALL
)
SELECT plantid, unitid, valid_from,
       lead(valid_from) OVER (PARTITION BY plantid, unitid ORDER BY valid_from) AS valid_to,
       stateid, entityid, technology, capacity_mw, snapshots
FROM versions
"""

FLEET_ADDITIONS_RETIREMENTS_SQL = f"""
WITH later AS (
    SELECT stateid, year, category, plantid, unitid, coalesce(capacity_mw, 0) AS mw
    FROM {LATEST_FETCHES} WHERE period LIKE '%-12' AND stateid IS NOT NULL
),
earlier AS (SELECT * REPLACE (year + 1 AS year) FROM later),
moves AS (
    SELECT *, true AS added FROM later ANTI JOIN earlier USING (stateid, year, category, plantid, unitid)
    UNION ALL
    SELECT *, false FROM earlier ANTI JOIN later USING (stateid, year, category, plantid, unitid)
)
SELECT stateid, year, category,
       count(*) FILTER (added) AS added_units, coalesce(sum(mw) FILTER (added), 0) AS added_mw,
       count(*) FILTER (NOT added) AS retired_units, coalesce(sum(mw) FILTER (NOT added), 0) AS retired_mw
FROM moves SEMI JOIN (SELECT stateid, year FROM later INTERSECT SELECT stateid, year FROM earlier) USING (stateid, year)
GROUP BY stateid, year, category
"""

LATEST_PERIOD_ROWS_SQL = f"""
SELECT stateid, period, plantid, unitid, technology, capacity_mw FROM {LATEST_FETCHES}
WHERE stateid IS NOT NULL QUALIFY period = max(period) OVER (PARTITION BY stateid)
"""

TOP_PLANTS_SQL = f"""
WITH plants AS (
    SELECT stateid, period, plantid, count(*) AS units, sum(coalesce(capacity_mw, 0)) AS capacity_mw
    FROM ({LATEST_PERIOD_ROWS_SQL}) GROUP BY stateid, period, plantid
)
SELECT stateid, row_number() OVER (PARTITION BY stateid ORDER BY round(capacity_mw, 6) DESC, plantid)::INTEGER AS rank,
       period, plantid, units, capacity_mw,
       capacity_mw / nullif(sum(capacity_mw) OVER (PARTITION BY stateid), 0) AS share
FROM plants QUALIFY rank <= 10
"""

SORT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY period, stateid NULLS LAST, capacity_mw DESC NULLS LAST, plantid, unitid)
       AS position, *
FROM (SELECT period, stateid, {CAPACITY_MW} AS capacity_mw, plantid, unitid FROM plant_inventory)
"""
