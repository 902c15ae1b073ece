"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from gridtally.jobs.sql_fragments import (
    CONSUMPTION_ROWS,
    GENERATION_ROWS,
    INVENTORY_ROWS,
    VALID_PERIOD,
    parse_number_sql,
)

STREAM_GENERATION_SHARES_SQL = f"""
SELECT *, value / nullif(sum(value) OVER (PARTITION BY location, year), 0) AS share
FROM (SELECT location, year, category, sum(value) AS value, count(*) AS records FROM {GENERATION_ROWS} GROUP BY ALL)
"""

STREAM_REVISION_UPSERT_SQL = f"""
SELECT location, period, sectorid, fueltypeid, {parse_number_sql("r.generation")} AS generation, revision_id, fetched_at
FROM generation_revisions r WHERE fueltypeid IS NOT NULL AND {VALID_PERIOD}
QUALIFY row_number() OVER (
    PARTITION BY location, period, sectorid, fueltypeid ORDER BY fetched_at DESC, revision_id DESC
) = 1
"""

STREAM_CURRENT_FLEET_SQL = f"""
SELECT plantid, unitid, min(period) AS first_period, max(period) AS last_period,
       last(stateid ORDER BY period, fetched_at) AS stateid,
       last(technology ORDER BY period, fetched_at) AS technology,
       last(i.capacity_mw ORDER BY period, fetched_at) FILTER (i.capacity_mw IS NOT NULL) AS capacity_mw,
       max(period) FILTER (i.capacity_mw IS NOT NULL) AS capacity_period
FROM {INVENTORY_ROWS} i GROUP BY plantid, unitid
"""

STREAM_INVENTORY_INTAKE_SQL = f"""
WITH records AS (
    SELECT DISTINCT plantid, unitid, period, fetched_at, stateid,
           epoch_us(fetched_at) > epoch_us(month + INTERVAL 120 DAY) AS is_late
    FROM {INVENTORY_ROWS} WHERE stateid IS NOT NULL
)
SELECT stateid, period, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
FROM records GROUP BY stateid, period
"""

STREAM_CONSUMPTION_YEAR_CLOSE_SQL = f"""
WITH months AS (
    SELECT area, msn, year, month, last(value ORDER BY fetched_at, value) AS figure, min(fetched_at) AS arrived_at
    FROM {CONSUMPTION_ROWS} WHERE fuel IS NOT NULL AND value IS NOT NULL GROUP BY area, msn, year, month
)
SELECT area, msn, year, sum(figure) / 1000 AS qbtu, max(arrived_at) AS completed_at
FROM months GROUP BY area, msn, year HAVING count(*) = 12
"""

STREAM_FETCH_HEALTH_SQL = """
SELECT route, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (attempt > 1) AS retries
FROM api_responses GROUP BY route, window_start
"""
