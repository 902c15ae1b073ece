"""DuckDB SQL queries that reproduce the results of ``jobs.revisions``."""

from gridtally.jobs.sql_fragments import VALID_PERIOD, YEAR, parse_number_sql

_RANKED_VERSIONS = f"""
WITH versions AS (
    SELECT location, period, sectorid, fueltypeid, {parse_number_sql("raw.generation")} AS generation, fetched_at, revision_id
    FROM (SELECT * FROM monthly_generation UNION ALL BY NAME SELECT * FROM generation_revisions) raw
    WHERE fueltypeid IS NOT NULL AND {VALID_PERIOD}
),
ranked AS (
    SELECT *,
           bool_or(revision_id IS NULL) OVER (PARTITION BY location, period, sectorid, fueltypeid) AS in_base,
           row_number() OVER (
               PARTITION BY location, period, sectorid, fueltypeid
               ORDER BY fetched_at DESC, revision_id DESC NULLS LAST, generation DESC NULLS LAST
           ) = 1 AS wins,
           revision_id IS NULL AND row_number() OVER (
               PARTITION BY location, period, sectorid, fueltypeid, revision_id IS NULL
               ORDER BY fetched_at DESC, generation DESC NULLS LAST
           ) = 1 AS wins_in_base
    FROM versions
)"""

GENERATION_REVISION_MERGE_SQL = f"""{_RANKED_VERSIONS}
SELECT location, period, sectorid, fueltypeid, generation, fetched_at, revision_id,
       CASE WHEN revision_id IS NULL THEN 'kept' WHEN in_base THEN 'updated' ELSE 'inserted' END AS change
FROM ranked WHERE wins
"""

GENERATION_TOTALS_REFRESH_SQL = f"""{_RANKED_VERSIONS}
SELECT location, {YEAR} AS year, category,
       sum(coalesce(generation, 0)) FILTER (wins_in_base) AS value_before,
       sum(coalesce(generation, 0)) FILTER (wins) AS value_after,
       count(revision_id) FILTER (wins) AS revised_keys
FROM ranked JOIN fuel_labels ON feed = 'generation' AND label = fueltypeid
WHERE sectorid = '99'
GROUP BY 1, 2, 3 HAVING count(revision_id) > 0
"""
