"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each feed must be registered as a view of the same name."""

from gridtally.taxonomy import COUNTRY_SOURCES


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or yields null if it is not a finite number."""
    number_expr = rf"regexp_extract({expr}, '^[ \t\n\v\f\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t\n\v\f\r]*$', 1)"
    return finite_or_null_sql(f"try_cast({number_expr} AS DOUBLE)")


def finite_or_null_sql(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def strip_whitespace_sql(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\p{{Z}}\t-\r\x85]+|[\p{{Z}}\t-\r\x85]+$', '', 'g')"
    )


VALID_PERIOD = r"regexp_full_match(period, '[1-9]\d{3}-(0[1-9]|1[0-2])')"
MONTH = "try_cast(period || '-01' AS DATE)"
YEAR = "try_cast(left(period, 4) AS INTEGER)"
CAPACITY_MW = parse_number_sql("coalesce(net_summer_capacity_mw, net_summer_capacity)")

# Generation rows with a known fuel code and a parseable year, across all sectors.
SECTOR_ROWS = rf"""(
    SELECT g.*, category, {YEAR} AS year, coalesce({parse_number_sql("generation")}, 0) AS value
    FROM monthly_generation g JOIN fuel_labels ON feed = 'generation' AND label = fueltypeid
    WHERE regexp_matches(period, '^\d{{4}}')
)"""
GENERATION_ROWS = f"(SELECT * FROM {SECTOR_ROWS} WHERE sectorid = '99')"

# Inventory rows with a valid period. If no label matches, `listed` is null and `category` defaults to 'Other'.
INVENTORY_ROWS = f"""(
    SELECT i.*, {MONTH} AS month, {YEAR} AS year, {CAPACITY_MW} AS capacity_mw,
           category AS listed, coalesce(category, 'Other') AS category
    FROM plant_inventory i LEFT JOIN fuel_labels ON feed = 'technology' AND label = technology
    WHERE {VALID_PERIOD}
)"""
LATEST_FETCHES = f"""(
    SELECT * FROM {INVENTORY_ROWS}
    QUALIFY row_number() OVER (PARTITION BY plantid, unitid, period ORDER BY fetched_at DESC) = 1
)"""

CONSUMPTION_ROWS = f"""(
    SELECT area, msn, period, fetched_at, {MONTH} AS month, {YEAR} AS year, {parse_number_sql("n.value")} AS value,
           CASE msn WHEN 'CLTCBUS' THEN 'Coal' WHEN 'NNTCBUS' THEN 'Natural Gas' WHEN 'PMTCBUS' THEN 'Oil' END AS fuel
    FROM national_consumption n WHERE {VALID_PERIOD}
)"""
USABLE_MONTHS = f"""(
    SELECT * FROM {CONSUMPTION_ROWS} QUALIFY count(*) OVER (PARTITION BY area, msn, month) = 1 AND value IS NOT NULL
)"""

# One row per country, year and source. A missing value is null in `reported` and 0 in `twh`.
_SOURCE_TOTAL = " + ".join(
    f"coalesce({finite_or_null_sql(column)}, 0)" for column in COUNTRY_SOURCES
)
_SOURCE_ROWS = [
    f"""SELECT country, year, iso_code, '{category}' AS category, {finite_or_null_sql(column)} AS reported,
               coalesce(reported, 0) AS twh, total FROM totalled"""
    for column, category in COUNTRY_SOURCES.items()
]
COUNTRY_ROWS = f"""(
    WITH totalled AS (SELECT *, {_SOURCE_TOTAL} AS total FROM country_energy)
    {" UNION ALL ".join(_SOURCE_ROWS)}
)"""
