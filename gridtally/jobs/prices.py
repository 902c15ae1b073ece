"""Jobs that process the commodity price workbooks. Pass ``folder`` to read from it instead of the landed workbooks."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import checkpoint_to_table, run_concurrently
from gridtally.plans import prices
from gridtally.sinks.journal import Journal
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.feeds import NATIONAL_CONSUMPTION, Entities, read_feed
from gridtally.sources.landed import read_workbooks
from gridtally.sources.workbooks import get_unreadable_workbooks


def energy_price_parity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Parse monthly gas and oil prices from each workbook, adding oil in dollars per MMBtu for comparison with gas.

    Unreadable workbooks are written to ``quarantine``. Workbooks with no monthly rows, or without the expected price
    sheet (in which case the first sheet is read), are listed in ``irregular``.
    """
    sheets_df = checkpoint_to_table(
        prices.read_fuel_sheets(read_workbooks(spark, data_dir, folder, entities))
    )
    return Store(spark, out_dir, "energy_price_parity").publish(
        prices.parse_fuel_prices(sheets_df).select(
            "workbook_id", "area", "month", *prices.FUEL_COLUMNS, "oil_mmbtu"
        ),
        quarantine=get_unreadable_workbooks(sheets_df),
        irregular=prices.find_malformed_workbooks(sheets_df),
    )


def workbook_price_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Upsert all workbook versions into a single table of current monthly prices per commodity.

    The latest version that has a price takes precedence, so the upsert is idempotent and order-independent. The table
    is a journal to which each run appends only its own prices. Unreadable workbooks are written to ``quarantine``.
    """
    sheets_df = checkpoint_to_table(
        prices.read_price_sheets(read_workbooks(spark, data_dir, folder))
    )
    store = Store(spark, out_dir, "workbook_price_table")
    updates_df = prices.current_prices(prices.parse_commodity_prices(sheets_df))
    journal = Journal(store, RESULT, prices.current_prices)
    run_concurrently(
        lambda: journal.append(updates_df),
        lambda: store.write(QUARANTINE, get_unreadable_workbooks(sheets_df)),
    )
    return journal.read(updates_df.schema).select(
        *prices.PRICE_KEY, "price", "unit", "workbook_id"
    )


def oil_gas_price_ratio(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute annual mean oil and gas prices per MMBtu and the oil-to-gas ratio, using each area's latest data."""
    return prices.compute_oil_gas_ratios(
        prices.read_fuel_sheets(read_workbooks(spark, data_dir, folder))
    )


def fossil_cost_as_of(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute monthly oil and gas consumption costs in millions of dollars, using an as-of join to area prices."""
    sheets_df = prices.read_fuel_sheets(read_workbooks(spark, data_dir, folder))
    return prices.compute_fossil_costs(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION), sheets_df
    )
