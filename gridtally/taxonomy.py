"""Feed codes and their mappings to fuel categories."""

# Fuel codes of the monthly generation feed.
GENERATION_CODES = {
    "COW": "Coal",
    "WAT": "Hydro",
    "NG": "Gas",
    "OOG": "Gas",
    "PEL": "Oil",
    "PC": "Oil",
    "NUC": "Nuclear",
    "WND": "Wind",
    "SUN": "Solar",
    "WDS": "Wood/Waste",
    "WAS": "Wood/Waste",
    "LFG": "Wood/Waste",
    "MSW": "Wood/Waste",
    "BIO": "Wood/Waste",
    "OTH": "Wood/Waste",
    "GEO": "Geothermal",
}

# Technologies of the generating-unit inventory.
TECHNOLOGIES = {
    "Conventional Steam Coal": "Coal",
    "Coal Integrated Gasification Combined Cycle": "Coal",
    "Conventional Hydroelectric": "Hydro",
    "Natural Gas Fired Combined Cycle": "Gas",
    "Natural Gas Fired Combustion Turbine": "Gas",
    "Natural Gas Internal Combustion Engine": "Gas",
    "Natural Gas Steam Turbine": "Gas",
    "Natural Gas with Compressed Air Storage": "Gas",
    "Petroleum Liquids": "Oil",
    "Petroleum Coke": "Oil",
    "Nuclear": "Nuclear",
    "Onshore Wind Turbine": "Wind",
    "Offshore Wind Turbine": "Wind",
    "Solar Photovoltaic": "Solar",
    "Solar Thermal with Energy Storage": "Solar",
    "Solar Thermal without Energy Storage": "Solar",
    "Wood/Wood Waste Biomass": "Wood/Waste",
    "Geothermal": "Geothermal",
    "Hydroelectric Pumped Storage": "Pumped Storage",
    "Batteries": "Battery",
    "Battery Energy Storage": "Battery",
}

# Series descriptions of the published monthly capacity, with whitespace trimmed.
CAPACITY_DESCRIPTIONS = {
    "Coal Electric Power Sector, Net Summer Capacity": "Coal",
    "Conventional Hydroelectric Power Electric Power Sector, Net Summer Capacity": "Hydro",
    "Natural Gas Electric Power Sector, Net Summer Capacity": "Gas",
    "Petroleum Electric Power Sector, Net Summer Capacity": "Oil",
    "Nuclear Electric Power Sector, Net Summer Capacity": "Nuclear",
    "Wind Electric Power Sector, Net Summer Capacity": "Wind",
    "Solar Electric Power Sector, Net Summer Capacity": "Solar",
    "Wood Electric Power Sector, Net Summer Capacity": "Wood/Waste",
    "Waste Electric Power Sector, Net Summer Capacity": "Wood/Waste",
    "Geothermal Electric Power Sector, Net Summer Capacity": "Geothermal",
    "Hydroelectric Pumped Storage Electric Power Sector, Net Summer Capacity": "Pumped Storage",
    "Battery Storage Electric Power Sector, Net Summer Capacity": "Battery",
    "Solar Thermal": "Solar",
    "Other Biomass": "Wood/Waste",
}

# Default label mappings per feed, used when the data directory has no `fuel_labels` table.
DEFAULT_LABELS = {
    "generation": GENERATION_CODES,
    "technology": TECHNOLOGIES,
    "description": CAPACITY_DESCRIPTIONS,
}

# Fallback category for unmapped labels.
OTHER = "Other"

# Rollup codes in the generation feed: the all-sectors total and the all-fuels total.
ALL_SECTORS = "99"
ALL_FUELS = "ALL"

# Names of the inventory's capacity (MW) column across schema versions, current name first.
CAPACITY_COLUMNS = ("net_summer_capacity_mw", "net_summer_capacity")

# Generation categories in reporting order.
GENERATION_CATEGORIES = (
    "Coal",
    "Hydro",
    "Gas",
    "Oil",
    "Nuclear",
    "Wind",
    "Solar",
    "Wood/Waste",
    "Geothermal",
)

# Energy source columns of the wide country table, in TWh.
COUNTRY_SOURCES = {
    "coal_electricity": "Coal",
    "oil_electricity": "Oil",
    "gas_electricity": "Gas",
    "nuclear_electricity": "Nuclear",
    "hydro_electricity": "Hydro",
    "wind_electricity": "Wind",
    "solar_electricity": "Solar",
    "biofuel_electricity": "Bioenergy",
    "other_renewable_exc_biofuel_electricity": "Other Renewables",
}

# Country energy sources in stacked chart order, bottom to top.
STACK_ORDER = (
    "Coal",
    "Hydro",
    "Gas",
    "Oil",
    "Nuclear",
    "Wind",
    "Solar",
    "Bioenergy",
    "Other Renewables",
)

# Country energy sources classified as renewable.
RENEWABLES = ("Hydro", "Wind", "Solar", "Bioenergy", "Other Renewables")

# Series of the published capacity breakdown to include in reports.
BREAKDOWN_SERIES = (
    "Coal",
    "Gas",
    "Oil",
    "Nuclear",
    "Hydro",
    "Wind",
    "Solar",
    "Bioenergy",
    "Other fossil",
    "Other renewables",
)

# Fuels of a regional balance, most carbon-intensive first.
BALANCE_FUELS = (
    "Coal",
    "Oil",
    "Oil/Other",
    "Other (Waste Heat / Petroleum Coke)",
    "Unspecified",
    "Unspecified Imports",
    "Natural Gas",
    "Nuclear",
    "Biomass",
    "Geothermal",
    "Large Hydro",
    "Small Hydro",
    "Solar",
    "Wind",
)

# Regions of a regional balance other than the area itself.
IMPORT_REGIONS = ("Northwest", "Southwest")
COMBINED_REGION = "Total"

# The three fossil fuels, keyed by monthly series code, annual product ID and annual product name.
FOSSIL_SERIES = {"CLTCBUS": "Coal", "NNTCBUS": "Natural Gas", "PMTCBUS": "Oil"}
FOSSIL_PRODUCT_IDS = {"7": "Coal", "26": "Natural Gas", "5": "Oil"}
FOSSIL_PRODUCT_NAMES = {
    "Coal": "Coal",
    "Dry natural gas": "Natural Gas",
    "Petroleum and other liquids": "Oil",
}

# Monthly fossil series codes mapped to report columns and to generation categories.
FOSSIL_COLUMNS = {
    "CLTCBUS": "coal_consumption",
    "NNTCBUS": "natural_gas_consumption",
    "PMTCBUS": "petroleum_consumption",
}
FOSSIL_CATEGORIES = {"CLTCBUS": "Coal", "NNTCBUS": "Gas", "PMTCBUS": "Oil"}

# Names to look up in the product catalog, each with the fallback ID to use when there is no catalog.
CATALOG_TARGETS = {"Coal": "7", "Natural gas": "26", "Petroleum and other liquids": "5"}

# Keywords that classify a product into a fuel family. The first matching family takes precedence.
FAMILY_KEYWORDS = {"Coal": ("coal",), "Gas": ("gas",), "Oil": ("petroleum", "oil")}

# The world total, as a country name and as a region ID in the annual feed.
WORLD = "World"
WORLD_REGION = "WORL"

# Annual feed codes: the activity ID for consumption and the unit code for quadrillion Btu.
CONSUMPTION_ACTIVITY = "2"
QUADRILLION_BTU = "QBTU"
