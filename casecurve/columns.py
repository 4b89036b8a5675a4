"""Key columns and column groups shared across the library."""

COUNTY_KEY = ("province_state", "admin2")
COUNTY_DAY_KEY = (*COUNTY_KEY, "report_date")
LOCATION_KEY = ("country_region", *COUNTY_KEY)

# A source is the reporting entity: either a whole county or one site within it.
SOURCE_KEY = (*LOCATION_KEY, "site")
REPORT_KEY = ("report_date", *SOURCE_KEY)

# Cumulative totals, not daily increments.
COUNT_COLUMNS = ("confirmed", "deaths", "recovered")

DATE_PARTITION_COLUMNS = ("year", "month", "day")
CENSUS_KEY = ("stname", "ctyname")
AREA_RULE_COLUMNS = ("area", "stname", "fragment")


def quote_columns(*names: str) -> str:
    """Return the column names as a comma-separated list of escaped, backtick-quoted SQL identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)
