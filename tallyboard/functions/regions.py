"""Territory-based and country-based region labels for reports.

Both split the home territory by state and differ only in how they label other locations.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from tallyboard.functions.columns import ColumnOrName, as_column

# The territory reported at state level. "NA" is a real value, not a null placeholder.
HOME_TERRITORY = "NA"

PLACE_COLUMNS = ("territory", "country", "state")


def region_by_territory(
    territory: ColumnOrName = "territory",
    country: ColumnOrName = "country",
    state: ColumnOrName = "state",
) -> Column:
    """Return the territory, or ``country-state`` in the home territory (null if a part is null)."""
    return _home_region(territory, country, state).otherwise(as_column(territory))


def region_by_country(
    territory: ColumnOrName = "territory",
    country: ColumnOrName = "country",
    state: ColumnOrName = "state",
) -> Column:
    """Return the country, or ``country-state`` in the home territory (null if a part is null)."""
    return _home_region(territory, country, state).otherwise(as_column(country))


def _home_region(
    territory: ColumnOrName, country: ColumnOrName, state: ColumnOrName
) -> Column:
    return when(
        as_column(territory) == HOME_TERRITORY, concat(country, lit("-"), state)
    )
