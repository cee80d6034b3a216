"""Seventeen synthetic order lines whose expected reports were calculated by hand.

The latest date is 2024-03-31. There is a row on each side of every period boundary.
"""

from tallyboard.sources.schemas import SALES
from tests.support.tables import Record

_LINES = [
    ("2023-03-31", "Cars", 10, "100.00", "NA", "USA", "CA"),
    ("2023-04-01", "Cars", 4, "100.00", "EMEA", "France", None),
    ("2023-05-05", "Drones", 1, "10.00", "APAC", "Japan", None),
    ("2023-06-15", "Ships", 5, "125.00", "EMEA", "Spain", None),
    ("2023-07-04", "Trains", 5, "85.00", "APAC", "Japan", None),
    ("2023-08-08", "Bikes", 5, "35.00", "NA", "USA", "NY"),
    ("2023-09-09", "Kites", 5, "25.00", "EMEA", "France", None),
    ("2023-10-15", "Cars", 4, "100.00", "EMEA", "Spain", None),
    ("2023-11-10", "Cars", 5, "100.00", "APAC", "Japan", None),
    ("2023-12-05", "Cars", 1, "50.00", "NA", "Canada", None),
    ("2023-12-20", "Planes", 10, "100.00", "NA", "USA", "NY"),
    ("2024-01-31", "Cars", 3, "100.00", "NA", "USA", "CA"),
    ("2024-02-01", "Boats", 50, "100.00", "EMEA", "Spain", None),
    ("2024-02-29", "Cars", 2, "100.25", "NA", "USA", "CA"),
    ("2024-03-01", "Boats", 2, "100.00", "EMEA", "Spain", None),
    ("2024-03-10", "Planes", 1, "100.50", "NA", "USA", "NY"),
    ("2024-03-31", "Cars", 3, "100.00", "EMEA", "France", None),
]

TOY_SHOP = [dict(zip(SALES, values)) for values in _LINES]


def toy_shop_with(day: str, **overrides: object) -> list[Record]:
    """Return the order lines with ``overrides`` applied to the line dated ``day``."""
    return [
        {**row, **overrides} if row["order_date"] == day else row for row in TOY_SHOP
    ]


def toy_shop_without(day: str) -> list[Record]:
    """Return the order lines, excluding the line dated ``day``."""
    return [row for row in TOY_SHOP if row["order_date"] != day]
