"""Sample input for a single week, with a manually calculated expected report."""

from tests.support.tables import upload
from tests.support.workbooks import FRONT_SHEETS, workbook

LEADERS = ["ann", "bob"]

SATURDAY = [
    ["Saturday allocation"],
    ["SKU", "Flavor", "Type", "Ann", "Ann Promo", "Bob", "Total", "Type", "Ann", "BOB"],
    ["B001", "Mint", "x", 10, 2, 5, 17, "x", 4, 1],
    ["B002", "Lime", "x", None, None, 3, 3, "x", 6, None],
    ["b003", "Pear", "x", 9, None, None, 9, "x", None, None],
    ["Subtotal", None, None, 19, 2, 8, 29, None, 10, 1],
]
WEDNESDAY = [
    ["Wednesday allocation"],
    ["SKU", "Flavor", "Type", "Ann", "Bob", "Total", "Type", "Ann", "Bob"],
    ["B001", "Mint", "x", 3, 1, 4, "x", 2, None],
    ["C004", "Cola", "x", 7, None, 7, "x", None, 8],
]
ADDITIONAL = [
    ["SKU", "Manager", "CA_allo", "TX_allo"],
    ["B001", "Ann", 1, 2],
    ["B001", "ANN", 4, None],
    ["B002", "Bob", "tbd", 3],
    ["B999", "Ann", 5, 5],
]
# Deduplication keeps Al's first position and last team, so "Alan K" is assigned to Ann's team.
ROSTER = [
    ["Sales", "Team"],
    ["Al", "Bob"],
    ["Alan", "Bob"],
    ["Cy", "Bob"],
    ["Al", "Ann"],
]
SALES = [
    ["SKU", "Item Name", "Sales Person", "Warehouse", "Usage unit", "Quantity"],
    ["B001", "Mint 10 Bars", "Alan K", "CA Main", "box", 50],  # 2.5 cartons rounds to 2
    ["B001", "Mint 10 Bars", "Al", "ca-2", "box", 70],  # 3.5 rounds to 4
    ["B001", "Mint", "Cy", "TX Main", "carton", 3],  # oversold
    ["B002", "Lime 10bars", "Al", "TX Main", "box", 40],  # no parsable pack size
    [
        "B002",
        "Lime 5 bar",
        "Cy",
        "CA Main",
        "box",
        20,
    ],  # 0.5 rounds to 0 on each order line
    ["B002", "Lime 5 bar", "Cy", "CA Main", "box", 20],
    [
        "C004",
        "Cola",
        "alan",
        "CA Main",
        "carton",
        9,
    ],  # unmatched: roster matching is case-sensitive
    ["C004", "Cola 10 bars", "Al", "CA Main", "Box", 100],  # unrecognized usage unit
    ["C004", "Cola", "Al", "NV Depot", "carton", 1],  # unrecognized location
]

# Columns: leader, sku, flavor, then sat, wed, additional, sold and total for CA and for TX.
EXPECTED_REPORT = [
    ("ann", "B001", "Mint", 12, 3, 5, 6, 14, 4, 2, 2, 0, 8),
    ("ann", "B002", "Lime", 0, 0, 0, 0, 0, 6, 0, 0, 0, 6),
    ("ann", "C004", None, 0, 7, 0, 0, 7, 0, 0, 0, 0, 0),
    ("bob", "B001", "Mint", 5, 1, 0, 0, 6, 1, 0, 0, 3, -2),
    ("bob", "B002", "Lime", 3, 0, 0, 0, 3, 0, 0, 3, 0, 3),
    ("bob", "C004", None, 0, 0, 0, 0, 0, 0, 8, 0, 0, 8),
]

FILES = {
    "sat": workbook({**FRONT_SHEETS, "LINE_A": SATURDAY}),
    "wed": workbook({"LINE_A": WEDNESDAY, "LINE_B": WEDNESDAY}),
    "additional": workbook({"Grants": ADDITIONAL}),
    "sales": workbook({"Orders": SALES}),
    "roster": workbook({"Staff": ROSTER}),
}


def uploads(folder: str, first_id: int, **overrides: bytes | None) -> list[dict]:
    """Return the five sample files as ``workbooks`` rows, with optional content overrides by file kind."""
    files = FILES | overrides
    return [
        upload(file_id, folder, kind, files[kind])
        for file_id, kind in enumerate(files, first_id)
    ]
