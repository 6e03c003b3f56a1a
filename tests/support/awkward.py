"""Generate small random tables from edge-case values. All data, including the corrupted text, is synthetic."""

from random import Random

from tests.support.tables import (
    make_timestamp,
    make_form_tables,
    leaders,
    roster,
    upload,
    week,
)
from tests.support.workbooks import FRONT_SHEETS, workbook

LEADERS = ["tamsin", "tam", "zoë", "o'b.n", "007"]
WEEKS = [week(number) for number in (0, 1, 2, 3, 5, 6, 7)]
PRODUCT_LINES = ["0102", "L", "l", "L ", "A&B <新品>", "Z"]
SKUS = [
    "B1",
    "B1",
    "B1",
    "B2",
    "C3",
    "C3 ",
    " b2",
    "b1",
    "X9",
    "B😀",
    "Bｚ",
    "Comments",
    "C",
    "",
    None,
]
VALID_NUMBERS = [
    "3",
    "8",
    "20",
    "0",
    " 7 ",
    "+3",
    ".5",
    "4.",
    "1E1",
    "-2",
    "-0",
    "\t2\n",
]
INVALID_NUMBERS = [
    "tbd",
    "5d",
    "NaN",
    "1,000",
    "１２",
    "1e999",
    "1_0",
    ".",
    " ",
    "\N{NO-BREAK SPACE}1",
    "",
    None,
]
CELL_VALUES = [*VALID_NUMBERS, *VALID_NUMBERS, *INVALID_NUMBERS]
ITEM_NAMES = [
    *["Mint 10 Bars", "Lime 25 bar", "50  BARS/box"] * 3,
    *[
        "10bars",
        "2.5 bars",
        "12 barrels",
        "5 bar 10 bars",
        "１２ bars",
        "٢٠\N{IDEOGRAPHIC SPACE}bars",
        "0 bars",
    ],
    *[
        "9" * 25 + " bars",
        "0" * 25 + "40\nbars",
        "note " * 400 + "20 bars",
        "kit",
        "",
        None,
    ],
]
ROSTER = [
    ("Al", "Tam"),
    ("Alan Key", "tamsin"),
    (None, "Tam"),
    ("Cy D.", "ZOË"),
    ("(rep)", "O'B.N"),
    ("Bo Moss", "Tam"),
    ("Al", "007"),
    ("李", "tam"),
    ("Eve 😀 Ray", "Tamsin"),
    ("Bo Moss", None),
    ("Dee Padd", " Tam"),
    ("Fay Hill", "Zoë"),
    ("Fay Hill", "tamsin"),
]
SALESPEOPLE = [
    *["Al", "Rep Alan Key", "Cy D.", "Gus (rep)", "李明", "Eve 😀 Ray", "Fay Hill #7"]
    * 3,
    *[
        "Fay Hill / Cy D.",
        "Bo Moss",
        "Dee Padd",
        "Cy Dx",
        " fay hill ",
        "Fy Hil",
        "Hill Fay",
        "Eve Ray",
        "Eve x Ray",
    ],
    *["x", "note " * 400 + "Fay Hill", "Fay Hxxx", "#1", " ", "", None],
]
WAREHOUSES = [
    *["CA Main", "tx-2"] * 4,
    "Cairn",
    " CA",
    "ＣＡ",
    "Main TX",
    "c",
    "",
    None,
]
UNITS = [*["box", "carton"] * 5, "Box", "carton ", "pcs", None]
QUANTITIES = [
    1.0,
    1.0,
    2.0,
    2.0,
    3.0,
    3.0,
    10.0,
    30.0,
    50.0,
    700.0,
    0.25,
    4.5,
    0.0,
    -0.0,
    -2.0,
    -10.0,
    None,
]
MANAGERS = ["Tam", "TAMSIN", "ZOË", "o'b.n", "007", "tam ", "nobody", "", None]
HEADERS = [
    *[
        "Tam",
        "TAM",
        "tam",
        "Tamsin",
        "Tamsin",
        "ZOË",
        "Zoë",
        "O'B.N",
        "007",
        "Type",
        "type",
        "Flavor",
    ],
    *[
        "Tam.1",
        "tam v2.1",
        "Zoë Promo",
        " Tam",
        "o'bxn",
        "Type.1",
        "Total",
        "SKU",
        "2024",
        "Unnamed: 3",
        "",
        None,
    ],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = Random(seed)
    grants = _add_duplicates(rng, [_random_grant(rng) for _ in range(250)])
    return {
        "leaders": leaders(*LEADERS),
        "roster": roster(*ROSTER),
        "sales_orders": _add_duplicates(rng, [_random_order(rng) for _ in range(1500)]),
        "allocations": _add_duplicates(
            rng, [_random_allocation(rng) for _ in range(350)]
        ),
        "additional": [
            grant | {"entry_id": entry_id} for entry_id, grant in enumerate(grants)
        ],
        "workbooks": _workbooks(rng),
        **_random_form_tables(rng),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_timestamp(rng: Random, week_start: object) -> object:
    """Return a timestamp in or near the week, at a granularity coarse enough to produce ties and boundary values."""
    return make_timestamp(
        (week_start - WEEKS[0]).days + rng.randint(-1, 9), rng.choice([0, 0, 12])
    )


def _random_order(rng: Random) -> dict:
    choice, week_start = rng.choice, rng.choice(WEEKS)
    return {
        "line_id": rng.randint(-5, 2000),
        "week_start": week_start,
        "sku": choice(SKUS),
        "item_name": choice(ITEM_NAMES),
        "sales_person": choice(SALESPEOPLE),
        "warehouse": choice(WAREHOUSES),
        "usage_unit": choice(UNITS),
        "quantity": choice(QUANTITIES),
        "ordered_at": (
            _random_timestamp(rng, week_start) if rng.random() < 0.9 else None
        ),
        "received_at": _random_timestamp(rng, choice([week_start, WEEKS[3]])),
    }


def _random_allocation(rng: Random) -> dict:
    choice = rng.choice
    week_start = rng.choice(WEEKS)
    product_line = rng.choice(PRODUCT_LINES)
    return {
        "week_start": week_start,
        "batch": "wed" if product_line == "Z" else choice(["sat", "wed"]),
        "product_line": product_line,
        "sku": choice([*SKUS, "B7", "B7", "B7"]),
        "flavor": choice(["Mint", "mint", "😀", "ｚ", "", None]),
        "leader": choice([*LEADERS, "gone"]),
        "location": choice(["ca", "tx"]),
        "qty": choice(QUANTITIES),
    }


def _random_grant(rng: Random) -> dict:
    choice, week_start = rng.choice, rng.choice(WEEKS)
    return {
        "week_start": week_start,
        "sku": choice(SKUS),
        "manager": choice(MANAGERS),
        "ca_allo": choice(CELL_VALUES),
        "tx_allo": choice(CELL_VALUES),
        "granted_at": (
            _random_timestamp(rng, week_start) if rng.random() < 0.9 else None
        ),
    }


def _random_product_sheet(rng: Random, sku_header: str) -> list[list]:
    headers = rng.sample(HEADERS, rng.randint(0, 14))
    headers.insert(rng.choice([0, 0, len(headers)]), sku_header)
    sku_values = [*SKUS, "Subtotal", "SUBTOTAL", "合计"]
    data_rows = [
        [
            rng.choice(sku_values if header in ("SKU", sku_header) else CELL_VALUES)
            for header in [*headers, None]
        ]
        for _ in range(rng.randint(0, 8))
    ]
    return [["Title"], headers, *data_rows]


def _random_sheets(rng: Random, batch: str, sound: bool = False) -> dict[str, list]:
    sheet_names = rng.sample(PRODUCT_LINES, rng.choice([0, 3, 4, 5, 5, 6, 6, 6]))
    sheet_names += [f"extra {number}" for number in range(rng.choice([0, 0, 0, 12]))]
    product_sheets = {
        name: (
            _random_product_sheet(rng, "Sku" if sound or rng.random() < 0.9 else "SKU ")
            if sound or rng.random() < 0.9
            else []
        )
        for name in sheet_names
    }
    front_sheets = list(FRONT_SHEETS.items())[
        : rng.choice([3, 4, 4]) if batch == "sat" else 1
    ]
    return dict(front_sheets) | product_sheets


def _random_form_tables(rng: Random) -> dict[str, list[dict]]:
    forms = [
        {
            "folder": folder,
            "week_start": week_start,
            "batch": batch,
            "version": rng.randint(1, 2),
            "uploaded_at": make_timestamp(rng.randint(0, 2)),
            "sheets": _random_sheets(rng, batch),
        }
        for folder in ("desk", "../桌 %41")
        for week_start in WEEKS[1:]
        for batch in ("sat", "wed")
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 2, 3]))
    ]
    tables = make_form_tables(*forms)
    for error_cell in rng.sample(
        tables["sheet_cells"], len(tables["sheet_cells"]) // 50
    ):
        error_cell["value"] = None
    return tables


def _random_table_workbook(
    rng: Random, column_values: dict[str, list], n_rows: int
) -> bytes:
    headers = rng.sample(
        [*column_values, "Notes", next(iter(column_values)).upper()],
        len(column_values) + 2,
    )
    data_rows = [
        [rng.choice(column_values.get(header, SKUS)) for header in headers]
        for _ in range(n_rows)
    ]
    return workbook(
        {
            "Data": [headers, *data_rows[:3], [], *data_rows[3:]],
            "Other": [["SKU"], ["B1"]],
        }
    )


def _workbooks(rng: Random) -> list[dict]:
    amounts = [*CELL_VALUES, 3, 12.0, 2.5]
    order_columns = {
        "Sku": SKUS,
        "item name": ITEM_NAMES,
        "Sales Person": SALESPEOPLE,
        "WAREHOUSE": WAREHOUSES,
        "Usage unit": UNITS,
    }
    grant_columns = {
        "Sku": SKUS,
        "Manager": MANAGERS,
        "CA_allo": amounts,
        "tx_allo": amounts,
    }
    factories = {
        "sat": lambda: workbook(_random_sheets(rng, "sat", sound=True)),
        "wed": lambda: workbook(_random_sheets(rng, "wed", sound=rng.random() < 0.7)),
        "additional": lambda: _random_table_workbook(rng, grant_columns, 20),
        "sales": lambda: _random_table_workbook(
            rng, order_columns | {"Quantity": amounts}, 120
        ),
        "roster": lambda: _random_table_workbook(
            rng, {"Sales": [name for name, _ in ROSTER], "Team": MANAGERS}, 15
        ),
    }
    files = [
        (folder, kind, factory() if rng.random() < 0.97 else factory()[:-30])
        for folder in ("a", "a/b", "..", "", "_周 %41", "long " * 80)
        for kind, factory in factories.items()
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    files += [
        ("strays", None, b"not a workbook"),
        ("strays", "memo", None),
        ("half", "sat", b""),
        ("a", None, None),
    ]
    return [
        upload(
            file_id,
            *file,
            version=rng.randint(1, 2),
            uploaded_at=make_timestamp(rng.randint(0, 4)),
        )
        for file_id, file in enumerate(files, -3)
    ]
