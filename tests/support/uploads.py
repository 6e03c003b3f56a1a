"""Reference implementation of the workbook jobs that computes expected results per folder without Spark."""

from pathlib import Path
from zipfile import BadZipFile

from tests.support.duck import run_sql
from tests.support.tables import (
    make_form_tables,
    make_grant,
    order,
    read_rows,
    write_tables,
)
from tests.support.workbooks import as_text, read_workbook

HEADERS = {
    "additional": ["sku", "manager", "ca_allo", "tx_allo"],
    "sales": [
        "sku",
        "item name",
        "sales person",
        "warehouse",
        "usage unit",
        "quantity",
    ],
    "roster": ["sales", "team"],
}
KINDS = ["sat", "wed", *HEADERS]
MEASURES = ["sat", "wed", "additional", "sold", "total"]


def number(text: str | None) -> float | None:
    try:
        value = (
            float(text)
            if text and not set(text) - set("0123456789+-.eE \t\n\r\f\v")
            else None
        )
    except ValueError:
        return None
    return None if value in (float("inf"), float("-inf")) else value


class Uploads:
    """In-memory model of the ``workbooks`` table in one data directory."""

    def __init__(self, data_dir: str) -> None:
        self.leaders = read_rows(data_dir, "leaders")
        files = sorted(
            read_rows(data_dir, "workbooks"),
            key=lambda file: (file["version"], file["file_id"]),
        )
        self.folders = sorted({file["folder"] for file in files})
        self.current = {
            (file["folder"], file["kind"]): file["file_id"] for file in files
        }
        self.books = {}
        for file in files:
            try:
                self.books[file["file_id"]] = read_workbook(file["content"] or b"")
            except BadZipFile:
                continue

    def sheets(self, folder: str, kind: str) -> dict:
        return self.books.get(self.current.get((folder, kind)), {})

    def cells(self) -> list[tuple]:
        return [
            (file_id, sheet_idx, *coords, name, as_text(value))
            for file_id, sheets in self.books.items()
            for sheet_idx, (name, cells) in enumerate(sheets.items())
            for coords, value in cells.items()
        ]

    def status(self, folder: str, kind: str) -> tuple[int | None, str, str | None]:
        file_id = self.current.get((folder, kind))
        sheets = self.sheets(folder, kind)
        if not sheets:
            return file_id, "missing" if file_id is None else "unreadable", None
        if kind in HEADERS:
            sheet_names, header_row = list(sheets)[:1], 0
        else:
            sheet_names, header_row = (
                sheets.keys() & list(self.sheets(folder, "sat"))[4:16],
                1,
            )
        missing_headers = sorted(
            f"{name}!{header}"
            for name in sheet_names
            for header in HEADERS.get(kind, ["sku"])
            if header
            not in [
                as_text(value).lower()
                for (row, _), value in sheets[name].items()
                if row == header_row
            ]
        )
        return (
            file_id,
            "bad_header" if missing_headers else "ok",
            "; ".join(missing_headers) or None,
        )

    def table(self, folder: str, kind: str) -> dict[int, dict]:
        """Return the first sheet's cell text by row index and column name; empty if the file is invalid."""
        if self.status(folder, kind)[1] != "ok":
            return {}
        cells = next(iter(self.sheets(folder, kind).values()))
        col_by_header = {
            as_text(cells[row, col]).lower(): col
            for row, col in sorted(cells, reverse=True)
            if row == 0
        }
        return {
            row: {
                header.replace(" ", "_"): as_text(
                    cells.get((row, col_by_header[header]))
                )
                for header in HEADERS[kind]
            }
            for row, _ in cells
            if row > 0
        }

    def report(self, tmp_dir: Path) -> list[tuple]:
        """Return the expected report rows by converting each valid folder to tables and running the balance SQL."""
        rows = []
        for folder_idx, folder in enumerate(self.folders):
            if all(self.status(folder, kind)[1] == "ok" for kind in KINDS):
                balance = run_sql(
                    "form_balance", self._as_tables(folder, tmp_dir / str(folder_idx))
                )
                rows += self._lay_out(folder, balance.to_pylist())
        return rows

    def _as_tables(self, folder: str, output_dir: Path) -> str:
        forms = (
            {
                "batch": batch,
                "sheets": {
                    name: _cells_to_grid(cells)
                    for name, cells in self.sheets(folder, batch).items()
                },
            }
            for batch in ("sat", "wed")
        )
        orders = self.table(folder, "sales").values()
        return write_tables(
            output_dir,
            leaders=self.leaders,
            sales_orders=[
                order(**row | {"quantity": number(row["quantity"])}) for row in orders
            ],
            additional=[
                make_grant(entry_id=row_idx, **row)
                for row_idx, row in self.table(folder, "additional").items()
            ],
            roster=[
                {"ord": row_idx, **row}
                for row_idx, row in self.table(folder, "roster").items()
            ],
            **make_form_tables(*forms),
        )

    def _lay_out(self, folder: str, balance: list[dict]) -> list[tuple]:
        sheet_names = list(self.sheets(folder, "sat"))
        sheets = {}
        for row in sorted(balance, key=lambda row: (row["sku"], row["location"])):
            sheet = sheets.setdefault((row["leader"], row["product_line"]), {})
            sheet.setdefault(row["sku"], [row["flavor"]]).extend(
                row[measure] for measure in MEASURES
            )
        return [
            (
                folder,
                leader,
                product_line,
                sku,
                sheet_names.index(product_line) - 3,
                row_no,
                *values,
            )
            for (leader, product_line), sheet in sheets.items()
            for row_no, (sku, values) in enumerate(sheet.items(), 1)
        ]


def _cells_to_grid(cells: dict) -> list[list]:
    height, width = (
        max((coords[axis] + 1 for coords in cells), default=0) for axis in (0, 1)
    )
    return [
        [as_text(cells.get((row, col))) for col in range(width)]
        for row in range(height)
    ]
