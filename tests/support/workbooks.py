"""Independent XLSX reader and writer, so the library's own are not tested only against each other."""

import io
import re
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase
from xml.dom.minidom import Element, parseString
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
COLUMN_LETTERS = [
    first + last for first in ["", *ascii_uppercase] for last in ascii_uppercase
]

FRONT_SHEETS = {
    "Read me": [["How to fill in"]],
    "Stock": [],
    "Inbound": [],
    "Summary": [],
}


def build_xlsx_package(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML. Sheets are stored in the archive in reverse tab order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="s{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships = [
        (f"s{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_ids.values()
    ]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels",
            _render_relationships([("book", "officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            _render_relationships(
                [*relationships, ("t", "sharedStrings", "sharedStrings.xml")]
            ),
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>'
        )
        workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        for name, n in reversed(sheet_ids.items()):
            worksheet_xml = f'<worksheet xmlns="{MAIN_NS}"><sheetData>{sheets[name]}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{n}.xml", worksheet_xml)
    return buffer.getvalue()


def workbook(sheets: Mapping[str, Iterable[Sequence]]) -> bytes:
    """Build an XLSX file from a grid of values per sheet, storing text as shared strings."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        return (
            f'<row r="{row_no}">'
            + "".join(
                render_cell(f"{c}{row_no}", v) for c, v in zip(COLUMN_LETTERS, values)
            )
            + "</row>"
        )

    rows_xml = {
        name: "".join(render_row(n, values) for n, values in enumerate(grid, 1))
        for name, grid in sheets.items()
    }
    return build_xlsx_package(
        rows_xml,
        "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        ),
    )


def read_workbook(content: bytes) -> dict[str, dict[tuple[int, int], str | float]]:
    """Return each sheet's cell values keyed by (row, column). Numbers are parsed as floats."""
    archive = ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[Element]:
        return parseString(archive.read(part)).getElementsByTagName(tag)

    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [
            _extract_text(item, "t")
            for item in find_elements("xl/sharedStrings.xml", "si")
        ]
        if has_shared_strings
        else []
    )
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        values = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            col_letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                values[int(row_no) - 1, COLUMN_LETTERS.index(col_letters)] = value
    return sheets


def as_text(value: str | float | None) -> str | None:
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else str(value)
    return value


def _render_relationships(relationships: Iterable[tuple[str, str, str]]) -> str:
    items = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{items}</Relationships>'


def _extract_text(element: Element, tag: str) -> str:
    return "".join(
        node.data
        for child in element.getElementsByTagName(tag)
        for node in child.childNodes
    )


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> str | float:
    raw_value = _extract_text(cell, "v")
    match cell.getAttribute("t"):
        case "s":
            return shared_strings[int(raw_value)]
        case "inlineStr":
            return _extract_text(cell, "t")
        case "b":
            return str(raw_value == "1")
        case "str":
            return raw_value
        case "e":
            return ""
    return float(raw_value) if raw_value else ""
