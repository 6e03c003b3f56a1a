"""Streaming XLSX writer whose memory use is independent of the row count. Runs inside Spark tasks."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, repeat
from string import ascii_uppercase
from typing import BinaryIO
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from cartonledger.memo import BoundedCache

Value = str | float | None

MAX_ROWS = 1_048_576
_ROWS_PER_WRITE = 256

# Constants defined by the Office Open XML standard.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Matches characters that are illegal in XML, and underscores that would be parsed as the start of an escape sequence.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})"
)
_XML_ENTITIES = {'"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}


def write_workbook(
    stream: BinaryIO,
    sheets: Iterable[tuple[str, Iterable[Sequence[Value]]]],
    header_colours: Sequence[str | None] = (),
) -> None:
    """Write ``(name, rows)`` sheets to ``stream``. ``header_colours`` sets the RGB fill of each first-row cell."""
    palette = list(dict.fromkeys([None, *header_colours]))
    header_styles = [f' s="{palette.index(rgb)}"' for rgb in header_colours]
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=3) as archive:
        sheet_tags, part_types = [], {}
        for sheet_no, (name, rows) in enumerate(sheets, 1):
            part = f"worksheets/sheet{sheet_no}.xml"
            with archive.open(f"xl/{part}", "w") as xml_file:
                for fragments in batched(
                    _render_sheet(name, rows, header_styles), _ROWS_PER_WRITE
                ):
                    xml_file.write("".join(fragments).encode())
            sheet_tags.append(
                f'<sheet name="{_xml_text(name)}" sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'
            )
            part_types[part] = "worksheet"
        part_types["styles.xml"] = "styles"
        workbook_xml = f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_tags)}</sheets></workbook>'
        documents = {
            "xl/workbook.xml": workbook_xml,
            "xl/styles.xml": _render_styles(palette[1:]),
            "xl/_rels/workbook.xml.rels": _render_relationships(part_types),
            "_rels/.rels": _render_relationships({"xl/workbook.xml": "officeDocument"}),
            "[Content_Types].xml": _render_content_types(
                {"workbook.xml": "sheet.main", **part_types}
            ),
        }
        for part, document in documents.items():
            with archive.open(part, "w") as xml_file:
                xml_file.write((_XML_DECLARATION + document).encode())


def _render_sheet(
    name: str, rows: Iterable[Sequence[Value]], header_styles: Sequence[str]
) -> Iterator[str]:
    yield f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'
    column_prefixes: list[str] = []
    for row_no, values in enumerate(rows, 1):
        if row_no > MAX_ROWS:
            raise ValueError(
                f"Sheet {name!r} exceeds the {MAX_ROWS} rows of XLSX; store this report as a table"
            )
        if len(values) > len(column_prefixes):
            column_prefixes = [
                _CELL_PREFIX_CACHE[col_idx] for col_idx in range(len(values))
            ]
        row_suffixes = repeat(f'{row_no}"')
        if row_no == 1:
            row_suffixes = chain(
                (f'1"{style}' for style in header_styles), row_suffixes
            )
        cells = [
            f"{prefix}{suffix}{content}"
            for prefix, suffix, value in zip(column_prefixes, row_suffixes, values)
            if (content := _CELL_CONTENT_CACHE[value])
        ]
        yield f'<row r="{row_no}">{"".join(cells)}</row>'
    yield "</sheetData></worksheet>"


def _render_cell_content(value: Value) -> str:
    """Render the XML that follows a cell's reference and style, or an empty string if the cell is omitted."""
    if value is None or value == "":
        return ""
    if isinstance(value, str):
        return f' t="inlineStr"><is><t xml:space="preserve">{_xml_text(value)}</t></is></c>'
    if not math.isfinite(value):
        return ' t="e"><v>#NUM!</v></c>'
    return f"><v>{repr(value or 0).removesuffix('.0')}</v></c>"


# Reports repeat the same headers, SKUs and small amounts, so cache the rendered XML.
_CELL_CONTENT_CACHE = BoundedCache(_render_cell_content)
_CELL_PREFIX_CACHE = BoundedCache(lambda col_idx: f'<c r="{_column_letters(col_idx)}')


def _column_letters(col_idx: int) -> str:
    quotient, remainder = divmod(col_idx, 26)
    return (_column_letters(quotient - 1) if quotient else "") + ascii_uppercase[
        remainder
    ]


def _xml_text(text: str) -> str:
    return escape(
        _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text), _XML_ENTITIES
    )


def _render_styles(colours: Sequence[str]) -> str:
    """Render the stylesheet. Style 0 is the default and style n has the nth colour. XLSX reserves the first two fills."""
    fills = "".join(
        f'<fill><patternFill patternType="solid"><fgColor rgb="FF{rgb}"/></patternFill></fill>'
        for rgb in colours
    )
    base_attrs = 'numFmtId="0" fontId="0" borderId="0"'
    styles = "".join(
        f'<xf {base_attrs} xfId="0" fillId="{n}" applyFill="1"/>'
        for n in (0, *range(2, len(colours) + 2))
    )
    return (
        f'<styleSheet xmlns="{_MAIN_NS}"><fonts><font><sz val="11"/><name val="Calibri"/></font></fonts><fills>'
        f'<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>{fills}'
        f'</fills><borders><border/></borders><cellStyleXfs><xf {base_attrs} fillId="0"/></cellStyleXfs>'
        f'<cellXfs>{styles}</cellXfs><cellStyles><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
        "</styleSheet>"
    )


def _render_relationships(part_types: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{part}"/>'
        for rel_id, (part, part_type) in enumerate(part_types.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _render_content_types(part_types: dict[str, str]) -> str:
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in part_types.items()
    )
    return (
        f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f"{overrides}</Types>"
    )
