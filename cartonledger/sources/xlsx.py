"""Read the cell values of an XLSX file row by row. Runs inside Spark tasks."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from decimal import Decimal
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

from cartonledger.memo import BoundedCache

# A row index and the row's values by column index. All indexes are zero-based.
Row = tuple[int, dict[int, str]]

# XLSX escape sequence for characters that are invalid in XML. Surrogates are excluded, as they are not characters.
_ESCAPE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

_PLAIN_INTEGER_PATTERN = re.compile("0|-?[1-9][0-9]*")

# Maximum number of digits before the decimal point of a double.
_MAX_DIGITS = 309

# XML up to this size is parsed in one call, avoiding per-element Python overhead. Larger XML is streamed.
STREAMING_THRESHOLD_BYTES = 2**20


def read_sheets(content: bytes | None) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield the name and non-empty rows of every sheet in tab order, including hidden sheets."""
    if not content:
        raise ValueError("the file has no content")
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        strings_part = dict(relationships.values()).get("sharedStrings")
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        sheets = fromstring(archive.read(workbook_part)).findall("{*}sheets/{*}sheet")
        if not sheets:
            raise ValueError("the document has no sheets")
        for sheet in sheets:
            (rel_id,) = (
                value for name, value in sheet.attrib.items() if name.endswith("}id")
            )
            yield _unescape(sheet.attrib["name"]), _iter_rows(
                archive, relationships[rel_id][1], shared_strings
            )


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target archive path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/"),
        )
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Iterate over the ``tag`` elements. A corrupt part is streamed, so elements before the error are still read."""
    if archive.getinfo(part).file_size <= STREAMING_THRESHOLD_BYTES:
        with suppress(ParseError, BadZipFile, EOFError, zlib.error), archive.open(
            part
        ) as xml:
            root = fromstring(xml.read(STREAMING_THRESHOLD_BYTES))
            return root.iter(root.tag.rpartition("}")[0] + "}" + tag)
    return _stream(archive, part, tag)


def _stream(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the ``tag`` elements in any namespace, clearing each after use to free memory."""
    tag_suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _iter_rows(archive: ZipFile, part: str, shared_strings: list[str]) -> Iterator[Row]:
    """Yield the non-empty rows of a sheet. A row or cell without an address follows the previous one."""
    row_number = 0
    for row in _iter_elements(archive, part, "row"):
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        row_number = int(row.get("r", row_number + 1))
        column, values = -1, {}
        for cell in row:
            if address := cell.get("r"):
                column, row_number = _PLACES[address]
            else:
                column += 1
            kind = cell.get("t", "n")
            if value := (
                _NUMBERS[cell.findtext(value_tag)]
                if kind == "n"
                else _parse_cell_value(cell, kind, namespace, shared_strings)
            ):
                values[column] = value
        if not 0 < row_number < 2**31:
            raise ValueError(f"{row_number} is not a row number")
        if values:
            yield row_number - 1, values


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters = address.rstrip("0123456789")
    return _COLUMNS[letters], int(address[len(letters) :])


def _column_index(letters: str) -> int:
    if len(letters) > 3 or not letters.isalpha():
        raise ValueError(f"{letters!r} is not a column")
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number - 1


def _parse_cell_value(
    cell: Element, kind: str, namespace: str, shared_strings: list[str]
) -> str | None:
    """Return a non-numeric cell's value as text. Formulas return their cached result and error cells return None."""
    if kind == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else _extract_text(item)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or kind == "e":
        return None
    if kind == "s":
        return shared_strings[int(raw_value)]
    if kind == "b":
        return str(raw_value.strip() in ("1", "true"))
    return _unescape(raw_value)


def _normalize_number(stored: str | None) -> str | None:
    """Format integers as plain digits regardless of their stored notation. Other numbers are returned unchanged."""
    if not stored or _PLAIN_INTEGER_PATTERN.fullmatch(stored):
        return stored
    number = Decimal(stored)
    is_integer = (
        number.is_finite()
        and number.adjusted() < _MAX_DIGITS
        and number == number.to_integral_value()
    )
    return str(int(number)) if is_integer else stored


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs of a string item, ignoring phonetic guides."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return _unescape(item[0].text or "")
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


# Cache parse results, since sheets repeat the same addresses and small numbers.
_PLACES = BoundedCache(_parse_cell_address)
_COLUMNS = BoundedCache(_column_index)
_NUMBERS = BoundedCache(_normalize_number)
