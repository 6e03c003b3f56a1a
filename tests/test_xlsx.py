"""Test the XLSX reader against hand-written XML and the writer with round trips."""

import io
from xml.etree.ElementTree import ParseError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartonledger.memo import MAX_ENTRIES, BoundedCache
from cartonledger.sinks import xlsx
from cartonledger.sinks.xlsx import write_workbook
from cartonledger.sources import xlsx as reader
from cartonledger.sources.xlsx import read_sheets
from tests.support.workbooks import build_xlsx_package, read_workbook


def decoded(content):
    return {name: dict(rows) for name, rows in read_sheets(content)}


def build_xlsx_bytes(sheets, **options):
    stream = io.BytesIO()
    write_workbook(stream, sheets.items(), **options)
    return stream.getvalue()


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>1</v></c>', " bold and plain "),
        ('<c t="s"><v>0</v></c>', None),
        ('<c t="inlineStr"><is><r><t>a</t></r><r><t>&amp;b</t></r></is></c>', "a&b"),
        (
            '<c t="inlineStr"><is><t>a_x000D_b _x005F_x000D_</t></is></c>',
            "a\rb _x000D_",
        ),
        ('<c t="inlineStr"/>', None),
        ('<c t="str"><f>A1</f><v>12.0</v></c>', "12.0"),
        ("<c><f>SUM(A1:A2)</f><v>12.0</v></c>", "12"),
        ("<c><f>SUM(A1:A2)</f></c>", None),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>1.5E+20</v></c>", "150000000000000000000"),
        ("<c><v>2.50</v></c>", "2.50"),
        ("<c><v>1E-3</v></c>", "1E-3"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#REF!</v></c>', None),
        ("<c/>", None),
    ],
)
def test_parses_cell_values(cell, text):
    shared_strings = "<si><t/></si><si><r><rPr><b/></rPr><t> bold</t></r><r><t> and plain </t></r><rPh><t>x</t></rPh></si>"
    assert decoded(build_xlsx_package({"S": f"<row>{cell}</row>"}, shared_strings)) == {
        "S": {0: {0: text}} if text else {}
    }


def test_cell_position_uses_reference_or_follows_previous_cell():
    rows_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row/><row><c/><c><v>3</v></c></row>'
    assert decoded(build_xlsx_package({"S": rows_xml})) == {
        "S": {2: {27: "1", 28: "2"}, 4: {1: "3"}}
    }


def test_reads_sheets_in_tab_order_including_empty_sheets():
    sheets = decoded(
        build_xlsx_package(
            {
                "z": "<row><c><v>1</v></c></row>",
                "empty": "",
                "a": "<row><c><v>2</v></c></row>",
            }
        )
    )
    assert list(sheets.items()) == [
        ("z", {0: {0: "1"}}),
        ("empty", {}),
        ("a", {0: {0: "2"}}),
    ]


TEXT_STRATEGY = st.text(min_size=1) | st.sampled_from(
    ["_x0041_", "_x005F_", "_x0041\x00", " a\r\n", "12"]
)


@settings(database=None, deadline=None)
@given(
    name=TEXT_STRATEGY,
    grid=st.lists(
        st.lists(
            st.none() | TEXT_STRATEGY | st.floats(allow_nan=False, allow_infinity=False)
        )
    ),
)
def test_round_trip_preserves_text_and_numbers(name, grid):
    ((actual_name, rows),) = decoded(build_xlsx_bytes({name: grid})).items()
    cells = {
        (r, c): type(grid[r][c])(text)
        for r, row in rows.items()
        for c, text in row.items()
    }
    assert actual_name == name
    assert cells == {
        (r, c): value
        for r, row in enumerate(grid)
        for c, value in enumerate(row)
        if value is not None
    }


def test_writer_preserves_numeric_types_and_is_deterministic():
    sheets = {"0102": [["sku", "", "0102"], [None] * 30 + [-2.5]]}
    content = build_xlsx_bytes(sheets, header_colours=["FFFF00", None, "00FF00"])
    assert read_workbook(content) == {
        "0102": {(0, 0): "sku", (0, 2): "0102", (1, 30): -2.5}
    }
    assert content == build_xlsx_bytes(
        sheets, header_colours=["FFFF00", None, "00FF00"]
    )


def test_sheet_exceeding_row_limit_raises_instead_of_truncating(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_ROWS", 2)
    with pytest.raises(ValueError, match="'Big' exceeds"):
        build_xlsx_bytes({"Big": [[1.0]] * 3})


def test_repeated_text_is_escaped_only_once(monkeypatch):
    escape_calls, original_escape = [], xlsx._xml_text
    monkeypatch.setattr(
        xlsx,
        "_xml_text",
        lambda text: escape_calls.append(text) or original_escape(text),
    )
    content = build_xlsx_bytes({"S": [["Salt & Lime"]] * 600})
    assert read_workbook(content) == {
        "S": {(row, 0): "Salt & Lime" for row in range(600)}
    }
    assert escape_calls.count("Salt & Lime") == 1


def test_cache_limits_entry_count_and_skips_long_keys():
    cache = BoundedCache(str)
    assert all(
        cache[key] == str(key) for key in [*range(MAX_ENTRIES + 1), "long" * 100]
    )
    assert len(cache) <= MAX_ENTRIES and "long" * 100 not in cache


def test_only_large_sheets_are_streamed(monkeypatch):
    streamed_paths = []
    original_stream = reader._stream
    monkeypatch.setattr(
        reader,
        "_stream",
        lambda *args: streamed_paths.append(args[1]) or original_stream(*args),
    )
    row_counts = {"short": 3, "long": 20_000}
    sheets = decoded(
        build_xlsx_bytes(
            {
                name: [[f"B{n}", n + 0.5] for n in range(row_count)]
                for name, row_count in row_counts.items()
            }
        )
    )
    assert sheets == {
        name: {n: {0: f"B{n}", 1: f"{n}.5"} for n in range(row_count)}
        for name, row_count in row_counts.items()
    }
    assert streamed_paths == ["xl/worksheets/sheet2.xml"]


def test_malformed_sheet_yields_valid_rows_before_raising_parse_error():
    # The malformed XML is synthetic test data.
    sheets = read_sheets(build_xlsx_package({"S": "<row><c><v>1</v></c></row><row>"}))
    _, rows = next(sheets)
    assert next(rows) == (0, {0: "1"})
    with pytest.raises(ParseError):
        next(rows)
