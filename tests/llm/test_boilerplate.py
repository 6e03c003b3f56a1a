"""Test boilerplate line removal against a plain Python reference implementation."""

from collections import defaultdict

import pytest

from cartonledger.llm.boilerplate import drop_boilerplate_lines
from cartonledger.llm.urls import url_host
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.tables import sort_nulls_first, read_rows, collect_sorted


def test_line_frequency_ratio_is_computed_per_host(spark):
    rows = [
        (n, f"http://A.io/{n}", f"own {n}\n\n menu\r\nmenu" + "\nhalf" * (n < 2))
        for n in range(4)
    ]
    rows += [(n, f"http://b.io/{n}", "menu" if n < 6 else None) for n in range(4, 9)]
    rows += [(9, "http://c.io/", "menu"), (10, None, "all"), (11, None, "all")]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, text STRING")
    cleaned = drop_boilerplate_lines(
        pages, url_host("url"), "page_id", max_ratio=0.5, min_pages=2
    )
    assert [
        row[1:] for row in collect_sorted(cleaned, "page_id", "text", "n_lines_dropped")
    ] == [
        *[("own 0\n\nhalf", 2), ("own 1\n\nhalf", 2), ("own 2\n", 2), ("own 3\n", 2)],
        *[("menu", 0), ("menu", 0), (None, 0), (None, 0), (None, 0)],
        *[("menu", 0), ("", 1), ("", 1)],
    ]


@pytest.mark.parametrize("page", ["doc_id", "text"])
def test_cleaned_sample_matches_python_reference(spark, sample_dir, page):
    sample = read_rows(sample_dir, "documents")
    rows = [
        (row["doc_id"], row["text"], None, min(row["source"], "src3")) for row in sample
    ]
    rows += [
        (-n, text, None, None)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "footer\nx\n" * 50_000, *["copy"] * 6], 1
        )
    ]
    rows += [(None, f"footer\n{n}", None, None) for n in range(5)] + rows[:1] * 5

    pages_by_source = defaultdict(set)
    pages_by_line = defaultdict(set)
    for doc_id, text, _, source in rows:
        pages_by_source[source].add(page_key := doc_id if page == "doc_id" else text)
        for line in filter(
            None, (line.strip(" \t\r") for line in (text or "").split("\n"))
        ):
            pages_by_line[source, line].add(page_key)

    def should_keep_line(source, line):
        page_count = len(pages_by_line[source, line.strip(" \t\r")])
        return page_count < 5 or page_count / len(pages_by_source[source]) <= 0.01

    docs = documents(spark, rows)
    cleaned = drop_boilerplate_lines(docs, page=page)
    assert cleaned.columns == docs.columns
    assert collect_sorted(cleaned, "doc_id", "text", "places") == sort_nulls_first(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep_line(source, line)
            ),
            "extra",
        )
        for doc_id, text, _, source in rows
    )
