"""File names, column names and header labels for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string

from cartonledger.rules import LOCATIONS, MEASURES

# Appended to the leader's name to form the report workbook's file name.
FILE_SUFFIX = "Sum.xlsx"

# The bilingual headers of a report sheet.
KEY_LABELS = {"sku": "sku", "flavor": "flavor/口味"}
MEASURE_LABELS = {
    "sat": "{location} {leader} Sat/周六",
    "wed": "{location} {leader} Wed/周三",
    "additional": "{location} {leader} Additional/额外分配",
    "sold": "quantity",
    "total": "{location} {leader} Total/总数",
}

# Report columns per location and their order on a sheet. None is the spacer column between location blocks.
LOCATION_COLUMNS = {
    location: tuple(f"{location}_{measure}" for measure in MEASURES)
    for location in LOCATIONS
}
AMOUNT_COLUMNS = (*LOCATION_COLUMNS["ca"], *LOCATION_COLUMNS["tx"])
SHEET_COLUMNS = (*KEY_LABELS, *LOCATION_COLUMNS["ca"], None, *LOCATION_COLUMNS["tx"])


def get_location_labels(leader: str, location: str) -> list[str]:
    """Return the measure headers for a leader and location."""
    return [
        MEASURE_LABELS[measure].format(location=location, leader=leader)
        for measure in MEASURES
    ]


def get_sheet_labels(leader: str) -> list[str]:
    """Return the header row for a leader's report sheets."""
    return [
        *KEY_LABELS.values(),
        *get_location_labels(leader, "ca"),
        "",
        *get_location_labels(leader, "tx"),
    ]


def measure_label(measure: str, leader: Column | str, location: Column | str) -> Column:
    """Format a measure's header from the ``leader`` and ``location`` columns."""
    return format_string(
        MEASURE_LABELS[measure].format(leader="%1$s", location="%2$s"), leader, location
    )
