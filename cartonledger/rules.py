"""Business rules and constants used in the report calculations."""

from dataclasses import dataclass

# The two weekly allocation batches and the two warehouse locations.
BATCHES = ("sat", "wed")
LOCATIONS = ("ca", "tx")

# Alternative spellings of the locations. Used only by audits and repairs, not by the report.
LOCATION_ALIASES = {
    "california": "ca",
    "calif": "ca",
    "加州": "ca",
    "texas": "tx",
    "tex": "tx",
    "德州": "tx",
}

# The measures reported for each location, in column order.
MEASURES = ("sat", "wed", "additional", "sold", "total")

# The usage units that count as sales (exact match).
BOX = "box"
CARTON = "carton"

# Fallback team for a salesperson who matches no roster name.
UNKNOWN_TEAM = "unknown"

# An allocation sheet has a title in row 0 and its headers in row 1.
HEADER_ROW = 1

# The TX block duplicates the headers of the CA block, so its headers get this suffix.
TX_HEADER_SUFFIX = ".1"


@dataclass(frozen=True)
class Rules:
    """Distributor-specific settings.

    Attributes:
        sku_prefixes: Prefixes of valid SKUs. Any other value in a SKU column is a caption or a comment.
        bars_per_carton: Conversion factor used to turn box sales into cartons.
        first_sheet: Zero-based tab index of the first product sheet in a Saturday form.
        last_sheet: Zero-based tab index of the last product sheet.
    """

    sku_prefixes: tuple[str, ...] = ("B", "C")
    bars_per_carton: int = 200
    first_sheet: int = 4
    last_sheet: int = 15

    def __post_init__(self) -> None:
        if not self.sku_prefixes:
            raise ValueError("sku_prefixes must name at least one prefix")
        if self.bars_per_carton <= 0:
            raise ValueError("bars_per_carton must be positive")
        if not 0 <= self.first_sheet <= self.last_sheet:
            raise ValueError("first_sheet must lie between 0 and last_sheet")


DEFAULT_RULES = Rules()
