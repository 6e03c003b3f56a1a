"""Union grants and orders into one stream, so that a single query, and thus a single writer, handles both."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartonledger.operators.grants import get_credited_grants
from cartonledger.operators.sales import filter_countable_lines, attribute_to_leaders
from cartonledger.rules import DEFAULT_RULES, Rules

_COMMON_COLUMNS = ("week_start", "location", "sku", "cartons")


@dataclass(frozen=True)
class StreamAttributor:
    """Attributes incoming rows in two phases: row-level rules on the stream, then the team lookup per micro-batch."""

    roster: DataFrame
    leaders: Sequence[str]
    rules: Rules = DEFAULT_RULES

    def combine(self, additional: DataFrame, orders: DataFrame) -> DataFrame:
        """Union the eligible grant cells and order lines, with quantities in cartons and long text columns dropped."""
        grants = get_credited_grants(additional, self.leaders).select(
            *_COMMON_COLUMNS, "leader", "entry_id", "granted_at"
        )
        lines = filter_countable_lines(orders, self.rules).select(
            *_COMMON_COLUMNS, "sales_person", "ordered_at"
        )
        return grants.unionByName(lines, allowMissingColumns=True)

    def separate(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a micro-batch from :meth:`combine` into grants and order lines, both attributed to leaders."""
        lines = batch_df.filter("leader IS NULL").drop("leader")
        return batch_df.filter("leader IS NOT NULL"), attribute_to_leaders(
            lines, self.roster, self.leaders
        )
