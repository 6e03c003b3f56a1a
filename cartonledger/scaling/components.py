"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cartonledger.runtime import materialize, drop_size_estimates
from cartonledger.scaling.joins import splittable_join

_NAME_RANKED_PASSES = 3


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label every non-isolated node with a representative node of its component.

    Each pass contracts every node into its lowest-ranked neighbour. The first passes rank by name, so a component
    converges in one pass if all its nodes are adjacent to the smallest one. Each later pass ranks by a new hash, which
    shrinks any graph by a constant factor on average, so the number of passes is logarithmic even for a long chain.

    Args:
        edges: ``scope`` columns, ``node`` and ``neighbour``. Direction, self-loops and duplicates are ignored.
        scope: Key columns that identify independent graphs.

    Returns:
        ``scope`` columns, ``node`` and ``component``.
    """
    mappings = []
    edges = _normalize_edges(edges, scope)
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, scope, len(mappings)))
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel(
                _relabel(edges, "node", mapping, scope), "neighbour", mapping, scope
            ),
            scope,
        )

    labels = (
        mappings.pop()
        if mappings
        else edges.withColumnRenamed("neighbour", "component")
    )
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels, scope)
    return materialize(labels) if mappings else labels


def _normalize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return drop_size_estimates(
        materialize(
            edges.filter("node <> neighbour").select(*scope, *endpoints).distinct()
        )
    )


def _choose_representatives(
    edges: DataFrame, scope: Sequence[str], earlier_passes: int
) -> DataFrame:
    def build_rank_key(endpoint: str) -> Column:
        priority = (
            lit(0)
            if earlier_passes < _NAME_RANKED_PASSES
            else xxhash64(endpoint, lit(earlier_passes))
        )
        return struct(priority.alias("draw"), col(endpoint).alias("name"))

    rank_keys = build_rank_key("node"), build_rank_key("neighbour")
    candidates = edges.select(
        *scope,
        explode(array("node", "neighbour")).alias("node"),
        least(*rank_keys).alias("offer")
    )
    return candidates.groupBy(*scope, "node").agg(
        F.min("offer")["name"].alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, scope: Sequence[str]
) -> DataFrame:
    label_lookup = labels.select(
        *scope, col("node").alias(column), col("component").alias("_label")
    )
    joined = splittable_join(df, label_lookup, [*scope, column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
