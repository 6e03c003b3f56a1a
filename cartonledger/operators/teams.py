"""Assign salespeople to teams by matching their names against the roster.

``scope`` lists additional key columns, such as ``folder``, that identify each roster and its orders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartonledger.rules import UNKNOWN_TEAM
from cartonledger.runtime import materialize, spread
from cartonledger.scaling.joins import join_lookup
from cartonledger.sources.tables import require_columns

# Length of the name prefix used as the join key. Shorter names use only their first character.
_JOIN_PREFIX_LENGTH = 4


def dedupe_roster(roster: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the roster by name, keeping each name's first position and last team."""
    require_columns(roster, "roster", [*scope, "ord", "sales", "team"])
    return (
        roster.filter("sales IS NOT NULL")
        .groupBy(*scope, "sales")
        .agg(
            expr("min(ord) AS ord"),
            expr("max_by(team, ord) AS team"),
            expr("count(*) AS listings"),
        )
    )


def spellings(orders: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the order ``lines`` for each distinct non-null ``sales_person`` value."""
    return (
        orders.filter("sales_person IS NOT NULL")
        .groupBy(*scope, "sales_person")
        .agg(expr("count(*) AS lines"))
    )


def find_all_roster_matches(
    salespeople: DataFrame, roster: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``salespeople`` to every roster name that is a substring of its ``sales_person``.

    A string that contains a name also contains its prefix, so an equi-join of prefixes to n-grams finds all
    candidates without a cross join. Adds ``matched_name``, its ``ord`` and its lowercase ``team``.
    """
    roster_names = dedupe_roster(roster, scope).selectExpr(
        *scope,
        f"left(sales, IF(length(sales) < {_JOIN_PREFIX_LENGTH}, 1, {_JOIN_PREFIX_LENGTH})) AS anchor",
        "sales AS matched_name",
        "ord",
        "lower(team) AS team",
    )
    ngrams_sql = (
        f"regexp_extract_all(sales_person, '(?s)(?=(.{{{_JOIN_PREFIX_LENGTH}}}))')"
    )
    join_keys_sql = f"explode(array_distinct(concat(array(''), split(sales_person, ''), {ngrams_sql}))) AS anchor"
    return (
        spread(salespeople, *salespeople.columns)
        .selectExpr("*", join_keys_sql)
        .join(roster_names, [*scope, "anchor"])
        .filter("contains(sales_person, matched_name)")
        .drop("anchor")
    )


def find_first_roster_matches(
    orders: DataFrame, roster: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`spellings` that contain a roster name, each with its first match in roster order."""
    return (
        find_all_roster_matches(spellings(orders, scope), roster, scope)
        .groupBy(*scope, "sales_person", "lines")
        .agg(expr("min(struct(ord, matched_name, team)) AS winner"))
        .select(*scope, "sales_person", "lines", "winner.*")
    )


def assign_team(
    orders: DataFrame, roster: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``matched_name`` and ``team`` to every order line, matching once per distinct ``sales_person`` value."""
    lookup = materialize(find_first_roster_matches(orders, roster, scope).drop("ord"))
    joined = join_lookup(orders, lookup, [*scope, "sales_person"], uses="lines")
    return joined.withColumn(
        "team", expr(f"IF(matched_name IS NULL, '{UNKNOWN_TEAM}', team)")
    )
