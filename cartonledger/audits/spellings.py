"""Cluster spelling variants of salesperson names so that the roster can be corrected once per person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, md5

from cartonledger.operators.teams import spellings
from cartonledger.runtime import materialize, spread
from cartonledger.scaling.components import connected_components
from cartonledger.scaling.joins import splittable_join

# Normalize a spelling to its sorted lowercase words, ignoring case, word order and tags such as "#12".
_NAME_KEY_SQL = r"array_join(sort_array(regexp_extract_all(lower(sales_person), r'\p{L}+', 0)), ' ')"

# Generate edit variants in chunks of this many characters to keep the cost roughly linear for long free-text values.
_CHUNK_LENGTH = 128


def cluster_names(orders: DataFrame) -> DataFrame:
    """Assign each spelling a ``name_key`` and a ``cluster``: the most frequent key in its connected component.

    Two keys share an edge if they differ by one character edit, or by dropping one word from a key of three or more.
    Edges are found by joining on hashes of deletion variants, which avoids pairwise comparison.
    """
    names = materialize(
        spellings(orders).selectExpr("*", f"{_NAME_KEY_SQL} AS name_key")
    ).filter("name_key <> ''")
    name_keys = (
        names.groupBy("name_key")
        .agg(expr("sum(lines) AS key_lines"), expr("count(*) AS key_spellings"))
        .withColumn("node", md5("name_key"))
    )
    edges = _build_character_edit_edges(name_keys).unionByName(
        _build_word_edit_edges(name_keys)
    )
    labelled_keys = name_keys.join(connected_components(edges), "node", "left")
    labelled_keys = materialize(
        labelled_keys.withColumn("component", coalesce("component", "node"))
    )
    clusters = labelled_keys.groupBy("component").agg(
        expr("min(struct(-key_lines, name_key)).name_key AS cluster"),
        expr("sum(key_spellings) AS spellings"),
    )
    members = splittable_join(
        names, splittable_join(labelled_keys, clusters, ["component"]), ["name_key"]
    )
    return members.select("sales_person", "name_key", "lines", "cluster", "spellings")


def _split_key_chunks(name_keys: DataFrame, width: int) -> DataFrame:
    """Return each chunk's first ``width`` characters as ``text`` and a hash of the rest of the key as ``around``."""
    offsets = name_keys.selectExpr(
        "node",
        "name_key",
        f"explode(sequence(1, length(name_key) + 1, {_CHUNK_LENGTH})) AS start",
    )
    context_hash = f"md5(overlay(name_key, '|', start, {width})) AS around"
    return offsets.selectExpr(
        "node", f"substr(name_key, start, {width}) AS text", context_hash
    )


def _build_character_edit_edges(name_keys: DataFrame) -> DataFrame:
    """Build edges between keys that differ by one character.

    Keys that match after deleting the character at the same position differ by a substitution. Each such group is
    bounded by the alphabet size, and its members link only to the minimum node. A deletion variant that is itself a
    key produces a deletion edge.
    """
    variants = materialize(
        spread(
            _split_key_chunks(name_keys, _CHUNK_LENGTH).filter("text <> ''"),
            "node",
            "around",
        )
        .selectExpr("*", "explode(sequence(1, length(text))) AS place")
        .selectExpr(
            "node", "place", "md5(around || overlay(text, '', place, 1)) AS variant"
        )
    )
    originals = _split_key_chunks(name_keys, _CHUNK_LENGTH - 1).selectExpr(
        "node AS neighbour", "md5(around || text) AS variant"
    )
    substitutions = variants.selectExpr(
        "node", "min(node) OVER (PARTITION BY variant, place) AS neighbour"
    )
    return substitutions.unionByName(
        variants.join(originals, "variant").select("node", "neighbour")
    )


def _build_word_edit_edges(name_keys: DataFrame) -> DataFrame:
    """Build edges between keys that differ by one dropped word, joining on the sum of their 96-bit word hashes."""
    word_hash = "CAST(xxhash64(word) * 4294967296BD + hash(word) AS DECIMAL(38, 0))"
    hashed = name_keys.selectExpr(
        "node", f"transform(split(name_key, ' '), word -> {word_hash}) AS words"
    ).selectExpr(
        "*",
        "aggregate(words, CAST(0 AS DECIMAL(38, 0)), (so_far, word) -> so_far + word) AS total",
    )
    variants = hashed.filter("size(words) > 2").selectExpr(
        "node", "total", "explode(array_distinct(words)) AS word"
    )
    originals = hashed.selectExpr("node AS neighbour", "total")
    return (
        variants.selectExpr("node", "total - word AS total")
        .join(originals, "total")
        .select("node", "neighbour")
    )
