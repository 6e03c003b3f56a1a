"""Small test corpora built from a synthetic vocabulary."""

from collections.abc import Iterable
from itertools import accumulate
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ta", "ßo", "ne", "pi", "vu", "do", "fa")
WORDS = [
    *_SYLLABLES,
    *(a + b + c for c in ("", *_SYLLABLES) for a in _SYLLABLES for b in _SYLLABLES),
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "\x00"]
EDGE_CASE_TEXTS += [
    "😀 𝒳 汉字汉字 é́",
    "a\u00a0 b\u3000 \u2028 c\u0085 ",
    "it's  'll  .,\n\n a. ",
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row box content words lines places place line site page item item_id size first start length piece ids offset serial
    sequence_id score threshold keep trusted toxic text_hash bytes digest n_shingles component_id count spans n_tokens
    contaminated similarity n_lines_dropped host path rule verdict pattern cell rank query_id language a.b
""".split()


def generate_words(rng: Random, length: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural language."""
    return rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=length)


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` positions replaced by random words."""
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = rng.choice(WORDS)
    return edited


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, with conflicting extra columns."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    records = [
        {"lang": "en", "source": "site"} | dict(zip(column_types, row)) for row in rows
    ]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3, "doc_id")
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )
