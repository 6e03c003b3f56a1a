"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` columns and pass any extra
columns through unchanged. Nulls, ties, duplicate rows and empty tables are handled as in the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, struct, xxhash64

from cartonledger.llm.boilerplate import drop_boilerplate_lines
from cartonledger.llm.decontamination import flag_contaminated
from cartonledger.llm.jaccard import group_near_duplicates
from cartonledger.llm.quality import classify_quality
from cartonledger.llm.queries import build_packing_plan, get_trusted_documents
from cartonledger.llm.tasks import store
from cartonledger.runtime import make_unique_path, save
from cartonledger.scaling.joins import broadcast_if_small
from cartonledger.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including blank ones, and rows with a null ``doc_id``."""
    return _exclude_docs(
        docs,
        classify_quality(docs, get_trusted_documents(spark, sf_dir)).filter("NOT keep"),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped.

    Identical texts count as one page. Otherwise, every copy of a heavily duplicated text would be emptied before
    deduplication could keep one.
    """
    cleaned = drop_boilerplate_lines(
        docs.select(struct("*").alias("box"), "source", "text"), page="text"
    )
    doc_struct = (
        col("box")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return cleaned.select(doc_struct.alias("box")).select("box.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row with the smallest ``doc_id`` from each group of exact and near duplicates."""
    canonical_docs = _exclude_docs(
        docs,
        group_near_duplicates(docs, count_links=False).filter("doc_id <> component_id"),
    )
    # Shuffle only the rows with duplicate IDs to pick one row per ID.
    duplicate_ids = broadcast_if_small(
        store(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    )
    deduplicated = canonical_docs.join(duplicate_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = deduplicated.agg(
        min_by(struct("*"), xxhash64("text")).alias("box")
    ).select("box.*")
    return canonical_docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = flag_contaminated(
        docs.select(struct("*").alias("box"), "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return flagged.filter("NOT contaminated").select("box.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared folder as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = make_unique_path(spark, "corpus")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return docs.dropna(subset="doc_id").join(
        broadcast_if_small(store(excluded_docs.select("doc_id"))), "doc_id", "left_anti"
    )
