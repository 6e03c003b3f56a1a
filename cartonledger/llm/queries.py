"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from cartonledger.llm.boilerplate import drop_boilerplate_lines
from cartonledger.llm.credentials import PATTERN_KINDS, scan_secrets
from cartonledger.llm.decontamination import flag_contaminated
from cartonledger.llm.jaccard import group_near_duplicates
from cartonledger.llm.neighbours import find_nearest_neighbours
from cartonledger.llm.packing import tokenize_and_chunk, pack_chunks
from cartonledger.llm.quality import classify_quality
from cartonledger.llm.token_counts import count_tokens
from cartonledger.llm.toxicity import classify_toxicity
from cartonledger.llm.urls import SiteRule, classify_urls
from cartonledger.llm.words import get_frequent_tokens
from cartonledger.sources.tables import read_table

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
# Host patterns for gambling, pharma, adult content, spam and tracking, followed by path patterns for non-text content.
BLOCKED_PATTERNS = (
    *(
        "*casino**",
        "*-bets.**",
        "*betting**",
        "*-pills.**",
        "*viagra**",
        "*porn**",
        "adult-**",
        "*.adult-**",
    ),
    *("spam-**", "*.spam-**", "ads-**", "*.ads-**", "ads.**", "*.ads.**"),
    *(
        "**/wp-admin/**",
        "**/wp-login.php",
        "**/cart",
        "**/checkout/**",
        "**.exe",
        "**.apk",
        "**.zip",
        "**.mp?",
    ),
)

DICTIONARY_SIZE = 30_000
TOXICITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20
SEQUENCE_LENGTH = 1_024
EOS_TOKEN_ID = 2


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of those detected by pattern alone."""
    docs = read_table(spark, sf_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(docs, get_frequent_tokens(docs, DICTIONARY_SIZE)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        array_max("spans.log10_guesses").alias("max_log10_guesses"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its link count."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across many pages from the same source."""
    cleaned = drop_boilerplate_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines_dropped")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the labels are held out so the scores can be evaluated."""
    is_held_out = expr("crc32(string(doc_id)) % 4 = 2")
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    scores = classify_toxicity(
        read_table(spark, sf_dir, "documents"),
        train_labels,
        default_threshold=TOXICITY_THRESHOLD,
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "lang",
        "threshold",
        "flagged",
    )


def unigram_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        read_table(spark, sf_dir, "documents"),
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth vector."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), NUM_NEIGHBOURS
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, sf_dir, "benchmark")).drop("text")


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on documents labelled high quality."""
    return classify_quality(
        read_table(spark, sf_dir, "documents"), get_trusted_documents(spark, sf_dir)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or pattern."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"),
        SITE_RULES,
        BLOCKED_PATTERNS,
    )
    return classified.drop("url")


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def get_trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of the documents labelled high quality."""
    return read_table(spark, sf_dir, "labels").filter("quality = 1").select("doc_id")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the :func:`packed_sequences` output for ``docs``, replacing token ids with checksums before the shuffle."""
    chunks = tokenize_and_chunk(
        docs,
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _resolve_tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
