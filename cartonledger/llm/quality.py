"""Filter documents by perplexity, using a language model and thresholds derived from trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    exp,
    expr,
    greatest,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from cartonledger.llm.kneser_ney import compute_perplexities, train_language_model
from cartonledger.llm.tasks import store
from cartonledger.scaling.joins import broadcast_if_small

# One in this many trusted texts is held out from training to measure the perplexity of unseen high-quality text.
REFERENCE_SHARE = 5
# Quantiles come from a log-perplexity histogram of all reference documents, with bins of 0.001 nats.
_STEPS_PER_NAT = 1_000


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, order: int = 2
) -> DataFrame:
    """Score each full text by perplexity and set ``keep`` if it does not exceed the threshold for its language.

    Trusted documents are split by text hash into a training set and a held-out reference set. The threshold for each
    ``lang`` is the ``quantile`` of its reference perplexities, so about that fraction of good documents is kept
    regardless of the amount of low-quality input. A language with too few references to estimate the quantile gets at
    least the global threshold. If there are no references, the threshold is null and every scored text is kept.

    A null or blank text has no perplexity and is rejected. A null ``lang`` is treated as a separate language. Rows with
    the same ``doc_id`` are scored as one document, and rows with a null ``doc_id`` are dropped. Empty input returns no
    rows, and other columns are ignored.

    Args:
        trusted_ids: The ``doc_id`` of each document known to be high quality.

    Returns:
        One row per document: ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep``.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text", "lang").dropna(
        subset="doc_id"
    )
    trusted_ids = broadcast_if_small(
        store(trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct())
    )
    is_held_out = pmod(xxhash64("text"), REFERENCE_SHARE) == 0
    model = train_language_model(
        docs.filter(~is_held_out).join(trusted_ids, "doc_id", "left_semi"), order
    )

    doc_metadata = docs.groupBy("doc_id").agg(
        F.min("lang").alias("lang"), bool_and(is_held_out).alias("set_aside")
    )
    scores = store(
        compute_perplexities(docs, model)
        .join(doc_metadata, "doc_id")
        .join(trusted_ids, "doc_id", "left")
    )
    reference_scores = scores.filter("trusted AND set_aside AND perplexity IS NOT NULL")
    histogram = store(
        reference_scores.groupBy(
            "lang", ceil(ln("perplexity") * _STEPS_PER_NAT).alias("step")
        ).count()
    )

    global_histogram = histogram.groupBy(lit("").alias("lang"), "step").agg(
        F.sum("count").alias("count")
    )
    global_threshold = lit(
        _compute_language_quantiles(global_histogram, quantile)
        .agg(F.max("own"))
        .first()[0]
    ).cast("double")
    language_thresholds = broadcast_if_small(
        _compute_language_quantiles(histogram, quantile).withColumnRenamed(
            "lang", "language"
        )
    )
    threshold = when(col("references") * (1 - quantile) >= 1, col("own")).otherwise(
        greatest("own", global_threshold)
    )
    return (
        scores.join(language_thresholds, expr("lang <=> language"), "left")
        .select(
            "doc_id", "lang", "n_tokens", "perplexity", threshold.alias("threshold")
        )
        .withColumn(
            "keep", expr("coalesce(perplexity <= threshold, perplexity IS NOT NULL)")
        )
    )


def _compute_language_quantiles(histogram: DataFrame, quantile: float) -> DataFrame:
    language_window = Window.partitionBy("lang")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(language_window.orderBy("step")),
            "references": F.sum("count").over(language_window),
        }
    )
    upper_tail = cumulative_counts.filter(
        col("reached") >= quantile * col("references")
    )
    return upper_tail.groupBy("lang", "references").agg(
        exp(F.min("step") / _STEPS_PER_NAT).alias("own")
    )
