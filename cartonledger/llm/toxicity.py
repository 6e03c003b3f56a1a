"""Score documents for toxicity with a small CNN and flag them using per-language thresholds."""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    max_by,
    struct,
    try_divide,
)

from cartonledger.llm.tasks import (
    SLICE_BYTES,
    bounded_sample,
    map_text_batches,
    slice_by_size,
    store,
)
from cartonledger.llm.textcnn import TextCnn, compact, fit, encode_texts
from cartonledger.scaling.joins import broadcast_if_small

# Number of cross-validation folds for threshold calibration. Each fold is scored by a model trained on the others.
CALIBRATION_FOLDS = 4
# Candidate thresholds are multiples of 0.01.
_STEPS = 100


def classify_toxicity(
    docs_df: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.3,
    max_examples: int = 8_000,
    max_example_bytes: int = 2**25,
    min_positives: int = 10,
) -> DataFrame:
    """Train on a bounded sample of labelled documents, score each full text, and apply per-language thresholds.

    Scores depend only on the text. Distinct texts are sampled by hash and are never truncated. All labelled documents
    are used to calibrate the thresholds (see :func:`calibrate_thresholds`), each scored by a model that was not trained
    on its text. Sampled documents use their out-of-fold score.

    Null or empty text scores the same as text with no predictive words. If there are no toxic examples, all scores are
    0. Null labels are ignored, and a document or text with conflicting labels is treated as toxic. A null ``lang`` is
    treated as a separate language. Every row is scored, so duplicate rows are preserved, a null ``doc_id`` stays null
    and empty input returns no rows. Other columns are ignored.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1).
        max_examples: Maximum number of training texts.
        max_example_bytes: Maximum total size of the training texts, in bytes.

    Returns:
        ``doc_id``, ``lang``, ``score`` (0 to 1), the language's ``threshold``, and ``flagged`` (score >= threshold).
    """
    docs_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(lang) AS lang",
        "xxhash64(text) AS text_hash",
        "text",
    )
    labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("bool_or(int(toxic) = 1) AS toxic"))
    )
    labelled_df = docs_df.selectExpr(
        "doc_id", "text_hash", "coalesce(octet_length(text), 0) AS bytes"
    ).join(labels, "doc_id")
    labelled_df = store(labelled_df.distinct())
    sample_df = _sample_training_examples(labelled_df, max_examples, max_example_bytes)
    model, out_of_fold_df = _train_with_cross_validation(docs_df, sample_df)

    def score_batch(batch: pa.RecordBatch) -> tuple:
        return (
            batch["doc_id"],
            batch["lang"],
            batch["text_hash"],
            model.predict(batch["text"]),
        )

    scores_df = store(
        map_text_batches(
            docs_df,
            score_batch,
            "doc_id BIGINT, lang STRING, text_hash BIGINT, score DOUBLE",
        )
    )
    calibration_df = (
        labelled_df.join(scores_df, ["doc_id", "text_hash"])
        .join(out_of_fold_df, "text_hash", "left")
        .withColumn("score", coalesce("fold_score", "score"))
    )
    thresholds_df = store(
        calibrate_thresholds(calibration_df, default_threshold, min_positives).toDF(
            "language", "threshold"
        )
    )
    return (
        scores_df.join(
            broadcast_if_small(thresholds_df), expr("lang <=> language"), "left"
        )
        .select(
            "doc_id",
            "lang",
            "score",
            coalesce("threshold", lit(default_threshold)).alias("threshold"),
        )
        .withColumn("flagged", col("score") >= col("threshold"))
    )


def calibrate_thresholds(
    scored_df: DataFrame, default: float, min_positives: int
) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score`` that maximises F1 against the ``toxic`` label.

    Ties go to the threshold closest to ``default``. Languages with fewer than ``min_positives`` toxic rows are omitted.
    """
    score_bin = floor(col("score") * _STEPS).alias("step")
    counts_df = scored_df.groupBy("lang", score_bin).agg(
        count_if("toxic").alias("toxic"), count("*").alias("rows")
    )
    grid_df = (
        counts_df.select("lang")
        .distinct()
        .selectExpr("lang", f"explode(sequence(1L, {_STEPS}L))", "0L", "0L")
    )
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy(desc("step"))
    positives = F.sum("toxic").over(lang_window)
    f1 = try_divide(
        2 * F.sum("toxic").over(cumulative_window),
        F.sum("rows").over(cumulative_window) + positives,
    )
    threshold = col("step") / _STEPS
    return (
        counts_df.union(grid_df)
        .withColumns({"f1": f1, "positives": positives})
        .filter((col("positives") >= min_positives) & (col("step") > 0))
        .groupBy("lang")
        .agg(
            max_by(threshold, struct("f1", -F.abs(threshold - default), "step")).alias(
                "threshold"
            )
        )
    )


def _sample_training_examples(
    labelled_df: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    texts_df = labelled_df.filter(col("bytes") <= max_bytes).groupBy(
        "text_hash", "bytes"
    )
    texts_df = texts_df.agg(
        F.min("doc_id").alias("doc_id"), bool_or("toxic").alias("toxic")
    )
    sample = bounded_sample(texts_df, "text_hash", max_examples).toArrow()
    capped_sample = sample[
        : int((sample["bytes"].to_numpy().cumsum() <= max_bytes).sum())
    ]
    return broadcast(
        labelled_df.sparkSession.createDataFrame(capped_sample, texts_df.schema)
    )


def _train_with_cross_validation(
    docs_df: DataFrame, sample_df: DataFrame
) -> tuple[TextCnn, DataFrame]:
    """Return a model trained on the full sample and the out-of-fold ``fold_score`` for each sampled ``text_hash``."""
    examples = docs_df.join(sample_df, ["doc_id", "text_hash"]).dropDuplicates(
        ["text_hash"]
    )
    examples = examples.selectExpr(
        "text_hash", "bytes", "toxic", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    examples = examples.toArrow().sort_by("text_hash")
    texts = [
        compact(text)
        for batch in _iter_text_batches(examples)
        for text in encode_texts(batch)
    ]
    labels = examples["toxic"].to_numpy()

    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    scores = np.zeros(len(texts))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        scores[is_holdout] = _predict(
            fit(list(compress(texts, ~is_holdout)), labels[~is_holdout]),
            examples.filter(is_holdout),
        )
        pa.default_memory_pool().release_unused()
    out_of_fold = pa.table({"text_hash": examples["text_hash"], "fold_score": scores})
    return fit(texts, labels), broadcast(
        docs_df.sparkSession.createDataFrame(out_of_fold)
    )


def _predict(model: TextCnn, examples: pa.Table) -> np.ndarray:
    return np.concatenate(
        [model.predict(batch) for batch in _iter_text_batches(examples)]
    )


def _iter_text_batches(examples: pa.Table) -> Iterator[pa.Array]:
    return (
        examples["text"][row_slice].combine_chunks()
        for row_slice in slice_by_size(examples["bytes"].to_numpy(), SLICE_BYTES)
    )
