"""Test the toxicity TextCNN with gradient checks and held-out labels. The "toxic" words here are synthetic."""

import copy
import zlib
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit
from xxhash import xxh64_intdigest

from cartonledger.llm import toxicity
from cartonledger.llm.queries import toxicity_scores
from cartonledger.llm.textcnn import fit, encode_texts
from cartonledger.llm.toxicity import (
    CALIBRATION_FOLDS,
    calibrate_thresholds,
    classify_toxicity,
)
from cartonledger.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.tables import read_rows, collect_sorted


def generate_texts_with_phrases(rng, phrases):
    return [
        " ".join([*generate_words(rng, 8), phrase, *generate_words(rng, 8)])
        for phrase in phrases
    ]


def test_training_step_matches_numerical_log_loss_gradient():
    texts = pa.array(generate_texts_with_phrases(Random(1), ["zork", ""] * 5))
    model = fit(encode_texts(texts), np.arange(10) % 2 == 0, epochs=1, rate=0.001)
    model.embeddings = (
        np.random.default_rng(1)
        .normal(0, 0.05, model.embeddings.shape)
        .astype(np.float32)
    )
    updated_model = copy.deepcopy(model)
    updated_model.learn(encode_texts(texts)[0], True, rate=1.0)
    for param_name, index in (
        ("output", 3),
        ("filter_biases", 9),
        ("filters", (0, 2)),
        ("filters", (23, 20)),
    ):
        losses = []
        for delta in (0.01, -0.01):
            perturbed_model = copy.deepcopy(model)
            getattr(perturbed_model, param_name)[index] += delta
            losses.append(-log(perturbed_model.predict(texts[:1])[0]))
        step = (
            getattr(model, param_name)[index]
            - getattr(updated_model, param_name)[index]
        )
        assert step == pytest.approx((losses[0] - losses[1]) / 0.02, abs=1e-4)


def test_wide_filters_learn_word_order():
    texts = pa.array(
        generate_texts_with_phrases(Random(2), ["grue zork", "zork grue"] * 400)
    )
    labels = np.arange(800) % 2 == 0
    model = fit(encode_texts(texts[:600]), labels[:600])
    assert np.mean((model.predict(texts[600:]) > 0.5) == labels[600:]) >= 0.95


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_sorted(
        toxicity_scores(spark, sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, held_out, _, _ in scores
    )
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    outcomes = [
        (labels_by_id[n], predicted)
        for n, held_out, _, predicted in scores
        if held_out and n in labels_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((0, 1)) + outcomes.count((1, 0)))
        >= 0.7
    )

    flipped_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted(
            toxicity_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
        == scores
    )


def test_scores_every_row_without_truncating_text(spark):
    texts = generate_texts_with_phrases(
        Random(3), ["zorkish", "zorkful", "", "", "", "", "", ""] * 25
    )
    filler = "ka lo mi " * 100_000
    edge_case_rows = [
        *enumerate([filler + "“Zorkishly”!", filler, *EDGE_CASE_TEXTS], 200),
        (None, "zorkful"),
        (None, "zorkful"),
    ]
    label_rows = [
        *((n, int(n % 8 < 2)) for n in range(200)),
        (0, 0),
        (2, None),
        (None, 1),
        (202, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT")
    docs = documents(
        spark, [*enumerate(texts), *((*row, None) for row in edge_case_rows)]
    )
    scored = collect_sorted(
        classify_toxicity(docs, labels, max_examples=150), "doc_id", "flagged", "score"
    )
    assert len(scored) == len(texts) + len(edge_case_rows) and all(
        0 <= score <= 1 for *_, score in scored
    )
    assert [n for n, flagged, _ in scored if flagged] == [
        None,
        None,
        *(n for n in range(200) if n % 8 < 2),
        200,
    ]


def test_cross_validates_language_thresholds_when_all_labels_are_in_training_sample(
    spark,
):
    texts = generate_texts_with_phrases(Random(4), ["zorkish", "", "", ""] * 100)
    rows = [(n, text, "open") for n, text in enumerate(texts)]
    # These texts carry no toxicity signal, so only a model trained on them could predict their labels.
    rows += [
        (n, text, "veiled")
        for n, text in enumerate(
            generate_texts_with_phrases(Random(5), [""] * 160), 400
        )
    ]
    label_rows = [
        (n, int(n % (4 if lang == "open" else 8) == 0)) for n, _, lang in rows
    ]
    scored = classify_toxicity(
        documents(spark, rows),
        spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT"),
    )
    thresholds = dict(collect_sorted(scored.select("lang", "threshold").distinct()))
    assert thresholds["veiled"] != thresholds["open"]

    rows.sort(
        key=lambda row: np.uint64(xxh64_intdigest(row[1].encode(), seed=42)).view(
            np.int64
        )
    )
    out_of_fold_scores = []
    for fold in range(CALIBRATION_FOLDS):
        validation_rows = rows[fold::CALIBRATION_FOLDS]
        train_ids, train_texts, _ = zip(
            *(row for row in rows if row not in validation_rows)
        )
        model = fit(
            encode_texts(pa.array(train_texts)),
            np.array([label_rows[n][1] == 1 for n in train_ids]),
        )
        out_of_fold_scores += [
            (lang, float(model.predict(pa.array([text]))[0]), label_rows[n][1] == 1)
            for n, text, lang in validation_rows
        ]
    expected = calibrate_thresholds(
        spark.createDataFrame(
            out_of_fold_scores, "lang STRING, score DOUBLE, toxic BOOLEAN"
        ),
        0.3,
        10,
    )
    assert thresholds == dict(collect_sorted(expected))


@pytest.mark.parametrize("n_labels", [39, 40])
def test_calibration_uses_all_labels_regardless_of_out_of_sample_count(
    spark, monkeypatch, n_labels
):
    calibration_ids = []

    def spy_calibrate_thresholds(scored, *args):
        calibration_ids.extend(collect_sorted(scored, "doc_id"))
        return calibrate_thresholds(scored, *args)

    monkeypatch.setattr(toxicity, "calibrate_thresholds", spy_calibrate_thresholds)
    docs = documents(
        spark, enumerate(generate_texts_with_phrases(Random(6), ["zorkish", ""] * 20))
    )
    labels = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(n_labels)], "doc_id BIGINT, toxic INT"
    )
    classify_toxicity(docs, labels, max_examples=20)
    assert calibration_ids == [(n,) for n in range(n_labels)]


def test_thresholds_are_calibrated_by_language(spark):
    rows = [
        ("loud", 0.6, False),
        ("loud", 0.8, True),
        (None, 0.02, False),
        (None, 0.125, True),
    ] * 2
    rows += [
        ("clear", 0.0, False),
        ("clear", 1.0, True),
        ("clear", 0.9, True),
        ("rare", 0.1, True),
    ]
    scored = spark.createDataFrame(rows, "lang STRING, score DOUBLE, toxic BOOLEAN")
    assert collect_sorted(calibrate_thresholds(scored, 0.3, min_positives=2)) == [
        (None, 0.12),
        ("clear", 0.3),
        ("loud", 0.61),
    ]
