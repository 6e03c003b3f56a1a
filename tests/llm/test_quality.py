"""Test the Kneser-Ney model against a recursive reference, and the quality classifier on held-out labels."""

from collections import Counter, defaultdict
from functools import cache
from math import exp, log
from random import Random

import pyarrow as pa
import pytest

from cartonledger.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    UNKNOWN_VOCAB_SIZE,
    estimate_discounts,
    compute_perplexities,
    train_language_model,
)
from cartonledger.llm.quality import classify_quality
from cartonledger.llm.words import split_tokens
from cartonledger.sources.tables import read_table
from tests.llm.corpus import WORDS, documents, generate_words
from tests.support.tables import collect_sorted


def build_reference_model(texts, vocabulary, order):
    def build_ngrams(words):
        tokens = (
            ["<s>"] * (order - 1)
            + [word if word in vocabulary else "<unk>" for word in words]
            + ["</s>"]
        )
        return [tuple(tokens[start : start + order]) for start in range(len(words) + 1)]

    counts, counts_by_context, discounts_by_order = (
        Counter(ngram for words in texts for ngram in build_ngrams(words)),
        defaultdict(Counter),
        {},
    )
    for length in range(order, 0, -1):
        counts_of_counts = Counter(counts.values())
        discounts_by_order[length] = (
            0,
            *estimate_discounts(*(counts_of_counts[n] for n in (1, 2, 3, 4))),
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def get_context_totals(context):
        next_word_counts = counts_by_context[context]
        return (
            sum(
                discounts_by_order[len(context) + 1][min(n, 3)]
                for n in next_word_counts.values()
            ),
            next_word_counts.total(),
        )

    def probability(ngram):
        if not ngram:
            return 1 / (len(vocabulary) + 2)
        if not (next_word_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        discounts = discounts_by_order[len(ngram)]
        count = next_word_counts[ngram[-1]]
        backoff_mass, total = get_context_totals(ngram[:-1])
        return (
            count - discounts[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / total

    def perplexity(words):
        ngram_counts = Counter(build_ngrams(words))
        log_likelihood = sum(
            n * log(probability(ngram) / UNKNOWN_VOCAB_SIZE ** (ngram[-1] == "<unk>"))
            for ngram, n in ngram_counts.items()
        )
        return exp(-log_likelihood / ngram_counts.total())

    context = build_ngrams(texts[0])[1][:-1]
    assert sum(
        probability((*context, word)) for word in (*vocabulary, "<unk>", "</s>")
    ) == pytest.approx(1)
    return perplexity


def test_punctuation_and_chinese_characters_are_separate_tokens():
    tokens = split_tokens(pa.array(["  Café, x2!!\n", "", "汉字 ok."]))
    assert tokens.distinct.take(tokens.ids).to_pylist() == [
        "Café",
        ",",
        "x2",
        "!",
        "!",
        "汉",
        "字",
        "ok",
        ".",
    ]
    assert tokens.offsets.tolist() == [0, 5, 5, 9]


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 0)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_local_and_sharded_perplexities_match_reference(spark, order):
    rng = Random(1)
    texts = [*(generate_words(rng, rng.randrange(2, 200)) for _ in range(60)), []]
    model = train_language_model(
        documents(spark, enumerate(map(" ".join, texts))), order
    )
    reference_perplexity = build_reference_model(
        texts, {word for words in texts for word in words}, order
    )

    eval_texts = [
        *texts[:5],
        *(generate_words(rng, n) for n in (1, 2, 50)),
        ["unheard"],
        generate_words(rng, 20) * 10_000,
    ]
    docs = documents(spark, enumerate(map(" ".join, eval_texts)))
    local, sharded = (
        collect_sorted(compute_perplexities(docs, model, local_ngrams))
        for local_ngrams in (10**6, 50)
    )
    assert local == sharded
    assert local == [
        (n, len(words), pytest.approx(reference_perplexity(words), rel=1e-5))
        for n, words in enumerate(eval_texts)
    ]


def test_vocabulary_includes_rare_and_long_training_tokens(spark):
    # The words are synthetic, and each occurs exactly once.
    words = [*(f"w{n}" for n in range(70_000)), "long" * 20]
    texts = [words[start : start + 100] for start in range(0, len(words), 100)]
    model = train_language_model(documents(spark, enumerate(map(" ".join, texts))))
    reference_perplexity = build_reference_model(texts, set(words), 2)

    eval_texts = [
        ["w69998", "w69999"],
        ["w69999", "w69998"],
        ["never", "seen"],
        words[-1:],
        ["unheard"],
    ]
    actual = collect_sorted(
        compute_perplexities(
            documents(spark, enumerate(map(" ".join, eval_texts))),
            model,
            local_ngrams=50,
        )
    )
    ordered_ppl, swapped_ppl, oov_pair_ppl, long_token_ppl, oov_token_ppl = (
        perplexity for *_, perplexity in actual
    )
    assert ordered_ppl < swapped_ppl < oov_pair_ppl and long_token_ppl < oov_token_ppl
    assert actual == [
        (n, len(words), pytest.approx(reference_perplexity(words), rel=1e-5))
        for n, words in enumerate(eval_texts)
    ]


def test_empty_training_set_gives_uniform_token_probabilities(spark):
    actual = collect_sorted(
        compute_perplexities(
            documents(spark, [(0, "ka"), (1, "lo")]),
            train_language_model(documents(spark, [])),
        )
    )
    assert actual == [
        (n, 1, pytest.approx(2 * UNKNOWN_VOCAB_SIZE**0.5, rel=1e-5)) for n in (0, 1)
    ]


def test_keeps_held_out_high_quality_docs_and_drops_most_low_quality_docs(
    spark, sample_dir
):
    labels = read_table(spark, sample_dir, "labels")
    trusted = labels.where("quality = 1 AND doc_id % 4 > 0")
    predictions = classify_quality(read_table(spark, sample_dir, "documents"), trusted)
    held_out = (
        predictions.join(labels.where("quality = 0 OR doc_id % 4 = 0"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    keep_rates = held_out.groupby("quality").keep.mean()
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.3


def test_uses_per_language_thresholds_and_handles_edge_case_rows(spark):
    rng = Random(2)
    rows = [(n, " ".join(rng.choices(WORDS[:5], k=60)), "plain") for n in range(100)]
    rows += [(n, " ".join(generate_words(rng, 60)), None) for n in range(100, 200)]
    diverse_text = " ".join(rng.choices(WORDS[:20], k=60))
    rows += [
        (200, diverse_text, "plain"),
        (201, diverse_text, None),
        (201, diverse_text, None),
        (202, diverse_text, "new"),
    ]
    rows += [(203, None, "plain"), (204, " \n", None), (None, diverse_text, None)]
    trusted = spark.createDataFrame(zip([*range(200), 0, None, 999]), "doc_id BIGINT")
    predictions = collect_sorted(
        classify_quality(documents(spark, rows), trusted, quantile=0.8),
        "doc_id",
        "n_tokens",
        "keep",
    )
    assert predictions[200:] == [
        (200, 60, False),
        (201, 60, True),
        (202, 60, True),
        (203, 0, False),
        (204, 0, False),
    ]
