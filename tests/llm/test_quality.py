"""Tests for the quality classifier and the quality rules."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from assaylens.llm import quality_classifier, queries
from assaylens.llm.attention import GatedAttention
from assaylens.llm.quality_classifier import QualityClassifier, extract_passage_features
from assaylens.llm.quality_rules import LikelihoodRatio
from assaylens.llm.queries_sql import TEXT_STATISTICS
from assaylens.llm.tables import Corpus, held_out
from assaylens.llm.texts import TextBatch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_labels_df,
    prose,
    run_sql,
    split_words,
    write_corpus,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def make_bags_with_outliers(n_bags):
    """Generate bags of ten instances; every second bag is positive and contains one outlier."""
    instances = np.random.default_rng(0).normal(size=(n_bags, 10, 3))
    labels = np.arange(n_bags) % 2
    instances[labels == 1, 4, 0] += 8
    return instances.reshape(-1, 3), np.full(n_bags, 10), labels


def test_gradients_match_finite_differences():
    instances, sizes, labels = make_bags_with_outliers(4)
    network = GatedAttention.fit(instances, sizes, labels, width=4, n_steps=5)

    def compute_loss():
        return -np.log(
            abs(1 - labels - network.activations(instances, sizes).scores)
        ).mean()

    for weights, gradients in zip(network, network.gradients(instances, sizes, labels)):
        for index in np.ndindex(weights.shape):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_attention_is_highest_on_outlier_instance():
    instances, sizes, labels = make_bags_with_outliers(200)
    activations = GatedAttention.fit(instances, sizes, labels).activations(
        instances, sizes
    )
    assert (activations.scores.round() == labels).all()
    assert (
        activations.attention.reshape(-1, 10)[labels == 1].argmax(axis=1) == 4
    ).all()


def test_gradient_accumulation_bounds_chunk_size_without_changing_weights(monkeypatch):
    chunk_sizes = []
    original_gradients = GatedAttention.gradients

    def gradients_spy(network, instances, sizes, labels):
        chunk_sizes.append(len(instances))
        return original_gradients(network, instances, sizes, labels)

    baseline = GatedAttention.fit(*make_bags_with_outliers(50), n_steps=20)
    monkeypatch.setattr(GatedAttention, "gradients", gradients_spy)
    chunked = GatedAttention.fit(
        *make_bags_with_outliers(50), n_steps=20, chunk_size=25
    )
    assert max(chunk_sizes) == 30 and sum(chunk_sizes) == 20 * 64 * 10
    for actual, expected in zip(chunked, baseline):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def reference_passage_features(text, passage_words):
    """Yield the feature vector of each passage in a text, computed word by word."""
    content = text.encode() + b"\n"
    spans = list(re.finditer(rb"\S+", content))
    words = [span[0] for span in spans]
    hashes = TextBatch(pa.array([text])).hashed_words()[1]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    n_passages = -(-len(words) // passage_words)

    def normalized_histogram(values, n_bins):
        return [values.count(bin_index) / len(values) for bin_index in range(n_bins)]

    def classify_byte(byte):
        char_classes = enumerate(quality_classifier._CHARACTER_CLASSES, 1)
        return next(
            (class_id for class_id, members in char_classes if byte in members), 0
        )

    for passage_index in range(n_passages):
        start, end = ((passage_index + k) * len(words) // n_passages for k in (0, 1))
        passage, raw_bytes = (
            words[start:end],
            content[spans[start].start() : spans[end - 1].end() + 1],
        )
        yield np.sqrt(
            [
                *normalized_histogram([classify_byte(byte) for byte in raw_bytes], 14),
                *normalized_histogram(
                    [
                        sum(len(w) > edge for edge in (1, 2, 3, 5, 8, 12, 20))
                        for w in passage
                    ],
                    8,
                ),
                *normalized_histogram((hashes[start:end] % 32).tolist(), 32),
                sum(a == b for a, b in zip(passage, passage[1:])) / len(passage),
                sum(passage.count(word) > 1 for word in passage) / len(passage),
                sum(
                    trigram_counts[tuple(words[i : i + 3])] > 1
                    for i in range(start, end)
                )
                / len(passage),
                len(passage) / passage_words,
            ]
        )


def test_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [(prose, junk)[n % 2](rng, rng.randrange(1, 300)) for n in range(40)]
    texts += EDGE_CASE_TEXTS[3:-1]
    docs = make_documents_df(spark, texts)
    model = QualityClassifier.fit(docs, make_labels_df(spark, [1, 0] * 15))
    net = model.network

    def reference_score(text):
        pooled, total_weight = 0, 0
        for features in reference_passage_features(text, model.passage_words):
            scaled = (features - model.means) / model.spreads
            embedding = np.tanh(scaled @ net.encoder + net.encoder_bias)
            gated = np.tanh(embedding @ net.signal) / (
                1 + np.exp(-embedding @ net.gate)
            )
            weight = math.exp(gated @ net.importance)
            pooled = pooled + weight * embedding
            total_weight = total_weight + weight
        return 1 / (
            1 + math.exp(-(pooled / total_weight) @ net.output - net.output_bias[0])
        )

    scores = [
        score
        for _, score in to_sorted_tuples(docs.select("doc_id", model.score("text")))
    ]
    assert scores == pytest.approx([reference_score(text) for text in texts], abs=1e-5)


def test_passage_features_cover_each_text_and_are_batch_independent():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    features, sizes = extract_passage_features(pa.array(texts), 64)
    assert sizes.tolist() == [math.ceil(len(split_words(text)) / 64) for text in texts]
    unbatched_features = [
        extract_passage_features(pa.array([text]), 64)[0] for text in texts
    ]
    assert (
        np.isfinite(features).all()
        and (features == np.concatenate(unbatched_features)).all()
    )


def test_detects_low_quality_passage_at_end_of_long_document(spark):
    rng = random.Random(0)
    texts = [f"{prose(rng, 400)} {'' if n % 2 else junk(rng, 130)}" for n in range(200)]
    model = QualityClassifier.fit(
        make_documents_df(spark, texts), make_labels_df(spark, [0, 1] * 100)
    )
    unseen_texts = [prose(rng, 3000), f"{prose(rng, 3000)} {junk(rng, 130)}", "", None]
    scores = to_sorted_tuples(
        make_documents_df(spark, unseen_texts).select(
            "doc_id", F.round(model.score("text"))
        )
    )
    assert scores == [(0, 1), (1, 0), (2, 0), (3, 0)]


@pytest.mark.parametrize("marks", [[], [None, 1], [1]])
def test_nonempty_text_scores_high_without_negative_examples(spark, marks):
    docs = make_documents_df(spark, ["some words", None])
    scored_df = docs.select(
        F.round(QualityClassifier.fit(docs, make_labels_df(spark, marks)).score("text"))
    )
    assert to_sorted_tuples(scored_df) == [(0,), (1,)]


def test_classifier_is_accurate_on_held_out_sample_documents(spark, data_root):
    scored_df = queries.quality_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.995


def test_likelihood_ratio_matches_exact_ngram_counts(spark):
    trusted = ["a b c a b", "b c"]
    n_buckets = 1_000_003
    raw = [*trusted, "x x x a", "", None]

    def ngrams(text):
        return [*split_words(text), *zip(split_words(text), split_words(text)[1:])]

    trusted_counts, raw_counts = (
        Counter(g for t in texts for g in ngrams(t)) for texts in (trusted, raw)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        trusted_prob = (trusted_counts[ngram] + n_buckets * raw_prob) / (
            trusted_counts.total() + n_buckets
        )
        return math.log(trusted_prob / raw_prob)

    docs = make_documents_df(spark, raw)
    model = LikelihoodRatio.fit(
        make_documents_df(spark, trusted), docs, n_buckets=n_buckets
    )
    expected = [np.mean([*map(log_ratio, ngrams(text))] or 0) for text in raw]
    assert_rows_equal(
        docs.select("doc_id", model.judge("text")["log_ratio"]), [*enumerate(expected)]
    )


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_indices = {
        i + k
        for i, window in enumerate(windows)
        for k in range(8)
        if counts[window] > 1
    }
    failed = len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words)
    n_symbols, n_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_indices),
        failed,
    )


def test_statistics_match_sql_on_edge_cases_and_at_thresholds(spark, tmp_path):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        unique_words[:19],
        unique_words[:20],
        unique_words[:85] + unique_words[:15],
    ]
    boundary_cases.append(unique_words[:84] + unique_words[:15])
    noise_texts = ["".join(rng.choices("aaA  \n\n\r#é", k=300)) for _ in range(40)]
    repetitive_texts = [" ".join(rng.choices("ab", k=40)) for _ in range(20)]
    texts = [
        *map(" ".join, boundary_cases),
        *EDGE_CASE_TEXTS,
        *noise_texts,
        *repetitive_texts,
    ]
    data_dir = write_corpus(tmp_path, texts)
    verdicts = queries.quality_verdicts(spark, data_dir).toArrow().sort_by("doc_id")
    assert_rows_equal(
        verdicts.drop_columns(["kept", "log_ratio"]), run_sql(data_dir, TEXT_STATISTICS)
    )
    expected = [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_tuples(verdicts.drop_columns(["kept", "log_ratio"])) == expected
    assert verdicts["kept"].to_pylist()[:4] == [False, True, True, False]
    assert set(to_sorted_tuples(verdicts, "base_failed", "kept")) == {
        (False, True),
        (True, False),
    }


def test_rules_keep_high_quality_and_drop_low_quality_sample_documents(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_rows_equal(
        verdicts_df.drop("kept", "log_ratio"), run_sql(data_dir, TEXT_STATISTICS)
    )
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    by_label = labelled_df.filter(~col("base_failed")).groupBy("quality")
    keep_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_rules_generalize_to_held_out_documents(spark, data_root, scale):
    corpus = Corpus(spark, f"{data_root}/{scale}")
    labelled_df = corpus.read("documents").join(corpus.read("labels"), "doc_id")
    is_trusted = (col("quality") == 1) & ~held_out("quality")
    model = LikelihoodRatio.fit(
        labelled_df.filter(is_trusted), corpus.read("documents")
    )
    eval_df = labelled_df.filter(~is_trusted).withColumn("verdict", model.judge("text"))
    by_label = eval_df.filter("NOT verdict.base_failed").groupBy("quality")
    keep_rates = dict(by_label.agg(avg(col("verdict.kept").cast("int"))).collect())
    assert keep_rates[0] < 0.2 and keep_rates[1] > 0.9
