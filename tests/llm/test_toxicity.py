"""Tests for boosting, calibration and the toxicity classifier. All insults are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, concat_ws, lit

from assaylens.llm import queries
from assaylens.llm.boosting import BoostedTrees, Isotonic
from assaylens.llm.lexicon import Lexicon, NormalizedWords, mine_lexicons, hash_words
from assaylens.llm.tables import Corpus, held_out
from assaylens.llm.toxicity import INSULTS, ToxicityClassifier, extract_text_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    inject_insults,
    make_labels_df,
    prose,
    words,
)
from tests.support import to_sorted_tuples

EMPTY_LEXICON = Lexicon(np.zeros(0, np.uint64), np.zeros(0))


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    margins = BoostedTrees.fit(features[:2000], labels[:2000]).margins(features[2000:])
    assert np.mean((margins > 0) == labels[2000:]) > 0.96


def test_calibration_pools_ties_and_adjacent_violators():
    calibration = Isotonic.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 1, 0, 0, 1])
    )
    assert calibration.chances(np.array([-9, 1, 2, 3, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        1,
        1,
    ]


def reference_margins(features, labels, n_trees, depth, learning_rate):
    """Return gradient boosting margins using an exhaustive split search at every node."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    def grow_tree(mask, remaining_depth):
        if remaining_depth == 0:
            return (
                mask
                * -learning_rate
                * gradients[mask].sum()
                / (hessians[mask].sum() + 1)
            )
        splits = [
            column <= value for column in features.T for value in np.unique(column)
        ]
        left = max(
            splits,
            key=lambda split: node_score(mask & split) + node_score(mask & ~split),
        )
        return grow_tree(mask & left, remaining_depth - 1) + grow_tree(
            mask & ~left, remaining_depth - 1
        )

    margins = np.full(
        len(features), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = probs - labels, probs * (1 - probs)
        margins = margins + grow_tree(np.ones(len(features), bool), depth)
    return margins


def test_margins_match_exhaustive_split_search():
    rng = np.random.default_rng(0)
    features = rng.integers(12, size=(500, 4)).astype(float)
    labels = (features[:, 0] * features[:, 1] + rng.normal(0, 25, 500) > 30).astype(int)
    trees = BoostedTrees.fit(
        features, labels, n_trees=8, depth=2, rate=0.3, feature_share=1
    )
    np.testing.assert_allclose(
        trees.margins(features), reference_margins(features, labels, 8, 2, 0.3)
    )


def test_lexicon_weights_match_reference_counts(spark):
    rng = random.Random(0)
    texts = [" ".join([*words(rng, 25), *["moron"] * (n % 4 == 0)]) for n in range(150)]
    rows = [(text, int(rng.random() < 0.4), n % 3) for n, text in enumerate(texts)]
    vocabulary = sorted({*" ".join(texts).split(), "idiot"})

    def extract_terms(word):
        stems = [word.encode()[:n] for n in range(4, 11) if n < len(word.encode())]
        return {word, *stems}

    sample_df = spark.createDataFrame(rows, "text string, label int, fold long")
    for held_out_fold, lexicon in enumerate(
        mine_lexicons(sample_df, 3, ["idiot", "moron"])
    ):
        counts_by_label = [Counter(), Counter(idiot=6, moron=6)]
        for text, label, fold in rows:
            if fold != held_out_fold:
                counts_by_label[label].update(
                    {term for word in text.split() for term in extract_terms(word)}
                )
        total_counts = counts_by_label[0] + counts_by_label[1]
        toxic_rates = [
            [counts_by_label[1][t] / (total_counts[t] + 2) for t in extract_terms(word)]
            for word in vocabulary
        ]
        expected = [
            max(word_rates) * (max(word_rates) >= 0.45) for word_rates in toxic_rates
        ]
        assert (
            lexicon.weights(NormalizedWords(pa.array(vocabulary))).tolist() == expected
        )


def test_features_handle_obfuscation_and_respect_text_boundaries():
    texts = [
        "YOU “id10t”!! $cum",
        "Trash goes out on Mondays, thank you",
        "",
        "Scum, trash",
    ]
    lexicon = Lexicon(hash_words(["idiot", "scum", "trash"]), np.full(3, 0.95))
    features = extract_text_features(pa.array(texts), lexicon, INSULTS)
    assert features["density_0.9"].tolist() == [2 / 3, 0, 0, 1]
    assert features["addressed_hits"].tolist() == [2, 0, 0, 0]
    assert features["listed_insults"].tolist() == [2, 0, 0, 1]
    assert features["burst"].tolist() == [2, 0, 0, 2]
    assert features["obfuscation_rate"].tolist() == [1, 0, 0, 0]
    assert features["exclamation_rate"].tolist() == [2 / 3, 0, 0, 0]


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:], ids=range(1, len(EDGE_CASE_TEXTS))
)
def test_features_are_finite_for_edge_case_texts(text):
    assert np.isfinite(
        [*extract_text_features(pa.array([text]), EMPTY_LEXICON, INSULTS).values()]
    ).all()


def predict_toxicity(spark, model, texts):
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", model.score("text") >= 0.3
    )
    return [is_toxic for _, is_toxic in to_sorted_tuples(predictions_df)]


def test_learned_stem_generalizes_to_unseen_words(spark):
    rng = random.Random(0)
    word_forms = [f"zork{suffix}" for suffix in ("a", "en", "ish", "os", "ung")]
    clean_texts = [prose(rng, rng.randrange(20, 200)) for _ in range(300)]
    texts = [
        text if n % 5 else inject_insults(rng, text, word_forms)
        for n, text in enumerate(clean_texts)
    ]
    labels = [int(n % 5 == 0) for n in range(300)] + [0] * len(EDGE_CASE_TEXTS)
    model = ToxicityClassifier.fit(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS), make_labels_df(spark, labels)
    )
    toxic_texts = [
        inject_insults(rng, prose(rng, 90), [word]) for word in ("Z0RKETTE!", "moron")
    ]
    benign_texts = [prose(rng, 90), prose(rng, 20_000), "", None]
    assert (
        predict_toxicity(spark, model, toxic_texts + benign_texts)
        == [True] * 2 + [False] * 4
    )


def test_classifier_learns_to_flag_only_directed_insults(spark):
    rng = random.Random(0)
    templates = "{} you {} idiot", "{} {} you idiot"
    texts = [
        templates[n % 2].format(prose(rng, 30), prose(rng, 30)) for n in range(220)
    ]
    model = ToxicityClassifier.fit(
        make_documents_df(spark, texts), make_labels_df(spark, [0, 1] * 100)
    )
    assert predict_toxicity(spark, model, texts[200:]) == [False, True] * 10


@pytest.mark.parametrize("marks", [[], [0], [0, 0, None]])
def test_predicts_non_toxic_without_positive_examples(spark, marks):
    texts = ["some words", None, "you idiot"]
    model = ToxicityClassifier.fit(
        make_documents_df(spark, texts), make_labels_df(spark, marks)
    )
    assert predict_toxicity(spark, model, texts) == [False] * 3


def test_classifier_is_accurate_on_held_out_sample_documents(spark, data_root):
    scored_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_benign_use_of_offensive_word_is_not_flagged(spark, data_root):
    corpus = Corpus(spark, f"{data_root}/sf0.1")
    model = corpus.toxicity_classifier()
    docs = corpus.read("documents").filter(held_out("toxic"))
    clean_df = docs.join(corpus.read("labels").filter("toxic = 0"), "doc_id")
    sentences = (
        "Please take the trash out.",
        "The clown made the children laugh.",
        "You are an idiot.",
    )
    flags = (
        model.score(concat_ws(" ", "text", lit(sentence))) >= 0.3
        for sentence in sentences
    )
    *benign_rates, insult_rate = clean_df.agg(
        *(avg(flag.cast("int")) for flag in flags)
    ).first()
    assert max(benign_rates) < 0.01 and insult_rate > 0.1
