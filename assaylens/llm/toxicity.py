"""Toxicity scoring with gradient-boosted trees over a few dense document-level features.

The lexicon is learnt from the labels, with a short list of insults as a weak prior that the labels
can override. To prevent target leakage through the lexicon, the trees are trained on out-of-fold
features: each document is featurized with a lexicon that was mined without it. The margins are
then calibrated on out-of-fold predictions.

Null is treated as empty text, and long texts are not truncated. The score depends only on the text,
so identical texts get identical scores, other columns are ignored, and empty input gives empty output.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from assaylens.llm.arrays import run_sums
from assaylens.llm.boosting import BoostedTrees, Isotonic
from assaylens.llm.lexicon import (
    MIN_PRECISION,
    Lexicon,
    NormalizedWords,
    mine_lexicons,
    hash_words,
)
from assaylens.llm.texts import Spans, TextBatch, per_text, slice_by_bytes
from assaylens.llm.training import sample_labelled_texts

# Common English insults.
INSULTS = (
    "asshole bastard bitch idiot idiots imbecile loser losers moron morons scum stupid"
).split()
# English words that can be insults but are usually harmless.
AMBIGUOUS_TERMS = (
    "clown disgusting dumb fool garbage jerk pig rat rubbish trash worthless".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself du dich dir dein deine euch tu toi ton tes vous votre usted ustedes tú"
).split()

# Lexicon hits are counted at each of these precision thresholds.
_PRECISION_THRESHOLDS = MIN_PRECISION, 0.6, 0.75, 0.9
_STRONG_PRECISION = 0.75
# Window radii, in words, for finding a pronoun near a hit and for counting the hits in a burst.
_ADDRESS_REACH, _BURST_REACH = 4, 50
_N_FOLDS = 5


def _count_flags_in_window(
    flags: np.ndarray, positions: np.ndarray, spans: Spans, radius: int
) -> np.ndarray:
    """Count the flagged words within `radius` of each position, without crossing text boundaries."""
    text_indices = spans.bounds.searchsorted(positions, side="right") - 1
    flagged_positions = np.flatnonzero(flags)
    starts = np.maximum(positions - radius, spans.bounds[text_indices])
    ends = np.minimum(positions + radius + 1, spans.bounds[text_indices + 1])
    return flagged_positions.searchsorted(ends) - flagged_positions.searchsorted(starts)


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, insults: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the lexicon, second-person and style features of each text, keyed by feature name.

    A word in `AMBIGUOUS_TERMS` counts as a hit only if it is near a second-person pronoun or its
    text contains another strong hit.
    """
    words = NormalizedWords(texts)
    raw_batch = TextBatch(texts)
    spans = words.spans
    n_words = np.maximum(words.spans.counts, 1)
    weights = lexicon.weights(words)
    is_pronoun = words.among(hash_words(SECOND_PERSON_PRONOUNS))
    is_insult = words.among(hash_words(insults))
    text_indices = spans.owners

    def is_near_pronoun(positions: np.ndarray) -> np.ndarray:
        return _count_flags_in_window(is_pronoun, positions, spans, _ADDRESS_REACH) > 0

    def count_near_pronoun(flags: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices[flags][is_near_pronoun(np.flatnonzero(flags))],
            minlength=len(texts),
        )

    ambiguous_positions = np.flatnonzero(words.among(hash_words(AMBIGUOUS_TERMS)))
    is_strong = weights >= _STRONG_PRECISION
    is_isolated = (
        run_sums(is_strong, spans.bounds)[text_indices[ambiguous_positions]]
        == is_strong[ambiguous_positions]
    )
    weights[
        ambiguous_positions[is_isolated & ~is_near_pronoun(ambiguous_positions)]
    ] = 0

    features = {}
    for precision in _PRECISION_THRESHOLDS:
        hits = run_sums(weights >= precision, spans.bounds)
        features |= {f"hits_{precision}": hits, f"density_{precision}": hits / n_words}

    is_likely_toxic = weights > 0.5
    is_strong = weights >= _STRONG_PRECISION
    log_odds = np.bincount(
        text_indices[is_likely_toxic],
        -np.log(1 / weights[is_likely_toxic] - 1),
        len(texts),
    )
    max_burst, max_weight = np.zeros((2, len(texts)))
    nearby_hits = _count_flags_in_window(
        is_strong, np.flatnonzero(is_strong), spans, _BURST_REACH
    )
    np.maximum.at(max_burst, text_indices[is_strong], nearby_hits)
    np.maximum.at(max_weight, text_indices[is_likely_toxic], weights[is_likely_toxic])
    n_uppercase = raw_batch.count(raw_batch.among(string.ascii_uppercase.encode()))
    return features | {
        "strongest_hit": max_weight,
        "log_odds": log_odds,
        "log_odds_density": log_odds / n_words,
        "burst": max_burst,
        "addressed_hits": count_near_pronoun(is_strong),
        "listed_insults": run_sums(is_insult, spans.bounds),
        "addressed_insults": count_near_pronoun(is_insult),
        "second_person_rate": run_sums(is_pronoun, spans.bounds) / n_words,
        "capital_rate": n_uppercase / np.diff(raw_batch.bounds),
        "exclamation_rate": raw_batch.count(raw_batch.among(b"!?")) / n_words,
        "punctuation_rate": raw_batch.count(
            raw_batch.among(string.punctuation.encode())
        )
        / n_words,
        "obfuscation_rate": words.n_disguised / n_words,
    }


def _build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, insults: Sequence[str]
) -> np.ndarray:
    return np.column_stack(
        list(extract_text_features(texts, lexicon, insults).values())
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Calibrated boosted trees over lexicon features. If `trees` is None, every text scores 0."""

    insults: Sequence[str]
    lexicon: Lexicon
    trees: BoostedTrees | None = None
    calibration: Isotonic | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        insults: Sequence[str] = INSULTS,
        max_rows: int = 20_000,
        max_bytes: int = 256 << 20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityClassifier":
        """Train on whole documents sampled by `sample_labelled_texts`. A label of 1 means toxic.

        The sample is capped at `max_rows` documents and `max_bytes` of text, then deduplicated by
        text. If it is empty, the classifier scores every text as 0.
        """
        sample_df = (
            sample_labelled_texts(docs, labels, max_rows, max_bytes, id_col, text_col)
            .groupBy("text")
            .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
            .withColumn("fold", col("draw") % _N_FOLDS)
        )
        *fold_lexicons, lexicon = mine_lexicons(sample_df, _N_FOLDS, insults)

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for fold, out_of_fold_lexicon in enumerate(fold_lexicons):
                    fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                    for chunk in slice_by_bytes(fold_batch["text"]):
                        features = _build_feature_matrix(
                            fold_batch["text"][chunk], out_of_fold_lexicon, insults
                        ).tolist()
                        yield fold_batch[chunk].drop_columns("text").append_column(
                            "row", pa.array(features)
                        )

        schema = "label int, draw long, fold long, row array<double>"
        table = sample_df.mapInArrow(featurize, schema).toArrow().sort_by("draw")
        if not len(table):
            return cls(insults, lexicon)
        targets, _, folds, features = (
            np.stack(column.to_numpy()) for column in table.columns
        )

        trees = BoostedTrees.fit(features, targets)
        margins = trees.margins(features)
        for held_out in (folds == fold for fold in np.unique(folds)):
            if not held_out.all():
                margins[held_out] = BoostedTrees.fit(
                    features[~held_out], targets[~held_out]
                ).margins(features[held_out])
        return cls(insults, lexicon, trees, Isotonic.fit(margins, targets))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Empty or null text has all-zero features."""

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = self.trees.margins(
                _build_feature_matrix(texts, self.lexicon, self.insults)
            )
            return pa.array(self.calibration.chances(margins))

        return per_text(score_batch, text, "double") if self.trees else lit(0.0)
