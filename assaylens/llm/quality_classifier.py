"""Score document quality from passages, using a model trained on document-level labels only.

A document is a bag of passages (multiple-instance learning). Each passage is encoded and given a
learned attention weight, and the weighted mean of the encodings is scored.

Null or empty text scores 0, and longer text simply has more passages. Scores depend only on the
text column, so identical texts get identical scores. Empty input produces empty output.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from assaylens.llm.arrays import sizes_to_bounds, duplicate_mask, expand_runs
from assaylens.llm.attention import GatedAttention
from assaylens.llm.texts import (
    TextBatch,
    build_byte_class_table,
    per_text,
    to_struct_array,
)
from assaylens.llm.training import sample_labelled_texts

_CHARACTER_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+@^~",
    b"/<=>[\\]_`{|}",
)
_BYTE_CLASS_TABLE = build_byte_class_table(*_CHARACTER_CLASSES)
# Inclusive upper edges of the word length bins, in bytes. The last bin is unbounded.
_LENGTH_BIN_EDGES = np.array([1, 2, 3, 5, 8, 12, 20])
_WORD_BUCKETS = 32
# Prevents standardization from amplifying features that are nearly constant in the sample.
_MIN_STD = 0.1


def _category_fractions(
    passage_idx: np.ndarray, categories: np.ndarray, n_passages: int, n_categories: int
) -> np.ndarray:
    """Return the fraction of each passage's items that falls in each category."""
    counts = np.bincount(
        passage_idx * n_categories + categories, minlength=n_passages * n_categories
    )
    counts = counts.reshape(n_passages, n_categories)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the number of passages in each text.

    Each text is split evenly into passages of at most `passage_words` words; a text without words
    has none. Features are the square roots of the fractions of each character class, word length
    bin and word hash bucket, and of words that repeat the previous word, recur in the passage, or
    start a trigram that recurs in the text. The last feature encodes the passage length.
    """
    batch = TextBatch(texts)
    words, hashes = batch.hashed_words()
    bag_sizes = -(-words.counts // passage_words)
    text_idx, idx_in_text = expand_runs(bag_sizes)
    passage_starts = (
        words.bounds[text_idx]
        + idx_in_text * words.counts[text_idx] // bag_sizes[text_idx]
    )
    n_words = np.diff(passage_starts, append=len(hashes))
    passage_idx = np.repeat(np.arange(len(text_idx)), n_words)
    n_passages = len(text_idx)

    # Whitespace between passages is assigned to a dummy passage, which is dropped afterwards.
    byte_bounds = np.column_stack(
        [words.starts[passage_starts], words.ends[passage_starts + n_words - 1] + 1]
    )
    segment_passage_idx = np.append(
        np.column_stack([np.full(n_passages, n_passages), np.arange(n_passages)]),
        n_passages,
    )
    byte_passage_idx = segment_passage_idx.repeat(
        np.diff(byte_bounds.ravel(), prepend=0, append=len(batch.content))
    )
    byte_classes = batch.classify(_BYTE_CLASS_TABLE)

    trigram_starts, trigram_hashes = words.ngrams(hashes, 3)
    repeats = [
        passage_idx[1:][
            (hashes[1:] == hashes[:-1]) & (passage_idx[1:] == passage_idx[:-1])
        ],
        passage_idx[duplicate_mask(hashes + passage_idx.view(np.uint64))],
        passage_idx[
            trigram_starts[
                duplicate_mask(
                    trigram_hashes + words.owners[trigram_starts].view(np.uint64)
                )
            ]
        ],
    ]
    length_bins = _LENGTH_BIN_EDGES.searchsorted(words.ends - words.starts)
    fractions = [
        _category_fractions(
            byte_passage_idx, byte_classes, n_passages + 1, len(_CHARACTER_CLASSES) + 1
        )[:n_passages],
        _category_fractions(
            passage_idx, length_bins, n_passages, len(_LENGTH_BIN_EDGES) + 1
        ),
        _category_fractions(
            passage_idx,
            (hashes % _WORD_BUCKETS).view(np.int64),
            n_passages,
            _WORD_BUCKETS,
        ),
        *(np.bincount(matches, minlength=n_passages) / n_words for matches in repeats),
        n_words / passage_words,
    ]
    return np.sqrt(np.column_stack(fractions), dtype=np.float32), bag_sizes


@dataclass(frozen=True)
class QualityClassifier:
    """Feature scaling and attention network. Without a network, any text with words scores 1."""

    passage_words: int
    means: np.ndarray | None = None
    spreads: np.ndarray | None = None
    network: GatedAttention | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        passage_words: int = 64,
        max_rows: int = 10_000,
        max_bytes: int = 48 << 20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Train on whole documents from `sample_labelled_texts`, where label 1 means high quality.

        The sample is capped at `max_rows` documents and `max_bytes` of text. If it contains no
        words, the classifier assigns a score of 1 to every text with at least one word.
        """

        def featurize(texts: pa.Array) -> pa.Array:
            features, bag_sizes = extract_passage_features(texts, passage_words)
            rows = pa.ListArray.from_arrays(
                sizes_to_bounds(bag_sizes * features.shape[1]), features.ravel()
            )
            return to_struct_array({"size": bag_sizes, "rows": rows})

        sample_df = sample_labelled_texts(
            docs, labels, max_rows, max_bytes, id_col, text_col
        )
        bag_col = per_text(featurize, "text", "size long, rows array<float>")
        bags = (
            sample_df.withColumn("bag", bag_col)
            .select("draw", "label", "bag.*")
            .toArrow()
        )
        bags = bags.sort_by("draw")
        bag_sizes = bags["size"].to_numpy()
        if not bag_sizes.any():
            return cls(passage_words)

        features = (
            bags["rows"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(bag_sizes.sum(), -1)
        )
        means = features.mean(axis=0)
        stds = np.maximum(features.std(axis=0), _MIN_STD)
        sizes_and_labels = (
            bag_sizes[bag_sizes > 0],
            bags["label"].to_numpy()[bag_sizes > 0],
        )
        network = GatedAttention.fit((features - means) / stds, *sizes_and_labels)
        return cls(passage_words, means, stds, network)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, or 0 if null or wordless."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features, bag_sizes = extract_passage_features(texts, self.passage_words)
            scores = (bag_sizes > 0).astype(float)
            if self.network and len(features):
                scaled = (features.astype(float) - self.means) / self.spreads
                scores[bag_sizes > 0] = self.network.activations(
                    scaled, bag_sizes[bag_sizes > 0]
                ).scores
            return pa.array(scores)

        return per_text(score_batch, text, "double")
