"""Language-agnostic mining of the words and stems that predict a positive label.

Words are normalised by lowercasing, stripping punctuation, and mapping look-alike digits and
symbols (leetspeak) to letters. A word's terms are the word itself and its stems (byte prefixes).
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode_outer, lit, when

from assaylens.llm.arrays import sizes_to_bounds, run_bounds, expand_runs
from assaylens.llm.texts import TextBatch, per_text

# Leetspeak characters and the letters they map to.
_LOOK_ALIKES = b"013457@$!*"
_MEANT = b"oieastasi*"
# Unicode spaces, quotes, dashes and symbols, treated as word separators like ASCII punctuation.
_UNICODE_PUNCTUATION_PATTERN = "[ -¿ -⁯　-〿\U0001f000-\U0001faff]"
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_SHORTEST_STEM, _LONGEST_STEM = 4, 10

# Pseudo-count of negative examples added when estimating precision, to down-weight rare terms.
_SMOOTHING_COUNT = 2
MIN_PRECISION = 0.45
# Pseudo-count of positive examples for each seed word. Real labels quickly outweigh it.
_PRIOR_COUNT = 6


class NormalizedWords:
    """The words in a batch of texts, normalised to undo leetspeak obfuscation."""

    def __init__(self, texts: pa.Array):
        batch = TextBatch(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
            )
        )
        is_letter = batch.among(_LETTERS)
        is_look_alike = batch.among(_LOOK_ALIKES)
        # Up to two consecutive look-alikes count as part of a word if followed by a letter.
        is_obfuscated = is_look_alike & np.roll(is_letter, -1)
        is_obfuscated |= is_look_alike & np.roll(is_obfuscated, -1)
        batch.content = batch.content.translate(bytes.maketrans(_LOOK_ALIKES, _MEANT))

        self._batch = batch
        self.spans = batch.runs(is_letter | is_obfuscated)
        self.n_disguised = batch.count(is_obfuscated)
        encoded = pa.array(
            batch.hashes(self.spans.starts, self.spans.ends)
        ).dictionary_encode()
        # The distinct word hashes, and each span's index into them.
        self.distinct = encoded.dictionary.to_numpy()
        self.codes = encoded.indices.to_numpy()

    def among(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the spans whose word is in `hashes`, as computed by `hash_words`."""
        return np.isin(self.distinct, hashes)[self.codes]

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened term hashes of all distinct words, and the term count per word."""
        span_idx = np.zeros(len(self.distinct), np.int64)
        span_idx[self.codes] = np.arange(len(self.codes))
        starts = self.spans.starts[span_idx]
        lengths = (self.spans.ends - self.spans.starts)[span_idx]
        n_stems = np.maximum(
            np.minimum(lengths - 1, _LONGEST_STEM) - _SHORTEST_STEM + 1, 0
        )
        word_idx, offsets = expand_runs(n_stems)
        stems = ~self._batch.hashes(
            starts[word_idx], starts[word_idx] + _SHORTEST_STEM + offsets
        )
        return np.insert(stems, np.cumsum(n_stems), self.distinct), n_stems + 1


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return the distinct hashes that `NormalizedWords` assigns to `words`."""
    return NormalizedWords(pa.array([" ".join(words)])).distinct


class Lexicon(NamedTuple):
    """Term hashes and their precision: the estimated positive rate of texts containing the term."""

    terms: np.ndarray
    precisions: np.ndarray

    def weights(self, words: NormalizedWords) -> np.ndarray:
        """Return the highest precision among each span's terms, or 0 if none is in the lexicon."""
        if not (len(self.terms) and len(words.codes)):
            return np.zeros(len(words.codes))
        terms, counts = words.terms()
        indices = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        term_precisions = np.append(self.precisions, 0)[indices]
        return np.maximum.reduceat(term_precisions, np.cumsum(counts) - counts)[
            words.codes
        ]


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct term hashes of each text."""
    words = NormalizedWords(texts)
    terms, counts = words.terms()
    encoded = pa.array(terms.view(np.int64)).dictionary_encode()
    span_idx, offsets = expand_runs(counts[words.codes])
    codes = encoded.indices.to_numpy()[
        sizes_to_bounds(counts)[words.codes[span_idx]] + offsets
    ]
    pairs = np.sort(words.spans.owners[span_idx] << 32 | codes)
    text_idx, codes = np.divmod(pairs[run_bounds(pairs)[:-1]], 1 << 32)
    bounds = text_idx.searchsorted(np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(bounds, encoded.dictionary.take(codes))


def mine_lexicons(
    sample_df: DataFrame, n_folds: int, seed_words: Sequence[str]
) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one from all folds.

    `sample_df` needs `text`, `label` and `fold` columns. Its size must be bounded, because every
    term that meets `MIN_PRECISION` is collected to the driver. `seed_words` meet the threshold
    unless the labels outweigh their prior.
    """

    def estimate_precision(held_out_fold: int) -> Column:
        is_train = col("fold") != held_out_fold
        precision = count_if(is_train & (col("label") == 1)) / (
            count_if(is_train) + _SMOOTHING_COUNT
        )
        return when(precision >= MIN_PRECISION, precision).alias(
            f"without_{held_out_fold}"
        )

    terms = explode_outer(per_text(_distinct_terms, "text", "array<long>"))
    seed_table = pa.table(
        {"term": np.repeat(hash_words(seed_words).view(np.int64), _PRIOR_COUNT)}
    )
    seed_df = sample_df.sparkSession.createDataFrame(seed_table).select(
        lit(1), lit(-1), "term"
    )
    precision_df = (
        sample_df.select("label", "fold", terms.alias("term"))
        .union(seed_df)
        .groupBy("term")
        .agg(*map(estimate_precision, range(n_folds + 1)))
    )
    precision_cols = precision_df.columns[1:]
    term_table = precision_df.dropna(how="all", subset=precision_cols).toArrow()
    columns = (
        term_table.select(["term", name]).drop_null().columns for name in precision_cols
    )
    return [
        Lexicon(np.array(terms).view(np.uint64), np.array(precisions))
        for terms, precisions in columns
    ]
