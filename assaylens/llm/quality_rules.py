"""Document quality filtering with two heuristic rules and similarity to a trusted corpus.

Similarity is the log-likelihood ratio of a text's hashed unigrams and bigrams under the trusted
and the raw corpus, as in Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023). Here it is normalized by the n-gram count and compared with a single threshold,
so the result is deterministic and independent of document length. Scoring a trusted document
against a corpus that contains it inflates its score, so the threshold is cross-validated.

Null and empty texts get all-zero statistics and are rejected. Long texts are not truncated. Only
the text column is read, so identical texts get identical results. Empty input gives empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from assaylens.llm.arrays import duplicate_mask, row_hashes, run_bounds, run_sums, mix64
from assaylens.llm.texts import (
    WHITE_SPACE,
    Spans,
    TextBatch,
    per_text,
    sanitize_text,
    slice_by_bytes,
    to_struct_array,
)

SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

_N_FOLDS = 10
# Default threshold (nats per n-gram), maximum rejection rate of trusted documents, and minimum
# trusted sample size. Given a large enough sample, the threshold is lowered to respect that rate.
_THRESHOLD = -0.05
_MOST_REJECTED = 0.05
_FEWEST_TRUSTED = 20

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter limits. `min_log_ratio` (nats per n-gram) overrides the fitted threshold."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float | None = None


def _ngram_buckets(
    words: Spans, hashes: np.ndarray, max_n: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start word indices and hash buckets of the n-grams for each n up to `max_n`."""
    for n in range(1, max_n + 1):
        starts, ngram_hashes = words.ngrams(hashes, n)
        yield starts, (ngram_hashes % n_buckets).view(np.int64)


def _assign_folds(batch: TextBatch, n_folds: int) -> np.ndarray:
    """Assign each text a fold by hashing its byte length, so identical texts share a fold."""
    return (mix64(np.diff(batch.bounds)) % n_folds).view(np.int64)


def _count_ngram_buckets(
    texts_df: DataFrame, max_n: int, n_buckets: int, n_folds: int
) -> np.ndarray:
    """Count n-grams by fold and bucket, pre-aggregating within each task to limit the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_folds * n_buckets, np.int64)
        chunks = (
            rows["text"][part]
            for rows in batches
            for part in slice_by_bytes(rows["text"])
        )
        for batch in map(TextBatch, chunks):
            words, hashes = batch.hashed_words()
            fold_offsets = n_buckets * _assign_folds(batch, n_folds).repeat(
                words.counts
            )
            for starts, buckets in _ngram_buckets(words, hashes, max_n, n_buckets):
                counts += np.bincount(
                    fold_offsets[starts] + buckets, minlength=len(counts)
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts_df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), n_folds * n_buckets
    )
    return counts.reshape(n_folds, n_buckets)


def _mean_log_ratios(
    words: Spans,
    hashes: np.ndarray,
    max_n: int,
    tables: np.ndarray,
    table_idx: np.ndarray,
) -> np.ndarray:
    """Return each text's mean n-gram log ratio, using row `table_idx[i]` of `tables` for text i."""
    text_idx, (sums, counts) = words.owners, np.zeros((2, len(words.counts)))
    for starts, buckets in _ngram_buckets(words, hashes, max_n, tables.shape[1]):
        sums += np.bincount(
            text_idx[starts], tables[table_idx[text_idx[starts]], buckets], len(sums)
        )
        counts += np.diff(starts.searchsorted(words.bounds))
    return sums / np.maximum(counts, 1)


def _fit_threshold(
    trusted_df: DataFrame, max_n: int, out_of_fold_tables: np.ndarray
) -> float:
    """Return a log-ratio threshold that nearly all trusted texts meet when scored out of fold."""

    def score_batch(texts: pa.Array) -> pa.Array:
        batch = TextBatch(texts)
        words, hashes = batch.hashed_words()
        ratios = _mean_log_ratios(
            words, hashes, max_n, out_of_fold_tables, _assign_folds(batch, _N_FOLDS)
        )
        return pa.array(ratios.round(4), mask=words.counts < QualityRules.min_words)

    histogram_df = trusted_df.groupBy(
        per_text(score_batch, "text", "double").alias("ratio")
    ).count()
    ratios, counts = map(np.array, histogram_df.toArrow().drop_null().columns)
    if counts.sum() < _FEWEST_TRUSTED:
        return -np.inf
    cutoff = np.quantile(ratios, _MOST_REJECTED, weights=counts, method="inverted_cdf")
    return min(_THRESHOLD, cutoff)


def _count_duplicate_lines(batch: TextBatch, words: Spans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = batch.lines()
    non_blank = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    text_idx = lines.owners[non_blank]
    keys = row_hashes(
        [text_idx, batch.hashes(lines.starts[non_blank], lines.ends[non_blank])]
    )
    order = np.argsort(keys)
    duplicate_idx = np.delete(order, run_bounds(keys[order])[:-1])
    return np.bincount(text_idx[duplicate_idx], minlength=len(words.counts))


def _count_repeated_words(
    words: Spans, hashes: np.ndarray, window_size: int
) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of `window_size` words."""
    starts, ngram_hashes = words.ngrams(hashes, window_size)
    repeat_starts = starts[
        duplicate_mask(ngram_hashes + words.owners[starts].view(np.uint64))
    ]
    coverage_deltas = np.zeros(len(hashes) + 1, np.int8)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + window_size] -= 1
    return run_sums(np.cumsum(coverage_deltas[:-1]) > 0, words.bounds)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of n-gram probability in the trusted corpus versus the raw corpus."""

    log_ratios: np.ndarray
    longest: int
    threshold: float

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        raw_df: DataFrame,
        max_n: int = 2,
        n_buckets: int = 10_000,
        text_col: str = "text",
    ) -> "LikelihoodRatio":
        """Fit the model on all rows of both corpora, including duplicates.

        Trusted counts are smoothed towards the raw distribution with `n_buckets` pseudo-counts in
        total. With too few trusted rows, the threshold is disabled and only the heuristics apply.
        """
        trusted_df, raw_df = (
            df.select(sanitize_text(text_col).alias("text"))
            for df in (trusted_df, raw_df)
        )
        raw_counts = _count_ngram_buckets(raw_df, max_n, n_buckets, 1)[0] + 1
        raw_probs = raw_counts / raw_counts.sum()
        fold_counts = _count_ngram_buckets(trusted_df, max_n, n_buckets, _N_FOLDS)

        def to_log_ratios(counts: np.ndarray) -> np.ndarray:
            smoothed = counts + n_buckets * raw_probs
            return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True) / raw_probs)

        threshold = _fit_threshold(
            trusted_df, max_n, to_log_ratios(fold_counts.sum(axis=0) - fold_counts)
        )
        return cls(to_log_ratios(fold_counts.sum(axis=0)), max_n, threshold)

    def judge(self, text: Column | str, rules: QualityRules = QualityRules()) -> Column:
        """Return a struct column with each text's statistics, `log_ratio` and `kept` flag.

        `word_chars` counts the code points in words, and `n_symbols` counts those in `SYMBOLS`.
        `base_failed` flags texts with too few words (including null and empty texts) or too many
        repeated words. All limits are inclusive, and texts are not truncated.
        """
        threshold = (
            self.threshold if rules.min_log_ratio is None else rules.min_log_ratio
        )

        def evaluate_batch(texts: pa.Array) -> pa.Array:
            batch = TextBatch(texts)
            words, hashes = batch.hashed_words()
            table_args = self.log_ratios[None], np.zeros(len(texts), int)
            log_ratio = _mean_log_ratios(words, hashes, self.longest, *table_args)
            n_words = words.counts
            n_repeated = _count_repeated_words(words, hashes, rules.repeat_window)
            is_repetitive = 100 * n_repeated > rules.max_repeat_percent * n_words
            base_failed = (n_words < rules.min_words) | is_repetitive
            return to_struct_array(
                {
                    "n_words": n_words,
                    "word_chars": batch.count(
                        ~batch.among(WHITE_SPACE + _UTF8_CONTINUATIONS)
                    ),
                    "n_symbols": batch.count(batch.among(SYMBOLS)),
                    "n_dup_lines": _count_duplicate_lines(batch, words),
                    "n_repeat_words": n_repeated,
                    "base_failed": base_failed,
                    "kept": ~base_failed & (log_ratio >= threshold),
                    "log_ratio": log_ratio,
                }
            )

        return per_text(evaluate_batch, text, _VERDICT_SCHEMA)
