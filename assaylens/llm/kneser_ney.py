"""Perplexity scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are tokenised into ASCII-lowercased words followed by an end-of-text token. The counts are not
pruned, live in shared storage, and are about as large as the training text. If they fit in the page
cache, the workers on a machine share one memory-mapped copy, so scoring needs no shuffle and very
little private memory. For larger models, lookups are shuffled to tasks that each map a single
shard, and only the vocabulary is needed on every machine.

A null or empty text has only the end-of-text token, and long texts are never truncated. Duplicate
rows are counted once per occurrence and get identical scores. Only the text column is read, and
empty input produces empty output.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from assaylens.llm.arrays import run_sums
from assaylens.llm.ngram_counts import (
    StoredNgrams,
    StoredWords,
    Tokens,
    Vocabulary,
    count_ngrams,
    count_words,
)
from assaylens.llm.ngram_routing import CountsOf, RoutedNgrams
from assaylens.llm.texts import (
    BATCH_BYTES,
    select_id_and_text,
    once_per_worker,
    per_text,
    sanitize_text,
    to_struct_array,
)
from assaylens.storage import (
    locate,
    qualify_path,
    read_bytes,
    new_scratch_path,
    write_bytes,
)

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_log10 double, log10 double, perplexity double"
)
_DEFAULT_DISCOUNTS = 0.5, 1.0, 1.5
_BYTES_PER_NGRAM = 7


def estimate_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the frequencies of counts 1 to 4.

    Falls back to the default discounts if the corpus is too small or atypical for valid estimates.
    """
    n = np.array(count_of_counts[:4], float)
    k = np.arange(1, 4)
    if n.all():
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.append(0, _DEFAULT_DISCOUNTS)


def _on_every_machine(spark: SparkSession, folder: str) -> Callable[[], str]:
    """Return a function that tasks call to resolve the executor-local path of `folder`.

    A locally mounted folder is used in place. Spark downloads a remote folder to every executor,
    including those that replace lost executors.
    """
    filesystem, location = locate(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return lambda: location
    spark.sparkContext.addFile(folder, recursive=True)
    return lambda: SparkFiles.get(posixpath.basename(location))


def _make_vocabulary_loader(
    spark: SparkSession, folder: str, vocabulary: Vocabulary
) -> Callable[[], StoredWords]:
    get_local_path = _on_every_machine(spark, folder)
    return once_per_worker(spark, lambda: StoredWords(get_local_path(), vocabulary))


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted language model, holding the storage paths and totals of its counts."""

    words_folder: str
    ngrams_folder: str
    vocabulary: Vocabulary
    # Per n-gram order: the total count, then the number of n-grams with count 1, 2, 3, 4 and 5+.
    totals: list[list[int]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        text_col: str = "text",
        max_shard_bytes: int = 32 << 20,
    ) -> "KneserNeyModel":
        """Count the n-grams in every row of `docs`, including duplicates, and save the model.

        `folder` must be accessible to the executors. An existing model there remains active until
        the new one is complete. Shards grow with the corpus until each covers `max_shard_bytes` of
        text, and a task needs about 30 times a shard's text size in memory. The default limit is
        reached at 90 GB; beyond that, raising it trades memory for speed. It affects scores only
        through hash collisions, which occur for about one in a billion unseen n-grams.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        spark = docs.sparkSession
        version = uuid.uuid4().hex
        folder = (
            qualify_path(spark, folder)
            if folder
            else new_scratch_path(spark, "language-model")
        )
        words_folder = f"{folder}/words-{version}"
        ngrams_folder = f"{folder}/ngrams-{version}"
        texts_df = docs.select(sanitize_text(text_col).alias("text"))

        vocabulary = count_words(texts_df, words_folder, max_shard_bytes)
        load_words = _make_vocabulary_loader(spark, words_folder, vocabulary)
        totals = count_ngrams(texts_df, ngrams_folder, vocabulary, load_words, order)
        model = cls(words_folder, ngrams_folder, vocabulary, totals)
        write_bytes(f"{folder}/model.json", json.dumps(asdict(model)).encode())
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load the model most recently saved to `folder`."""
        fields = json.loads(read_bytes(f"{qualify_path(spark, folder)}/model.json"))
        return cls(**fields | {"vocabulary": Vocabulary(**fields["vocabulary"])})

    @property
    def ngram_bytes(self) -> int:
        """The approximate size of the stored n-grams in bytes."""
        return _BYTES_PER_NGRAM * sum(
            sum(count_of_counts) for _, *count_of_counts in self.totals
        )

    def score(self, text: Column | str) -> Column:
        """Return a struct of scores for each full text. An empty text has one end-of-text token.

        `n_tokens` counts all tokens and `n_known` those seen in training. `log10` is the text's log
        probability and `perplexity` its inverse probability per token. `unigram_log10` is a unigram
        baseline with add-0.5 smoothing. All out-of-vocabulary words map to a single unknown token,
        so a model fitted on empty input gives every text probability 1. Every machine memory-maps
        the whole model; use `score_documents` for models of arbitrary size.
        """
        spark = SparkSession.active()
        order = len(self.totals)
        load_words = _make_vocabulary_loader(spark, self.words_folder, self.vocabulary)
        get_local_path = _on_every_machine(spark, self.ngrams_folder)
        load_ngrams = once_per_worker(
            spark, lambda: StoredNgrams(get_local_path(), self.vocabulary, order)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            return self._scores(
                load_words().tokens(texts, padding=order - 1), load_ngrams().counts
            )

        # Every batch reads every shard, so scale the batch size with the shard size.
        return per_text(
            score_batch,
            text,
            _SCORES_SCHEMA,
            max(BATCH_BYTES, self.vocabulary.shard_bytes // 3),
        )

    def score_documents(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_mapped_bytes: int = 8 << 30,
    ) -> DataFrame:
        """Return the id and `score` fields of every row, including rows with null or duplicate ids.

        The n-grams are replicated to every machine only if they fit in `max_mapped_bytes`.
        Otherwise, lookups are shuffled to the shards and back. Both strategies give the same scores.
        """
        texts_df = select_id_and_text(docs, id_col, text_col).withColumn(
            "text", sanitize_text("text")
        )
        if self.ngram_bytes <= max_mapped_bytes:
            scored_df = texts_df.select(
                "id", self.score("text").alias("scores")
            ).select("id", "scores.*")
        else:
            load_words = _make_vocabulary_loader(
                docs.sparkSession, self.words_folder, self.vocabulary
            )
            ngrams = RoutedNgrams(self.ngrams_folder, self.vocabulary, len(self.totals))
            scored_df = ngrams.per_text(
                texts_df, load_words, self._scores, _SCORES_SCHEMA
            )
        return scored_df.withColumnRenamed("id", id_col)

    def _scores(self, tokens: Tokens, get_counts: CountsOf) -> pa.StructArray:
        smoothed_total = self.vocabulary.n_tokens + 0.5 * (
            self.vocabulary.n_distinct + 1
        )
        n_tokens = np.diff(tokens.bounds)
        unigram_probs = (tokens.counts + 0.5) / smoothed_total
        probs = np.stack([unigram_probs, self._probabilities(tokens, get_counts)])
        unigram_log10, log10 = np.add.reduceat(
            np.log10(probs), tokens.bounds[:-1], axis=1
        )
        return to_struct_array(
            {
                "n_tokens": n_tokens,
                "n_known": run_sums(tokens.counts > 0, tokens.bounds),
                "unigram_log10": unigram_log10,
                "log10": log10,
                "perplexity": 10 ** (-log10 / n_tokens),
            }
        )

    def _probabilities(self, tokens: Tokens, get_counts: CountsOf) -> np.ndarray:
        """Compute token probabilities by interpolating from uniform up to the highest order."""
        probs = np.full(len(tokens.places), 1 / (self.vocabulary.n_distinct + 1))
        total, n_once, n_twice, *higher_counts = self.totals[0]
        n_more = sum(higher_counts)
        for n, (_, *count_of_counts) in enumerate(self.totals, 1):
            rows = get_counts(tokens.ngrams(n))
            discounts = estimate_discounts(count_of_counts)
            count = rows[:, 0][tokens.places]
            backoff_mass = (
                discounts[1] * n_once + discounts[2] * n_twice + discounts[3] * n_more
            )
            smoothed_count = (
                count - discounts[np.minimum(count, 3)] + backoff_mass * probs
            )
            np.divide(smoothed_count, total, out=probs, where=total > 0)
            if n < len(self.totals):
                _, total, n_once, n_twice, n_more = rows.take(
                    tokens.places - 1, axis=0
                ).T
        return probs
