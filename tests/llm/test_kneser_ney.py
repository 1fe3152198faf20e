"""Test the Kneser-Ney language model against a dict-based version of the textbook formulas."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from assaylens.llm import hash_arrays, kneser_ney, queries
from assaylens.llm.arrays import mix64
from assaylens.llm.hash_arrays import ShardedHashMap, write_shard
from assaylens.llm.kneser_ney import KneserNeyModel
from assaylens.llm.ngram_counts import iter_text_batches, text_bytes_per_shard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_words,
    prose,
    read_sample_rows,
    words,
)
from tests.support import assert_rows_equal, to_sorted_tuples

START, END = " start", " end"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + lower_words(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for _ in range(order):
            n = Counter(counts.values())
            discounts = [0, 0.5, 1, 1.5]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                discounts = [0, *estimates] if min(estimates) > 0 else discounts
            context_totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, context_totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.levels[0][0]) + 1)
        counts, discounts, context_totals, backoff_mass = self.levels[len(ngram) - 1]
        context = ngram[:-1]
        count = counts[ngram]
        backoff_prob = self.chance(ngram[1:])
        if not context_totals[context]:
            return backoff_prob
        return (
            count - discounts[min(count, 3)] + backoff_mass[context] * backoff_prob
        ) / context_totals[context]

    def log10(self, text):
        return sum(
            math.log10(self.chance(ngram)) for ngram in extract_ngrams(text, self.order)
        )


def scores(spark, model, texts):
    return make_documents_df(spark, texts).select(
        "doc_id", model.score("text")["log10"]
    )


@pytest.mark.parametrize(
    "order, shard_bytes", [(1, 10**7), (2, 10**7), (3, 30_000), (5, 10**5)]
)
def test_scores_match_reference_regardless_of_sharding(spark, order, shard_bytes):
    rng = random.Random(order)
    train_texts = (
        [prose(rng, 150) for _ in range(60)] + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:5]
    )
    texts = train_texts[55:] + [prose(rng, 150) + " unheard of" for _ in range(10)]
    model = KneserNeyModel.fit(
        make_documents_df(spark, train_texts), order, max_shard_bytes=shard_bytes
    )
    reference = ReferenceModel(train_texts, order)
    assert_rows_equal(
        scores(spark, model, texts), list(enumerate(map(reference.log10, texts)))
    )


@pytest.mark.parametrize("order", [1, 3])
def test_routed_scoring_matches_mapped_scoring_without_replicating_ngrams(
    spark, monkeypatch, order
):
    rng = random.Random(order)
    train_texts = [prose(rng, 150) for _ in range(60)] + EDGE_CASE_TEXTS
    texts = train_texts[30:] + [prose(rng, 150) + " unheard of" for _ in range(30)]
    model = KneserNeyModel.fit(
        make_documents_df(spark, train_texts), order, max_shard_bytes=30_000
    )
    docs_df = make_documents_df(spark, texts).selectExpr(
        "nullif(doc_id % 9, 0) doc_id", "text", "1 id", "2 n"
    )
    mapped_scores = to_sorted_tuples(model.score_documents(docs_df))

    replicated_dirs = []
    replicate = kneser_ney._on_every_machine
    monkeypatch.setattr(
        kneser_ney,
        "_on_every_machine",
        lambda *args: replicated_dirs.append(args[1]) or replicate(*args),
    )
    routed_scores = model.score_documents(
        docs_df, max_mapped_bytes=model.ngram_bytes - 1
    ).toArrow()
    assert replicated_dirs == [model.words_folder]
    assert_rows_equal(routed_scores, mapped_scores)
    expected = sorted(map(ReferenceModel(train_texts, order).log10, texts))
    assert sorted(routed_scores["log10"].to_pylist()) == pytest.approx(expected)


def test_routed_scoring_handles_empty_model_and_empty_input(spark):
    model = KneserNeyModel.fit(make_documents_df(spark, []))
    for texts in ([], ["some words", None]):
        routed_df = model.score_documents(
            make_documents_df(spark, texts), max_mapped_bytes=-1
        )
        assert to_sorted_tuples(routed_df, "log10") == [(0,)] * len(texts)


def test_reads_single_shard_from_remote_filesystem(tmp_path, monkeypatch):
    hashes = np.sort(mix64(np.arange(9)))
    write_shard(f"{tmp_path}/model", 5, hashes, [np.arange(9) + 1], whole_keys=False)
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(hash_arrays, "locate", lambda path: (remote_fs, path))
    assert ShardedHashMap("model", 1).look_up(
        np.full(9, 5), hashes
    ).ravel().tolist() == [*range(1, 10)]


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceModel([prose(random.Random(0), 3000)], 3)
    tokens = [token for (token,) in reference.levels[0][0]] + ["unknown"]
    for context in ((START, START), ("baba", "bade"), ("unknown", "baba")):
        assert sum(
            reference.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_high_frequency_word_does_not_skew_shards(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join(f"the {w} {rng.randrange(999)}" for w in words(rng, 99))
        for _ in range(99)
    ]
    KneserNeyModel.fit(
        make_documents_df(spark, texts), folder=str(tmp_path), max_shard_bytes=15_000
    )
    shard_sizes = [path.stat().st_size for path in tmp_path.glob("ngrams-*/3/*.arrow")]
    assert len(shard_sizes) >= 9 and max(shard_sizes) < 1.3 * np.mean(shard_sizes)


def test_shuffle_block_count_scales_linearly_until_shard_size_limit():
    def count_shuffle_blocks(corpus_bytes):
        return (corpus_bytes / text_bytes_per_shard(corpus_bytes, 32 << 20)) ** 2

    assert count_shuffle_blocks(80 << 30) == pytest.approx(
        20 * count_shuffle_blocks(4 << 30), rel=1e-3
    )
    assert text_bytes_per_shard(100 << 40, 32 << 20) == 32 << 20


def test_coalesces_short_texts_into_full_batches():
    texts = [f"text number {n}" for n in range(1000)]
    batches = list(
        iter_text_batches(iter(pa.table({"text": texts}).to_batches(3)), 4000)
    )
    assert pa.concat_arrays(batches).to_pylist() == texts
    assert len(batches) == 5


def test_loads_saved_model_from_remote_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        kneser_ney, "locate", lambda folder: ("another file system", folder)
    )
    texts = ["a b c", "a b d"]
    KneserNeyModel.fit(make_documents_df(spark, ["outdated"]), folder=str(tmp_path))
    KneserNeyModel.fit(make_documents_df(spark, texts), folder=str(tmp_path))
    expected = list(enumerate(map(ReferenceModel(texts, 3).log10, texts)))
    assert_rows_equal(
        scores(spark, KneserNeyModel.load(spark, str(tmp_path)), texts), expected
    )


def test_empty_model_assigns_probability_one(spark):
    model = KneserNeyModel.fit(make_documents_df(spark, []))
    assert to_sorted_tuples(scores(spark, model, ["some words", None])) == [
        (0, 0),
        (1, 0),
    ]


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("size", [0, 1, 70_000])
def test_hash_map_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, whole_keys, size
):
    hashes, missing_hashes = np.split(mix64(np.arange(size + 1000)), [size])
    hashes.sort()
    counts = [np.arange(size) + 1, np.arange(size) % 3 << 40]
    write_shard(str(tmp_path), 0, hashes, counts, whole_keys)
    lookup_keys = np.append(hashes, missing_hashes)
    rows = ShardedHashMap(str(tmp_path), 2).look_up(
        np.zeros(len(lookup_keys), int), lookup_keys
    )
    assert (rows[:size].T == counts).all() and not rows[size:].any()


def test_sample_document_counts_and_scores_match_reference(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(f"{data_root}/sf0.001")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    counts = Counter(token for text in train_texts for token in extract_ngrams(text, 1))
    total = counts.total()
    reference = ReferenceModel(train_texts, 3)
    expected = []
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in extract_ngrams(text, 1)]
        unigram_log10 = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        metrics = (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            unigram_log10,
            reference.log10(text),
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                *metrics,
                10 ** (-metrics[-1] / len(token_counts)),
            )
        )
    assert_rows_equal(queries.lm_scores(spark, f"{data_root}/sf0.001"), expected)
