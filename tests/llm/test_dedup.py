"""Test exact and near-duplicate detection against brute-force all-pairs comparison."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import length

from assaylens.llm import near_dedup, queries, queries_sql
from assaylens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    first_128_bits,
)
from assaylens.llm.minhash import MinHash
from assaylens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_words,
    run_sql,
    words,
)
from tests.support import assert_rows_equal, to_sorted_tuples


@pytest.mark.parametrize("keep, winner", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize(
    "shorten", [first_128_bits, length], ids=["128 bits", "all collide"]
)
def test_exact_duplicates_require_identical_bytes(
    spark, tiny_chunks, keep, winner, shorten
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[5:],
        "One",
        "one ",
        EDGE_CASE_TEXTS[-1] + "!",
        *["hot"] * 40,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        group = [n for n, other in enumerate(texts) if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (doc_id, winner(group), len(group), doc_id == winner(group), digest)
        )
    docs_df = make_documents_df(spark, texts)
    assert_rows_equal(find_exact_duplicates(docs_df, keep, shorten=shorten), expected)
    expected_deduped = [
        (doc_id, texts[doc_id]) for doc_id, _, _, is_kept, _ in expected if is_kept
    ]
    assert_rows_equal(
        drop_exact_duplicates(docs_df, keep, shorten=shorten), expected_deduped
    )


def test_exact_dedup_handles_duplicate_and_null_ids(spark):
    docs_df = make_documents_df(
        spark, ["a", "a", "a", "b", "b"], [1, 1, None, None, None]
    )
    assert to_sorted_tuples(find_exact_duplicates(docs_df).drop("text_sha256")) == [
        *[(None, None, 2, True)] * 2,
        (None, 1, 3, False),
        *[(1, 1, 3, True)] * 2,
    ]
    assert to_sorted_tuples(drop_exact_duplicates(docs_df)) == [(None, "b"), (1, "a")]


def test_exact_dedup_uses_one_shuffle_and_no_python_udfs(spark, data_root, capsys):
    drop_exact_duplicates(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and re.search(
        "WindowGroupLimit .* Partial", plan
    )
    assert "Python" not in plan


def brute_force_duplicate_groups(texts, threshold=0.75):
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in map(lower_words, texts)
    ]
    groups = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and groups[i] != groups[j] and len(a & b) >= threshold * len(a | b):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def generate_edge_case_texts():
    """Generate transitive chains, loose clusters, texts sharing a passage, and borderline pairs.

    The borderline pairs fall on either side of the similarity threshold.
    """
    rng = random.Random(0)
    numbered_words = [f"w{n}" for n in range(2000)]
    passage = words(rng, 60)
    originals = [words(rng, 120) for _ in range(3)]
    texts = [
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            apply_random_edits(rng, original, rng.randrange(1, 5))
            for original in originals * 40
        ),
        *(" ".join(passage + words(rng, rng.randrange(5, 40))) for _ in range(80)),
        *(" ".join(numbered_words[1000:end]) for end in (1079, 1104)),
        *(" ".join(numbered_words[1500:end]) for end in (1579, 1605)),
        *["Few Words", "few\nwords ", "few words too", "É", "é"],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold, tile_size", [(0.75, 400), (0.75, 5), (0.6, 400)])
def test_near_duplicate_groups_match_brute_force(spark, threshold, tile_size):
    texts = generate_edge_case_texts()
    groups_df = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(threshold), tile_size=tile_size
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(texts, threshold))


@pytest.fixture
def cell_rows(monkeypatch):
    """Record the input row counts of the hub comparison and the tiled comparison, in that order."""
    row_counts = []
    original_links_in = near_dedup._links_in

    def spy_links_in(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_links_in(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_links_in", spy_links_in)
    return row_counts


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, cell_rows):
    rng = random.Random(0)
    original = words(rng, 200)
    # The edited copies are too dissimilar to match each other, and the original has the highest ID.
    texts = [
        *(apply_random_edits(rng, original, 4) for _ in range(1500)),
        " ".join(original),
    ]
    groups_df = find_near_duplicates(make_documents_df(spark, texts), tile_size=20)
    assert set(to_sorted_tuples(groups_df, "component_id")) == {(0,)}
    assert cell_rows == [2 * 1500, 0]


def test_documents_sharing_only_a_passage_avoid_all_pairs_comparison(spark, cell_rows):
    passage = " ".join(words(random.Random(0), 100))
    texts = [
        passage + "".join(f" {doc_id}.{n}" for n in range(20)) for doc_id in range(1500)
    ]
    groups_df = find_near_duplicates(make_documents_df(spark, texts), tile_size=20)
    assert set(to_sorted_tuples(groups_df, "kept")) == {(True,)}
    assert cell_rows[1] < 200


def test_templated_texts_scale_linearly_when_docs_per_phrase_fit_in_a_tile(
    spark, cell_rows
):
    rng = random.Random(0)
    template = " {} ".join(
        " ".join(f"fixed{segment}.{n}" for n in range(16)) for segment in range(5)
    )
    slot_values = [
        [f"{slot}:{n} was {n}:{slot}" for n in range(30)] for slot in range(4)
    ]
    texts = [template.format(*map(rng.choice, slot_values)) for _ in range(600)]
    for subset in (texts[:300], texts):
        assert_rows_equal(
            find_near_duplicates(make_documents_df(spark, subset), tile_size=50),
            brute_force_duplicate_groups(subset),
        )
    assert cell_rows[3] < 2.5 * cell_rows[1]


def test_near_dedup_handles_duplicate_and_null_ids(spark):
    a, b = (" ".join(words(random.Random(seed), 50)) for seed in (1, 2))
    rows = [
        (1, a),
        (1, a),
        (5, f"{a} x"),
        (5, b),
        (7, f"{b} x"),
        (None, a),
        (8, ""),
        (9, None),
    ]
    docs_df = make_documents_df(spark, *reversed(list(zip(*rows))))
    assert to_sorted_tuples(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(5, 1, False)] * 2,
        (7, 1, False),
        (8, 8, True),
        (9, 9, True),
    ]
    assert to_sorted_tuples(drop_near_duplicates(docs_df)) == [
        (None, a),
        (1, a),
        (8, ""),
        (9, None),
    ]


def test_candidate_pruning_respects_miss_probability(spark):
    minhash = MinHash(miss_probability=0.05)
    n_pairs = 1000

    def measure_pass_rate(n_shared_shingles):
        word_lists = [[f"{pair}.{n}" for n in range(104)] for pair in range(n_pairs)]
        texts = [
            " ".join(tokens[:size])
            for tokens in word_lists
            for size in (104, n_shared_shingles + 4)
        ]
        sketches_df = make_documents_df(spark, texts).withColumn(
            "sketch", minhash.sketch("text")
        )
        signatures = (
            sketches_df.orderBy("doc_id").select("sketch.signature").toArrow()[0]
        )
        pairs = np.arange(2 * n_pairs).reshape(-1, 2).T
        sizes = np.ones(2 * n_pairs, int)
        return (
            minhash.plausible(pairs, sizes, minhash.matrix(signatures)).shape[1]
            / n_pairs
        )

    assert (1 - 0.75**minhash.band_size) ** minhash.n_bands <= 0.025
    assert measure_pass_rate(75) >= 0.975
    assert measure_pass_rate(35) <= 0.01


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_sample_document_groups_match_reference_sql(spark, data_root, query, sql):
    assert_rows_equal(
        query(spark, f"{data_root}/sf0.01"), run_sql(f"{data_root}/sf0.01", sql)
    )


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark, drop):
    rows = [(1, "some text", f"source {n}") for n in range(9)]
    schema = "doc_id long, text string, source string"
    first, second = (
        to_sorted_tuples(drop(spark.createDataFrame(r, schema)))
        for r in (rows, rows[::-1])
    )
    assert first == second and len(first) == 1
