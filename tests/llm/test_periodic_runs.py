"""Test periodic run detection against a brute-force reference, using synthetic repetitive texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from assaylens.llm.arrays import sizes_to_bounds
from assaylens.llm.grammar import build_re_pair_grammar
from assaylens.llm.periodic_runs import find_runs, periodic_runs, strongest_run
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_words,
)


def brute_force_runs(words, min_length=6, min_exponent=4):
    """Return all runs as (start, length, period) by checking every period at every position."""
    word_to_id, min_periods = {}, {}
    ids = np.array([word_to_id.setdefault(word, len(word_to_id)) for word in words])
    for period in range(1, len(words) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_exponent * period)
        for interval in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_periods.setdefault(interval, period)
    runs = [(*interval, period) for interval, period in min_periods.items()]
    return sorted(runs, key=lambda run: run[::2])


def plain_result(text, *limits):
    words = split_words(text)
    runs = brute_force_runs(words, *limits)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return {
        "n_words": len(words),
        "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
        "collapsed": " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        ),
    }


def assert_matches_reference(texts, *limits):
    actual = find_runs(pa.array(texts, pa.string()), *limits).to_pylist()
    assert actual == [plain_result(text, *limits) for text in texts]


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abcde", k=rng.randrange(1, 4))
    unit = [
        word
        for _ in range(rng.randrange(1, 3))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[
        rng.randrange(len(unit)) : rng.randrange(len(unit), 7 * len(unit))
    ]


repeat_strategy = st.tuples(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=6), st.integers(1, 7)
)
periodic_text_strategy = st.lists(repeat_strategy, max_size=6).map(
    lambda repeats: " ".join(word for unit, count in repeats for word in unit * count)
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(periodic_text_strategy, min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_short_texts_match_reference_across_thresholds(texts, min_length, min_exponent):
    assert_matches_reference(texts, min_length, min_exponent)


def test_all_binary_sequences_up_to_length_twelve_match_reference():
    texts = [
        " ".join(words)
        for n in range(13)
        for words in itertools.product("ab", repeat=n)
    ]
    assert_matches_reference(texts, 6, 4)


def test_nested_runs_match_reference():
    rng = random.Random(0)
    assert_matches_reference(
        [" ".join(generate_nested_repeats(rng, rng.randrange(5))) for _ in range(200)],
        6,
        4,
    )


def test_fibonacci_and_thue_morse_sequences_match_reference():
    fibonacci, previous = "a", "b"
    while len(fibonacci) < 4000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(4096)]
    texts = [" ".join(fibonacci), " ".join(thue_morse), " ".join(thue_morse * 4)]
    assert_matches_reference(texts, 6, 3)


def test_runs_do_not_cross_text_boundaries():
    assert_matches_reference(["a b a b a b", "a b a b a b", "", "a a a", "a a a"], 6, 4)


def test_grammar_is_compact_and_each_node_expands_to_its_span():
    rng = random.Random(1)
    sequences = [
        rng.choices(range(50), k=40) * 500,
        [7] * 9999,
        [3],
        rng.sample(range(50), 20),
    ]
    tokens = np.concatenate(sequences)
    grammar = build_re_pair_grammar(
        tokens, sizes_to_bounds(np.array([len(sequence) for sequence in sequences]))
    )
    expansions = [[terminal] for terminal in range(grammar.first_rule)]
    for left, right in grammar.rules:
        expansions.append(expansions[left] + expansions[right])
    for rule, start, middle, end in zip(*grammar[2:]):
        child_expansions = [expansions[symbol] for symbol in grammar.rules[rule]]
        assert child_expansions == [
            tokens[start:middle].tolist(),
            tokens[middle:end].tolist(),
        ]
    assert len(grammar.node_rules) == len(tokens) - len(sequences)
    assert len(grammar.rules) < 150


def test_detects_and_collapses_million_word_run():
    [result] = find_runs(
        pa.array(["intro " + "over and over " * 333_333]), 6, 4
    ).to_pylist()
    assert result["runs"] == [{"start": 1, "length": 999_999, "period": 3}]
    assert result["collapsed"] == "intro over and over"


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "A a a a a a", "\ta\na\ra\va\fa  a "] * 2
    docs = make_documents_df(spark, texts).withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    )
    result_df = docs.select("doc_id", periodic_runs("text").alias("found"))
    assert result_df.toArrow().sort_by("doc_id")["found"].to_pylist() == list(
        map(plain_result, texts)
    )
    assert result_df.limit(0).collect() == []


def test_strongest_run_picks_highest_exponent_and_breaks_ties_by_position(spark):
    texts = ["a b " * 6 + "c " * 6, "a b " * 6 + "c " * 7, "no run"]
    strongest_col = strongest_run(periodic_runs("text")["runs"])
    rows = sorted(
        make_documents_df(spark, texts).select("doc_id", strongest_col).collect()
    )
    assert [run and tuple(run) for _, run in rows] == [(0, 12, 2), (12, 7, 1), None]


def test_rejects_min_exponent_below_three():
    with pytest.raises(ValueError, match="three periods"):
        periodic_runs("text", min_exponent=2)
