"""Detect and collapse consecutively repeated word sequences in text.

A run is a maximal span of words with smallest period q, meaning that words q positions apart are
identical. Runs are found using a Re-Pair grammar of the word ids:

1. Every run crosses the boundary of the lowest nonterminal that derives all of it.
2. The repetitions that cross a nonterminal's boundary are computed once, however often it is used.
3. They are translated to every position at which the nonterminal is derived.
4. Overlapping repetitions with the same period are merged into the maximal interval.

Words are compared exactly, and there is no limit on the period or text length. Null is treated as
empty text, which has no runs. Results depend only on the text column, so identical texts get
identical results. Empty input produces empty output.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import get, reduce, when

from assaylens.llm.arrays import (
    sizes_to_bounds,
    slice_by_weight,
    factorize,
    duplicate_mask,
    run_bounds,
    mix64,
    expand_runs,
)
from assaylens.llm.grammar import Grammar, build_re_pair_grammar
from assaylens.llm.texts import per_text, to_struct_array

_RUN_TYPE = "struct<start: long, length: long, period: long>"
_RESULT_SCHEMA = f"n_words long, runs array<{_RUN_TYPE}>, collapsed string"
_PERIODS_PER_BATCH = 1 << 19


class _Repetitions(NamedTuple):
    """Word intervals and their periods, stored as parallel arrays."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indices: np.ndarray) -> "_Repetitions":
        return _Repetitions(*(column[indices] for column in self))

    def shifted(self, offsets: np.ndarray) -> "_Repetitions":
        return _Repetitions(self.starts + offsets, self.ends + offsets, self.periods)


class _PeriodExtender:
    """Extends periods by prefix doubling, using exact ids for all windows of 1, 2, 4, ... words."""

    def __init__(self, ids: np.ndarray, max_length: int):
        self._names = [ids.astype(np.int32)]
        while 2 * (width := 2 ** (len(self._names) - 1)) < max_length:
            window_ids = self._names[-1].astype(np.int64)
            self._names.append(
                factorize(window_ids[:-width] << 32 | window_ids[width:])[1]
            )

    def extended(self, anchors: np.ndarray, limits: _Repetitions) -> _Repetitions:
        """Extend the period starting at each anchor in both directions, staying within `limits`."""
        periods, starts, ends = limits.periods, anchors.copy(), anchors + limits.periods
        for level, window_ids in reversed(list(enumerate(self._names))):
            width = 2**level
            left_matches, right_matches = (
                window_ids.take(window_starts, mode="clip")
                == window_ids.take(window_starts + periods, mode="clip")
                for window_starts in (starts - width, ends - periods)
            )
            starts -= width * (left_matches & (starts - width >= limits.starts))
            ends += width * (right_matches & (ends + width <= limits.ends))
        return _Repetitions(starts, ends, periods)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and each text's bounds."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(non_empty),
        sizes_to_bounds(non_empty)[tokens.offsets.to_numpy()],
    )


def _find_compressible_spans(
    ids: np.ndarray, bounds: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the grammar's input spans, each at least `min_length` words.

    A bigram that occurs only once in a text cannot be part of a rule or run, so texts are split
    there. A hash collision between bigrams only makes a span longer than necessary.
    """
    text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bigram_hashes = (
        ids[:-1].astype(np.uint64) << 32 | ids[1:].astype(np.uint64)
    ) + mix64(text_idx[1:])
    is_repeated = duplicate_mask(bigram_hashes) & (text_idx[:-1] == text_idx[1:])
    starts, inclusive_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    sizes = inclusive_ends + 1 - starts
    return starts[sizes >= min_length], sizes[sizes >= min_length]


def _find_crossing_repetitions(
    ids: np.ndarray, grammar: Grammar, min_length: int, min_exponent: int
) -> tuple[np.ndarray, _Repetitions]:
    """Return sorted rule ids and their boundary-crossing repetitions, relative to rule starts."""
    representative_nodes = np.zeros(len(grammar.rules), np.int64)
    representative_nodes[grammar.node_rules] = np.arange(len(grammar.node_rules))
    sizes = (grammar.ends - grammar.starts)[representative_nodes]
    n_periods = np.where(sizes >= min_length, sizes // min_exponent, 0)
    extender = _PeriodExtender(ids, sizes.max(initial=0))
    results = [np.zeros((4, 0), np.int64)]

    for batch_slice in slice_by_weight(n_periods, _PERIODS_PER_BATCH):
        rule_idx, period_idx = expand_runs(n_periods[batch_slice])
        nodes = representative_nodes[batch_slice][rule_idx]
        spans = _Repetitions(grammar.starts[nodes], grammar.ends[nodes], period_idx + 1)
        # The word after the boundary recurs one period later or, near the end, one period earlier.
        for anchors in (grammar.middles[nodes], grammar.middles[nodes] - spans.periods):
            shifted_anchors = anchors + spans.periods
            in_bounds = np.flatnonzero(
                (anchors >= spans.starts) & (shifted_anchors < spans.ends)
            )
            matches = in_bounds[
                ids[anchors[in_bounds]] == ids[shifted_anchors[in_bounds]]
            ]
            extended = extender.extended(anchors[matches], spans.take(matches))
            match_nodes = nodes[matches]
            is_long_enough = extended.ends - extended.starts >= np.maximum(
                min_length, min_exponent * extended.periods
            )
            rows = np.stack(
                [
                    grammar.node_rules[match_nodes],
                    *extended.shifted(-grammar.starts[match_nodes]),
                ]
            )
            results.append(
                rows[
                    :, is_long_enough & (extended.starts < grammar.middles[match_nodes])
                ]
            )

    # Deduplicate, since multiples of the smallest period yield the same interval.
    rows = np.hstack(results)
    rows = rows[:, np.lexsort(rows[::-1])]
    rules, *repetitions = rows[:, run_bounds(*rows[:3])[:-1]]
    return rules, _Repetitions(*repetitions)


def _map_repetitions_to_nodes(
    grammar: Grammar, rules: np.ndarray, crossing: _Repetitions
) -> _Repetitions:
    """Translate each rule's repetitions to every node that uses the rule."""
    counts = np.bincount(rules, minlength=len(grammar.rules))
    node_idx, offsets = expand_runs(counts[grammar.node_rules])
    repetition_idx = sizes_to_bounds(counts)[grammar.node_rules[node_idx]] + offsets
    return crossing.take(repetition_idx).shifted(grammar.starts[node_idx])


def _merged(repetitions: _Repetitions) -> _Repetitions:
    """Merge same-period repetitions that overlap by a full period, and sort by start and period."""
    starts, ends, periods = repetitions.take(
        np.lexsort([repetitions.starts, repetitions.periods])
    )
    period_offsets = periods * (ends.max(initial=0) + 1)
    max_ends = np.maximum.accumulate(period_offsets + ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (period_offsets + starts + periods)[1:] > max_ends[:-1]
    runs = _Repetitions(
        starts[is_run_start],
        (max_ends - period_offsets)[np.roll(is_run_start, -1)],
        periods[is_run_start],
    )
    return runs.take(np.lexsort([runs.periods, runs.starts]))


def find_runs(texts: pa.Array, min_length: int, min_exponent: int) -> pa.StructArray:
    """Compute `periodic_runs` for a batch of texts using one shared grammar."""
    words, bounds = _words(texts)
    ids = words.dictionary_encode().indices.to_numpy()
    starts, sizes = _find_compressible_spans(ids, bounds, min_length)
    span_idx, offsets = expand_runs(sizes)
    positions = starts[span_idx] + offsets

    grammar = build_re_pair_grammar(ids[positions], sizes_to_bounds(sizes))
    crossing = _find_crossing_repetitions(
        ids[positions], grammar, min_length, min_exponent
    )
    runs = _merged(_map_repetitions_to_nodes(grammar, *crossing))
    runs = runs.shifted(positions[runs.starts] - runs.starts)

    repeat_start_counts = np.bincount(
        runs.starts + runs.periods, minlength=len(ids) + 1
    )
    keep_mask = (
        np.cumsum(repeat_start_counts - np.bincount(runs.ends, minlength=len(ids) + 1))[
            :-1
        ]
        == 0
    )
    collapsed_words = pa.ListArray.from_arrays(
        sizes_to_bounds(keep_mask)[bounds], words.filter(keep_mask)
    )

    run_offsets = runs.starts.searchsorted(bounds)
    runs = runs.shifted(-bounds[:-1].repeat(np.diff(run_offsets)))
    run_fields = {
        "start": runs.starts,
        "length": runs.ends - runs.starts,
        "period": runs.periods,
    }
    return to_struct_array(
        {
            "n_words": np.diff(bounds),
            "runs": pa.ListArray.from_arrays(run_offsets, to_struct_array(run_fields)),
            "collapsed": pc.binary_join(collapsed_words, " "),
        }
    )


def periodic_runs(
    text: Column | str, min_length: int = 6, min_exponent: int = 4
) -> Column:
    """Return a struct of the full text's `n_words`, its `runs` and the `collapsed` text.

    A run has at least `min_length` words and `min_exponent` periods. Runs may overlap or nest, and
    are sorted by `start` (a zero-based word index) and then by `period`. The collapsed text drops
    every word that falls within a run after its first period, and joins the remaining words with
    single spaces.
    """
    if min_exponent < 3:
        raise ValueError("A run must have at least three periods")
    return per_text(
        lambda texts: find_runs(texts, min_length, min_exponent), text, _RESULT_SCHEMA
    )


def strongest_run(runs: Column | str) -> Column:
    """Return the run with the most periods (the first on ties), or null if there are no runs."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_exponent, run).otherwise(best)

    return reduce(runs, get(runs, 0), max_by_exponent)
