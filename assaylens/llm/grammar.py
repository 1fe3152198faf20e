"""Re-Pair grammar compression of integer sequences, with replacements batched into rounds.

See Larsson and Moffat, "Off-line Dictionary-Based Compression" (2000). Re-Pair replaces the most
frequent adjacent pair with a nonterminal until no pair occurs twice. Non-overlapping replacements
are independent, so each round replaces a pair wherever it is more frequent than the two pairs that
overlap it. This takes a logarithmic number of rounds instead of one round per rule.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from assaylens.llm.arrays import factorize

# Fibonacci hashing constant (2**32 / golden ratio), used to break frequency ties pseudo-randomly.
_HASH_MULTIPLIER = 0x9E3779B1


class Grammar(NamedTuple):
    """Binary production rules and all nodes of the derivation trees.

    Rule r has the symbol `first_rule + r` and expands to the two symbols in row r of `rules`. Each
    node spans the items in [start, end), and its right child begins at its offset in `middles`.
    """

    first_rule: int
    rules: np.ndarray
    node_rules: np.ndarray
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray


def _keep_alternate_flags(flags: np.ndarray) -> np.ndarray:
    """Keep every other flag in each run of consecutive true values, starting with the first."""
    positions = np.arange(len(flags))
    return (positions - np.maximum.accumulate(np.where(flags, -1, positions))) % 2 == 1


def _pair_keys_at(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return symbols[positions] << 32 | symbols[positions + 1]


def _most_frequent_pairs(symbols: np.ndarray, has_next: np.ndarray) -> np.ndarray:
    """Return the positions where a pair outranks both overlapping pairs.

    A pair is only included if it does so in at least two positions.
    """
    equals_next = has_next & (symbols == np.roll(symbols, -1))
    positions = np.flatnonzero(
        (has_next & ~equals_next) | _keep_alternate_flags(equals_next)
    )
    codes = factorize(_pair_keys_at(symbols, positions))[1].astype(np.int64)
    ranks = np.zeros(len(symbols) + 1, np.int64)
    ranks[positions] = (
        np.bincount(codes)[codes] << 32 | codes * _HASH_MULTIPLIER % 2**32
    )
    is_local_max = ranks[positions] > np.maximum(
        ranks[positions - 1], ranks[positions + 1]
    )
    return positions[is_local_max][
        np.bincount(codes[is_local_max])[codes[is_local_max]] > 1
    ]


def _remaining_pairs(symbols: np.ndarray, has_next: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_keep_alternate_flags(has_next))


def build_re_pair_grammar(items: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Build a single grammar for the non-empty sequences of `items` delimited by `bounds`.

    Once no pair repeats, the remaining symbols are merged pairwise into a balanced tree, so each
    sequence derives from a single symbol and every rule has exactly one split point.
    """
    symbols = items.astype(np.int64)
    starts = np.arange(len(items) + 1)
    has_next = np.ones(len(items), bool)
    has_next[bounds[1:] - 1] = False
    first_rule = int(symbols.max(initial=0)) + 1
    pairs = np.zeros(0, np.int64)
    nodes = [np.zeros((4, 0), np.int64)]

    for select_pairs in (_most_frequent_pairs, _remaining_pairs):
        while len(positions := select_pairs(symbols, has_next)):
            # Codes are assigned in order of first appearance, so existing rule ids stay stable.
            encoded = pa.array(
                np.append(pairs, _pair_keys_at(symbols, positions))
            ).dictionary_encode()
            rule_ids = encoded.indices.to_numpy()[len(pairs) :]
            pairs = encoded.dictionary.to_numpy()
            nodes.append(
                np.stack(
                    [
                        rule_ids,
                        starts[positions],
                        starts[positions + 1],
                        starts[positions + 2],
                    ]
                )
            )
            symbols[positions] = first_rule + rule_ids
            symbols = np.delete(symbols, positions + 1)
            starts = np.delete(starts, positions + 1)
            has_next = np.delete(has_next, positions)
    return Grammar(
        first_rule, np.column_stack(np.divmod(pairs, 2**32)), *np.hstack(nodes)
    )
