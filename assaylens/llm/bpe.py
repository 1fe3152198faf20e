"""Byte-level BPE encoding and decoding. Encoding is one traversal of a trie of distinct words.

Removing the last token from an encoding gives the encoding of the remaining prefix, so it is enough
to know the last token of each prefix. That is the only token that ends at this position and is
compatible with the last token of the preceding text. A depth-first traversal tracks these last
tokens and encodes each shared prefix once, in time linear in the size of the trie.

Null and empty texts produce no ids, and texts and words are never truncated. Among identical pairs,
the leftmost merges first. Rows are independent, so duplicates, extra columns and empty tables need
no special handling.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from assaylens.llm.arrays import sizes_to_bounds, slice_by_weight
from assaylens.llm.texts import concat_utf8, once_per_worker, per_text
from assaylens.llm.tokenization import ENCODE_BATCH_BYTES, WordCache, never_cut
from assaylens.storage import read_bytes

_CHARACTERS_PER_TRIE = 200_000
_MAX_CACHE_SIZE = 400_000
_IDS_PER_BATCH = 1 << 20
_ID_BYTES = 4
# Sentinel key under which a terminal trie node stores its word.
_WORD_KEY = ""


def _bytes_by_symbol() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable bytes are themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
        *(not never_cut(token["content"]) for token in config["added_tokens"]),
        _bytes_by_symbol().keys() - model["vocab"],
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if any(unsupported) or tokenizer_type != ("BPE", "ByteLevel", True):
        raise ValueError(
            "Only a byte-level BPE tokenizer without further options is supported"
        )


class TrieEncoder:
    """Encodes words with a vocabulary in which each merge creates a new token from earlier ones."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        # Internally, tokens are numbered in merge order rather than by vocabulary id.
        token_strs = [s for s in vocabulary if len(s) == 1] + [
            "".join(pair) for pair in merges
        ]
        self._tokens = {token_str: token for token, token_str in enumerate(token_strs)}
        self._parts = {
            self._tokens[a + b]: (self._tokens[a], self._tokens[b]) for a, b in merges
        }
        self._merged = {pair: token for token, pair in self._parts.items()}
        if len(self._tokens) < len(token_strs) or any(
            max(p) > t for t, p in self._parts.items()
        ):
            raise ValueError("Every merge must make a new token from earlier ones")
        self._ids = [vocabulary[s].to_bytes(_ID_BYTES, "little") for s in token_strs]
        for token, parts in self._parts.items():
            parts_reachable = all(token_strs[part] in self._tokens for part in parts)
            if not (parts_reachable and self._stay_apart(*parts, deadline=token)):
                del self._tokens[token_strs[token]]
        self._beginnings = {s[:end] for s in self._tokens for end in range(len(s) + 1)}
        self._steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._verdicts: dict[int, bool] = {}

    def _step(self, tail: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix of `tail` that is a token prefix, and the tokens ending it."""
        if tail in self._beginnings:
            suffixes = (tail[start:] for start in range(len(tail)))
            transition = tail, [
                (self._tokens[s], len(s)) for s in suffixes if s in self._tokens
            ]
        else:
            transition = self._steps.get(tail[1:]) or self._step(tail[1:])
        self._steps[tail] = transition
        return transition

    def _stay_apart(self, left: int, right: int, deadline: int) -> bool:
        """Check that merges ranked before `deadline` encode two adjacent tokens as the same pair.

        Their merges are undone in reverse order. At each step, the pair spanning the boundary must
        not rank before the merge that consumed one of its members. Among identical pairs, the
        leftmost merges first.
        """
        while self._merged.get((left, right), deadline) >= deadline:
            if max(left, right) not in self._parts:
                return True
            if left > right:
                deadline, left = left, self._parts[left][1]
            else:
                deadline, right = right + 1, self._parts[right][0]
        return False

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return the token ids of each distinct word, packed as little-endian 32-bit integers."""
        root: dict = {}
        for word in words:
            node = root
            for symbol in word:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node[_WORD_KEY] = word

        step_cache = self._steps
        pair_cache = self._verdicts
        ids = self._ids
        n_tokens = len(self._ids)
        for cache in (step_cache, pair_cache):
            if len(cache) > _MAX_CACHE_SIZE:
                cache.clear()
        # Keyed by depth on the current path: the prefix's last token and that token's start depth.
        last_tokens, starts, encodings = {}, {}, {}
        stack = [(node, symbol, 1) for symbol, node in root.items()]
        while stack:
            node, tail, depth = stack.pop()
            tail, candidates = step_cache.get(tail) or self._step(tail)
            for token, length in candidates:
                if (start := depth - length) == 0:
                    break
                pair_key = last_tokens[start] * n_tokens + token
                if (valid := pair_cache.get(pair_key)) is None:
                    valid = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[start], token, n_tokens
                    )
                if valid:
                    break
            last_tokens[depth], starts[depth] = token, start
            for symbol, child in node.items():
                if symbol != _WORD_KEY:
                    stack.append((child, tail + symbol, depth + 1))
                    continue
                reversed_ids, end = [], depth
                while end:
                    reversed_ids.append(ids[last_tokens[end]])
                    end = starts[end]
                encodings[child] = b"".join(reversed(reversed_ids))
        return encodings


class Codec:
    """Encodes and decodes Arrow batches using a `tokenizers` config."""

    def __init__(self, config: dict, match_special: bool):
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._trie = TrieEncoder(model["vocab"], merges)
        self._splitter = ByteLevel(False)
        self._cache = WordCache(self._encode_words)

        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._special = {
            name: id_.to_bytes(_ID_BYTES, "little") for name, id_ in special.items()
        }
        longest_first = sorted(special if match_special else [], key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        symbol_to_byte = _bytes_by_symbol()
        id_to_bytes = {id_: name.encode() for name, id_ in special.items()}
        for token_str, id_ in model["vocab"].items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = bytes(map(symbol_to_byte.get, token_str))
        # The extra last entry is empty and serves as the fallback for unknown ids.
        self._contents = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._cache.encode(texts)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in sorted batches, so that words with a common prefix share a trie."""
        sorted_words, encodings = sorted(words), {}
        for batch in slice_by_weight(
            np.fromiter(map(len, sorted_words), int), _CHARACTERS_PER_TRIE
        ):
            parts = {word: self._split(word) for word in sorted_words[batch]}
            part_ids = self._trie.encode(
                p for ps in parts.values() for p in ps if isinstance(p, str)
            )
            encodings |= {
                word: b"".join(map(part_ids.get, ps, ps)) for word, ps in parts.items()
            }
        buffer, bounds = concat_utf8(pa.array(map(encodings.get, words), pa.binary()))
        return pa.ListArray.from_arrays(
            bounds // _ID_BYTES, np.frombuffer(buffer, "<i4")
        )

    def _split(self, word: str) -> list[str | bytes]:
        """Pre-tokenize a word into independently merged symbol strings and special token ids."""
        parts = []
        for index, part in enumerate(self._special_pattern.split(word)):
            if index % 2:
                parts.append(self._special[part])
            else:
                parts += [
                    symbols for symbols, _ in self._splitter.pre_tokenize_str(part)
                ]
        return parts

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._contents) - 1
        tokens = self._contents.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        bounds = sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens), b""
        ).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )


class BytePairEncoding:
    """Column functions for the byte-level BPE tokenizer in the `tokenizers` file at `path`.

    Results match that library's, with no special tokens added or skipped, and without truncation
    or padding. If `match_special` is false, special tokens in a text are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, match_special: bool = True):
        content = read_bytes(path)
        _require_plain_byte_level(json.loads(content))
        self.codec = once_per_worker(
            spark, lambda: Codec(json.loads(content), match_special)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. Null or empty text gives an empty array."""
        return per_text(
            lambda texts: self.codec().encode(texts),
            text,
            "array<int>",
            ENCODE_BATCH_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an id array, skipping nulls and unknown ids. Invalid UTF-8 becomes U+FFFD."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                sizes = id_lists.value_lengths().fill_null(0).to_numpy()
                for rows in slice_by_weight(sizes, _IDS_PER_BATCH):
                    yield self.codec().decode(id_lists[rows])

        return arrow_udf(decode_batches, "string")(ids)
