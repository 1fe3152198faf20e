"""Map rare spelling variants to a more frequent word at edit distance 1.

Two distinct words differ by one insertion, deletion or substitution if and only if their common
prefix and common suffix lengths sum to at least the longer length minus one. This check is
vectorized over all pairs in a block, using tiles of padded code-point matrices. Candidate pairs
are never shuffled.

Blocking groups the words that could differ by one edit within a window of positions: words of
length `width` or `width - 1` that match before and after the window. The initial windows are the
two halves of a word. Oversized blocks have their window halved again, which handles skew even when
a third of all words share a prefix. Once its window is one position wide, a block has at most one
word per code point in the alphabet.

Null and empty texts produce no words, long texts and words are not truncated, and duplicate rows
are all counted. Other columns are ignored, and empty input gives empty output.
"""

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from assaylens.llm.arrays import positions_by_value, run_bounds, expand_runs
from assaylens.llm.texts import select_id_and_text, sanitize_text, rebatch_by_group
from assaylens.operators.joins import skew_join
from assaylens.operators.rows import union_by_name
from assaylens.storage import materialize, materialize_and_count

# Matches runs of ASCII and Latin-1 letters.
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_BLOCK_KEY = ["width", "low", "high", "rest"]
_PADDING = np.iinfo(np.uint32).max
_COMPARISONS_PER_BATCH = 1 << 22


def _lower_ascii(word: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` for words that are pure ASCII."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == F.length(word), lower(word)).otherwise(translated)


def extract_words(
    docs_df: DataFrame,
    pattern: str = LATIN_WORD_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per match of `pattern`, with the document id and ASCII-lowercased `word`."""
    matches = regexp_extract_all(sanitize_text("text"), lit(pattern), 0)
    # explode_outer stops Spark from evaluating the regex a second time to filter out empty arrays.
    matches_df = select_id_and_text(docs_df, id_col, text_col).select(
        "id", explode_outer(matches)
    )
    return (
        matches_df.dropna(subset="col")
        .select("id", _lower_ascii(col("col")))
        .toDF(id_col, "word")
    )


def count_words(
    words_df: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Count each `word`, keeping those with `min_length` or more code points and `n >= min_count`."""
    counts_df = words_df.groupBy("word").agg(count("*").alias("n"))
    return counts_df.filter((F.length("word") >= min_length) & (col("n") >= min_count))


def group_variants(
    vocabulary_df: DataFrame, min_ratio: int = 5, tile_size: int = 64
) -> DataFrame:
    """Return each `word` and its count `n` with `n_near`, `form`, `form_n` and `root`.

    `n_near` is the number of neighbours at edit distance 1. The most frequent neighbour, with ties
    broken by code-point order, becomes the canonical `form` (with count `form_n`) if it is at least
    `min_ratio` times as frequent as the word. `root` is found by following forms until a word has
    none. Counts of duplicate words are summed, and null words and words without a positive count
    are dropped. `tile_size` does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError("A form must be more frequent than its variants")
    words_df = materialize(
        vocabulary_df.groupBy(make_valid_utf8("word").alias("word"))
        .agg(F.sum("n").alias("n"))
        .filter(isnotnull("word") & (col("n") > 0))
    )
    neighbours_df = (
        _build_candidate_blocks(words_df, tile_size)
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, desc("n"), "word")
        .mapInArrow(
            lambda batches: _compare_blocks(batches, tile_size),
            "word string, n_near long, best string, best_n long",
        )
    )
    by_word = union_by_name([words_df, neighbours_df]).groupBy("word")
    best_neighbour = min_by(
        "best", when(isnotnull("best"), struct(-col("best_n"), "best"))
    )
    meets_min_ratio = F.max("best_n") >= min_ratio * F.max("n")
    forms_df = by_word.agg(
        F.max("n").alias("n"),
        zeroifnull(F.sum("n_near")).alias("n_near"),
        when(meets_min_ratio, best_neighbour).alias("form"),
        when(meets_min_ratio, F.max("best_n")).alias("form_n"),
    )
    return _resolve_roots(materialize(forms_df)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _split_windows(candidates_df: DataFrame) -> DataFrame:
    """Emit a row per half of each window, with `rest` hashing the characters outside that half."""
    word = col("word")
    low = col("low")
    high = col("high")
    mid = shiftright(low + high, 1)
    halves = [
        struct(start.alias("low"), end.alias("high"))
        for start, end in ((low, mid), (mid, high))
    ]
    rest_hash = xxhash64(F.left(word, low), F.right(word, col("width") - high))
    split_df = candidates_df.select("word", "n", "width", inline(array(*halves)))
    return split_df.filter(low < high).withColumn("rest", rest_hash)


def _build_candidate_blocks(words_df: DataFrame, tile_size: int) -> DataFrame:
    """Assign words to candidate blocks so that each pair's edit is in exactly one block's window."""
    length = F.length("word")
    block_size = col("size")
    candidates_df = words_df.withColumn("width", explode(array(length, length + 1)))
    candidates_df = candidates_df.withColumns({"low": lit(0), "high": col("width")})
    needs_split = (block_size > tile_size) & (col("high") - col("low") > 1)
    block_dfs = []
    while True:
        split_df = _split_windows(candidates_df)
        block_sizes_df = (
            split_df.groupBy(*_BLOCK_KEY)
            .agg(when(bool_or(length == col("width")), count("*")).alias("size"))
            .filter(block_size > 1)
        )
        # The number of blocks grows with the vocabulary, so avoid a broadcast join.
        joined_df = skew_join(split_df, block_sizes_df.hint("shuffle_hash"), _BLOCK_KEY)
        joined_df, n_to_split = materialize_and_count(joined_df, needs_split)
        block_dfs.append(joined_df.filter(~needs_split).drop("size"))
        if not n_to_split:
            return union_by_name(block_dfs)
        candidates_df = joined_df.filter(needs_split)


class _CodePointMatrices:
    """Padded forward and reversed code-point matrices for words of length `width` or `width - 1`."""

    def __init__(self, rows: pa.RecordBatch):
        self.width = rows["width"][0].as_py()
        self._lows = rows["low"].to_numpy()
        self._highs = rows["high"].to_numpy()
        self._lengths = pc.utf8_length(rows["word"]).to_numpy()
        code_points = np.frombuffer(
            "".join(rows["word"].to_pylist()).encode("utf-32-le"), "<u4"
        )
        word_idx, char_idx = expand_runs(self._lengths)
        self._from_ends = np.full((2, len(rows), self.width), _PADDING, np.uint32)
        self._from_ends[0, word_idx, char_idx] = code_points
        self._from_ends[1, word_idx, self._lengths[word_idx] - 1 - char_idx] = (
            code_points
        )

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the word pairs that differ by one edit inside the block's window.

        `left` and `right` each hold one tile of row indices per block.
        """
        left, right = left[:, :, None], right[:, None, :]
        prefix_len, suffix_len = (
            (matrix[left] == matrix[right]).argmin(axis=3) for matrix in self._from_ends
        )
        max_len = np.maximum(self._lengths[left], self._lengths[right])
        is_one_edit = (
            (left != right)
            & (max_len == self.width)
            & (prefix_len + suffix_len >= max_len - 1)
        )
        return (
            is_one_edit
            & (self._lows[left] <= prefix_len)
            & (prefix_len < self._highs[left])
        )


def _tile_pairs(
    bounds: np.ndarray, width: int, tile_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield tile pairs covering every block, stacking similar-sized blocks and padding with -1."""
    sizes = np.diff(bounds)
    for log2_size, blocks in positions_by_value(np.ceil(np.log2(sizes)).astype(int)):
        tile_len = min(2**log2_size, tile_size)
        blocks_per_chunk = max(
            _COMPARISONS_PER_BATCH // (tile_len * tile_len * width), 1
        )
        for chunk in np.split(
            blocks, np.arange(blocks_per_chunk, len(blocks), blocks_per_chunk)
        ):
            offsets = np.arange(sizes[chunk].max())
            row_idx = np.where(
                offsets < sizes[chunk, None], bounds[chunk, None] + offsets, -1
            )
            yield from itertools.product(
                np.split(row_idx, offsets[tile_len::tile_len], axis=1), repeat=2
            )


def _find_neighbours(
    rows: pa.RecordBatch, bounds: np.ndarray, tile_size: int
) -> pa.RecordBatch:
    """Return each word's neighbour count and first neighbour in its block, if it has any."""
    matrices = _CodePointMatrices(rows)
    sentinel = len(rows)
    n_near = np.zeros(len(rows), np.int64)
    best_idx = np.full(len(rows), sentinel)
    for left, right in _tile_pairs(bounds, matrices.width, tile_size):
        is_near = matrices.near(left, right) & (right >= 0)[:, None, :]
        is_valid = left >= 0
        n_near[left[is_valid]] += is_near.sum(axis=2)[is_valid]
        np.minimum.at(
            best_idx,
            left[is_valid],
            np.where(is_near, right[:, None, :], sentinel).min(axis=2)[is_valid],
        )
    matched_idx = np.flatnonzero(n_near)
    best_rows = rows.take(best_idx[matched_idx])
    columns = [
        rows["word"].take(matched_idx),
        n_near[matched_idx],
        best_rows["word"],
        best_rows["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    for rows, bounds in rebatch_by_group(batches, _BLOCK_KEY):
        widths = rows["width"].to_numpy()[bounds[:-1]]
        for start, end in itertools.pairwise(run_bounds(widths)):
            block_bounds = bounds[start : end + 1]
            yield _find_neighbours(
                rows[block_bounds[0] : block_bounds[-1]],
                block_bounds - block_bounds[0],
                tile_size,
            )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling. Chains are short, as counts grow geometrically on them."""
    edges_df = forms_df.dropna(subset="form").select("word", col("form").alias("root"))
    n_updated = 1
    while n_updated:
        next_hop_df = edges_df.toDF("root", "further").hint("shuffle_hash")
        joined_df = skew_join(edges_df, next_hop_df, ["root"], "left")
        joined_df, n_updated = materialize_and_count(joined_df, isnotnull("further"))
        edges_df = joined_df.select("word", coalesce("further", "root").alias("root"))
    resolved_df = forms_df.join(edges_df.hint("shuffle_hash"), "word", "left")
    return resolved_df.withColumn("root", coalesce("root", "word"))
