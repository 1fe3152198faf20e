"""Tests for sequence packing plans, chunk placement and binary token shards."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, lit, when
from tokenizers import Tokenizer

from assaylens.llm import queries
from assaylens.llm.bin_plans import best_fit_decreasing, exact_complements
from assaylens.llm.packing import assemble_sequences, pack_documents, place_pieces
from assaylens.llm.token_shards import read_pieces, write_token_shards
from assaylens.llm.tokenization import resolve_tokenizer_path
from assaylens.sinks.store import Revision
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows_equal, stopping, to_sorted_tuples

lengths_strategy = st.lists(st.integers(1, 24), max_size=60)


def expand_packing_plan(plan):
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, n_sequences in plan
        for _ in range(n_sequences)
    ]


@pytest.mark.parametrize("planner", [best_fit_decreasing, exact_complements])
@given(lengths=lengths_strategy)
@settings(deadline=None)
def test_plan_places_each_chunk_once_within_capacity(planner, lengths):
    sequences = expand_packing_plan(planner(Counter(lengths), 24))
    assert sorted(itertools.chain(*sequences)) == sorted(lengths)
    assert all(0 < sum(sequence) <= 24 for sequence in sequences)


@given(lengths_strategy)
@settings(deadline=None)
def test_batched_best_fit_matches_sequential_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 24), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    sequences = expand_packing_plan(best_fit_decreasing(Counter(lengths), 24))
    assert sorted(map(sum, sequences)) == sorted(loads)


@pytest.mark.parametrize(
    "perfect", [[[44, 28, 28], [40, 30, 30]], [[37, 21, 21, 21], [34, 22, 22, 22]]]
)
def test_exact_complements_beats_best_fit_using_pairs_and_triples(perfect):
    counts = Counter(itertools.chain(*perfect))
    assert expand_packing_plan(exact_complements(counts, 100)) == perfect
    assert len(expand_packing_plan(best_fit_decreasing(counts, 100))) == 3


def test_exact_complements_is_near_optimal_for_normally_distributed_lengths():
    lengths = (
        np.random.default_rng(0).normal(600, 150, 20_000).clip(1, 2048).astype(int)
    )
    sequences = expand_packing_plan(exact_complements(Counter(lengths.tolist()), 2048))
    assert len(sequences) <= 1.005 * lengths.sum() / 2048


@pytest.mark.parametrize("planner", [best_fit_decreasing, exact_complements])
def test_plan_for_billions_of_chunks_is_compact_and_near_optimal(planner):
    counts = {length: 10**10 // (length + 50) for length in range(1, 513)}
    plan = planner(counts, 512)
    n_tokens = sum(length * n for length, n in counts.items())
    assert len(plan) <= 3 * 512
    assert sum(pattern.n_sequences for pattern in plan) <= 1.0001 * n_tokens / 512


def reference_chunks(rows, tokenizer_name, capacity, eos_id):
    """Yield the document ID, chunk index, start offset and token IDs of each chunk."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


def assert_packed(packed, rows, capacity):
    """Assert that chunks match the reference and fill each sequence contiguously from offset 0.

    Return the number of sequences used and its theoretical lower bound.
    """
    expected = [
        (*chunk_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *chunk_key, ids in reference_chunks(
            rows, queries.WORD_TOKENIZER, capacity, 0
        )
    ]
    assert_rows_equal(packed.drop_columns(["sequence_id", "offset"]), expected)
    token_counts = Counter()
    for sequence_id, offset, length in to_sorted_tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return len(token_counts), math.ceil(token_counts.total() / capacity)


def make_edge_case_rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(rng, n % 40) for n in range(99)),
    ]
    return [
        *enumerate(texts),
        *[(7000, "repeated row")] * 40,
        (None, "no id"),
        (3, "id in use"),
    ]


def test_packs_edge_case_rows_without_token_loss(spark):
    ids, texts = zip(*make_edge_case_rows())
    tokenizer = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    packed = pack_documents(
        make_documents_df(spark, texts, ids), tokenizer, capacity=64
    ).toArrow()
    assert_packed(packed, make_edge_case_rows(), 64)


def test_assembled_sequences_preserve_every_chunk(spark):
    ids, texts = zip(*make_edge_case_rows())
    tokenizer = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    packed_df = pack_documents(
        make_documents_df(spark, texts, ids), tokenizer, capacity=64, with_ids=True
    )
    sequences = [
        (np.array(ids), sizes)
        for _, ids, sizes in to_sorted_tuples(assemble_sequences(packed_df))
    ]
    actual = [
        chunk.tolist()
        for ids, sizes in sequences
        for chunk in np.split(ids, np.cumsum(sizes)[:-1])
    ]
    expected = [
        ids
        for *_, ids in reference_chunks(
            make_edge_case_rows(), queries.WORD_TOKENIZER, 64, 0
        )
    ]
    assert (
        sorted(actual) == sorted(expected)
        and max(len(ids) for ids, _ in sequences) == 64
    )


def test_sample_documents_pack_within_one_sequence_of_lower_bound(spark, data_root):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(f"{data_root}/sf0.01")
    ]
    packed = queries.packed_pieces(spark, f"{data_root}/sf0.01").toArrow()
    n_sequences, lower_bound = assert_packed(packed, rows, 2048)
    assert n_sequences <= lower_bound + 1


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        place_pieces(spark.createDataFrame([(length,)], "length int"), 8)


def test_shards_store_token_ids_positions_and_segment_boundaries(spark, tmp_path):
    ids, texts = zip(*make_edge_case_rows())
    docs = make_documents_df(spark, texts, ids)
    output_dir = str(tmp_path / "out")
    eos_id = 50256
    tokenizer = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    index = write_token_shards(
        docs, output_dir, tokenizer, eos_id, capacity=64, shard_bytes=2000
    )
    expected = list(
        reference_chunks(make_edge_case_rows(), queries.BYTE_TOKENIZER, 64, eos_id)
    )
    assert_rows_equal(
        read_pieces(spark, output_dir).select("doc_id", "piece", "start", "ids"),
        expected,
    )

    placements = to_sorted_tuples(index, "shard", "row", "offset", "length")
    by_shard = [
        (name, set(group))
        for name, group in itertools.groupby(placements, lambda p: p[0])
    ]
    assert len(by_shard) > 3
    for shard, chunks in by_shard:
        names = "input_ids", "position_ids", "cu_seqlens"
        input_ids, positions, cu_seqlens = (
            np.load(f"{output_dir}/shards/{shard}/{n}.npy", "r") for n in names
        )
        assert input_ids.dtype == np.uint16 and input_ids.shape == positions.shape == (
            len(input_ids),
            64,
        )
        assert positions.ravel().tolist() == [
            n for size in np.diff(cu_seqlens) for n in range(size)
        ]
        spans = {
            (64 * row + start, 64 * row + start + size)
            for _, row, start, size in chunks
        }
        segments = set(itertools.pairwise(cu_seqlens.tolist()))
        assert spans <= segments
        for start, end in segments - spans:
            assert end % 64 == 0 and (input_ids.ravel()[start:end] == eos_id).all()


def test_sample_shards_have_minimal_padding_and_reject_overwrite(
    spark, data_root, tmp_path
):
    index = queries.token_shard_index(
        spark, f"{data_root}/sf0.01", str(tmp_path)
    ).toArrow()
    n_rows = len(set(to_sorted_tuples(index, "shard", "row")))
    assert sum(index["length"].to_pylist()) > 0.99 * 2048 * n_rows
    with pytest.raises(FileExistsError):
        queries.token_shard_index(spark, f"{data_root}/sf0.001", str(tmp_path))


def write_shards(docs, output_dir, **options):
    tokenizer = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    return write_token_shards(
        docs, str(output_dir), tokenizer, 50256, **{"capacity": 8, **options}
    )


def test_identical_partitions_and_shards_preserve_all_tokens(spark, tmp_path):
    duplicates_df = spark.range(0, 12, numPartitions=4).select(
        lit(1), lit("the very same text")
    )
    index = write_shards(
        duplicates_df.toDF("doc_id", "text"), tmp_path, shard_bytes=1
    ).toArrow()
    assert len(set(to_sorted_tuples(index, "shard", "row", "offset"))) == 12
    shard_arrays = [np.load(path) for path in tmp_path.glob("shards/*/input_ids.npy")]
    assert sum((ids != 50256).sum() for ids in shard_arrays) + 12 == sum(
        index["length"].to_pylist()
    )


def test_resumed_run_writes_only_missing_or_changed_shards(spark, tmp_path):
    def make_docs(last_text):
        text = when(col("id") == 3, last_text).otherwise(format_string("text %d", "id"))
        return (
            spark.range(0, 4, numPartitions=4).select("id", text).toDF("doc_id", "text")
        )

    def get_shard_inodes():
        return {
            (path.parent.name, path.stat().st_ino)
            for path in tmp_path.rglob("input_ids.npy")
        }

    with stopping(Revision, "publish"):
        write_shards(make_docs("old"), tmp_path)
    next(tmp_path.glob("shards/000001-*/pieces.arrow")).unlink()
    inodes_before = get_shard_inodes()
    write_shards(make_docs("new"), tmp_path)
    assert sorted(name[:6] for name, _ in get_shard_inodes() - inodes_before) == [
        "000001",
        "000003",
    ]
    expected = list(
        reference_chunks(
            to_sorted_tuples(make_docs("new")), queries.BYTE_TOKENIZER, 8, 50256
        )
    )
    chunks_df = read_pieces(spark, str(tmp_path))
    assert_rows_equal(chunks_df.select("doc_id", "piece", "start", "ids"), expected)


@settings(deadline=None)
@given(lengths_strategy)
def test_exact_complements_finds_exact_fit_with_up_to_three_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for sequence in expand_packing_plan(exact_complements(Counter(lengths), 24)):
        longest, *others = sorted(remaining.elements(), reverse=True)
        subset_sums = [
            set(map(sum, itertools.combinations(others, n))) for n in range(4)
        ]
        min_chunks = next((n for n in range(4) if 24 - longest in subset_sums[n]), None)
        remaining -= Counter(sequence)
        assert (
            max(sequence) == longest and sum(sequence) + min(remaining, default=24) > 24
        )
        assert min_chunks is None or (sum(sequence), len(sequence)) == (
            24,
            1 + min_chunks,
        )
