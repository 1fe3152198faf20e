"""Test BPE encoding and decoding against the tokenizers library and a naive merge algorithm."""

import itertools
import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assaylens.llm import queries
from assaylens.llm.bpe import BytePairEncoding, Codec, TrieEncoder
from assaylens.llm.tokenization import (
    WordCache,
    build_batch_encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.support import assert_rows_equal, to_sorted_tuples

_EDGE_CASE_FRAGMENTS = [*" \n\t.,!'sa1é  ́՘", "  ", "the", "'ll", "<|endoftext|>", "<|"]
text_strategy = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(json.loads(Path(path).read_bytes()), match_special=True)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(texts=st.lists(text_strategy, min_size=1, max_size=4))
@settings(max_examples=400, deadline=None)
def test_encode_matches_library_and_round_trips(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert codec.decode(encoded).to_pylist() == texts


@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=8))
@settings(max_examples=300, deadline=None)
def test_decode_matches_library(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while applicable_merges := [
        pair for pair in merges if pair in itertools.pairwise(tokens)
    ]:
        i = list(itertools.pairwise(tokens)).index(applicable_merges[0])
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    all_words = [
        "".join(w) for n in range(1, 10) for w in itertools.product("ab", repeat=n)
    ]
    encoded = TrieEncoder({token: n for n, token in enumerate(tokens)}, merges).encode(
        all_words
    )
    for word in all_words:
        actual_tokens = [tokens[n] for n in np.frombuffer(encoded[word], "<i4")]
        assert actual_tokens == reference_bpe_merge(word, merges)


def test_edge_case_texts_round_trip_as_columns(spark, path, library):
    bpe = BytePairEncoding(spark, path)
    encoded_df = make_documents_df(spark, EDGE_CASE_TEXTS).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    expected = [
        (n, reference_token_ids(library, text), text or "")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        to_sorted_tuples(encoded_df.withColumn("text", bpe.decode("ids"))) == expected
    )
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64],)], "ids array<int>"
    )
    assert to_sorted_tuples(invalid_ids_df.select(bpe.decode("ids"))) == [("",), ("a",)]


def test_special_tokens_can_be_encoded_as_plain_text(path):
    tokenizer = Tokenizer.from_file(path)
    text = "a <|endoftext|>"
    tokenizer.encode_special_tokens = True
    codec = Codec(json.loads(Path(path).read_bytes()), match_special=False)
    assert codec.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(tokenizer, text)
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding(spark, resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_per_word_encoding_matches_library(spark, name):
    encode = build_batch_encoder(spark, resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @given(st.lists(text_strategy, min_size=1, max_size=4))
    @settings(max_examples=300, deadline=None)
    def assert_matches_library(texts):
        assert encode(pa.array(texts)).to_pylist() == [
            reference_token_ids(tokenizer, text) for text in texts
        ]

    assert_matches_library()


def test_split_sensitive_tokenizer_encodes_whole_texts(spark, path, tmp_path):
    config = json.loads(Path(path).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    encode = build_batch_encoder(spark, str(tmp_path / "spaced.json"))
    text = "One, two.\nThree"
    expected = reference_token_ids(Tokenizer.from_str(json.dumps(config)), text)
    assert encode(pa.array([text])).to_pylist() == [expected]


def test_full_cache_evicts_words_without_changing_results():
    cache_misses = []

    def encode_code_points(words):
        cache_misses.extend(words)
        return pa.array([list(map(ord, word)) for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_code_points, max_bytes=60)
    for text in ("a b c", "a b c d e", "a b e"):
        assert cache.encode(pa.array([text])).to_pylist() == [list(map(ord, text))]
    assert cache_misses == ["a", " b", " c", " d", " e", " e"]


def test_sample_document_digests_match_library(spark, data_root, library):
    expected = []
    for row in read_sample_rows(f"{data_root}/sf0.01"):
        ids = reference_token_ids(library, row["text"])
        payloads = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (row["doc_id"], len(ids), *(sha256(p).hexdigest() for p in payloads))
        )
    assert_rows_equal(queries.bpe_round_trips(spark, f"{data_root}/sf0.01"), expected)
