"""Queries that run each operator on a full corpus table, called as `query(spark, data_dir)`."""

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, lit

from assaylens.llm.arrays import sizes_to_bounds
from assaylens.llm.bpe import BytePairEncoding
from assaylens.llm.exact_dedup import find_exact_duplicates
from assaylens.llm.html_extraction import ContentModel
from assaylens.llm.kneser_ney import KneserNeyModel
from assaylens.llm.near_dedup import find_near_duplicates
from assaylens.llm.packing import pack_documents
from assaylens.llm.page_composer import generate_synthetic_pages
from assaylens.llm.quality_rules import LikelihoodRatio
from assaylens.llm.tables import SCORE_THRESHOLD, Corpus, held_out
from assaylens.llm.texts import to_struct_array
from assaylens.llm.token_shards import write_token_shards
from assaylens.llm.tokenization import get_max_token_id, resolve_tokenizer_path
from assaylens.llm.training import in_fold
from assaylens.operators.joins import bloom_semi_join
from assaylens.storage import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on an 80% split."""
    docs_df = Corpus(spark, data_dir).read("documents")
    is_held_out = in_fold("doc_id", 1, 5)
    model = KneserNeyModel.fit(docs_df.filter(~is_held_out))
    return model.score_documents(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10").alias("score"),
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(Corpus(spark, data_dir).read("documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, training on synthetic pages built from the pages' words."""
    pages_df = Corpus(spark, data_dir).read("pages")
    model = ContentModel.fit(generate_synthetic_pages(pages_df))
    extracted_df = pages_df.select(
        "page_id", "url", model.extract("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoding = BytePairEncoding(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    )

    # Spark chains this UDF with the encoder UDF, so the token ids never leave the Python worker.
    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            flat_ids = ids.flatten().to_numpy().astype("<u4")
            payloads = {
                "ids_sha256": [
                    flat_ids[start:end]
                    for start, end in itertools.pairwise(sizes_to_bounds(lengths))
                ],
                "decoded_sha256": encoding.codec()
                .decode(ids)
                .cast(pa.binary())
                .to_pylist(),
            }
            digests = {
                name: [hashlib.sha256(v).hexdigest() for v in values]
                for name, values in payloads.items()
            }
            yield to_struct_array({"n_tokens": lengths, **digests})

    docs_df = Corpus(spark, data_dir).read("documents")
    return docs_df.withColumn("trip", compute_digests(encoding.encode("text"))).select(
        "doc_id", "trip.*"
    )


def _add_predictions(docs_df: DataFrame, label_col: str, score: Column) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", held_out(label_col).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= SCORE_THRESHOLD).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    corpus = Corpus(spark, data_dir)
    score = corpus.quality_classifier().score("text")
    return _add_predictions(corpus.read("documents"), "quality", score)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the heuristic rules and for similarity to high-quality ones.

    Nothing is sampled: both corpora are counted in full, and the threshold is fitted on all
    trusted documents.
    """
    corpus = Corpus(spark, data_dir)
    docs_df = corpus.read("documents")
    positives_df = corpus.read("labels").filter(col("quality") == 1)
    trusted_ids_df = positives_df.select(
        col("doc_id").try_cast(docs_df.schema["doc_id"].dataType).alias("doc_id")
    )
    trusted_df = bloom_semi_join(docs_df, trusted_ids_df, ["doc_id"])
    verdict = LikelihoodRatio.fit(trusted_df, docs_df).judge("text")
    return docs_df.withColumn("verdict", verdict).select("doc_id", "verdict.*")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting long ones, and locate each piece."""
    docs_df = Corpus(spark, data_dir).read("documents")
    return pack_documents(docs_df, resolve_tokenizer_path(WORD_TOKENIZER, tokenizers))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id to keep (the largest)."""
    return find_exact_duplicates(
        Corpus(spark, data_dir).read("documents"), keep="largest"
    )


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as packed binary shards and return the index of piece locations."""
    docs_df = Corpus(spark, data_dir).read("documents")
    output_dir = output or new_scratch_path(spark, "shards")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    # This tokenizer's highest id is its end-of-text token.
    return write_token_shards(
        docs_df, output_dir, tokenizer_path, end_id=get_max_token_id(tokenizer_path)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled toxic."""
    corpus = Corpus(spark, data_dir)
    score = corpus.toxicity_classifier().score("text")
    return _add_predictions(corpus.read("documents"), "toxic", score)
