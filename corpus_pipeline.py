"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. The classifiers
are trained on that directory's labelled documents. All stages except the last only filter rows,
preserving any extra columns, and an empty input produces an empty output. Every stage processes
long texts without truncation and treats null text as an empty string.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from assaylens.llm.exact_dedup import drop_exact_duplicates
from assaylens.llm.near_dedup import drop_near_duplicates
from assaylens.llm.packing import pack_documents
from assaylens.llm.queries import WORD_TOKENIZER
from assaylens.llm.tables import SCORE_THRESHOLD, Corpus
from assaylens.llm.texts import small_transfers
from assaylens.llm.tokenization import resolve_tokenizer_path
from assaylens.storage import materialize, materialized


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents without words.

    A score equal to the threshold is kept. Scores depend only on the text, so duplicate rows are
    kept or dropped together.
    """
    return docs.filter(
        Corpus(spark, sf_dir).quality_classifier().score("text") >= SCORE_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier. Empty text has no toxic features.

    A score equal to the threshold is dropped. Scores depend only on the text, so duplicate rows
    are kept or dropped together.
    """
    return docs.filter(
        Corpus(spark, sf_dir).toxicity_classifier().score("text") < SCORE_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all rows with no words or no id.

    A pair exactly at the similarity threshold is a match. Rows sharing an id are deduplicated.
    """
    with small_transfers(spark):
        return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, splitting long documents into chunks."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to shared storage.

    Each intermediate table is deleted as soon as the next stage's table has been written.
    """
    docs, (*filter_stages, (_, last_stage)) = (
        Corpus(spark, sf_dir).read("documents"),
        STAGES,
    )
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(last_stage(spark, docs, sf_dir))
