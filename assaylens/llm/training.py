"""Shared training utilities: fold assignment, size-limited sampling and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from assaylens.llm.texts import select_id_and_text, sanitize_text
from assaylens.storage import materialize

_HASH_RANGE = 1 << 62


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `n_folds` is `fold`. False for a null id."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `key_col`, adding the hash as `draw`.

    Pre-filtering at about twice the expected hash cutoff keeps the final top-k step small,
    regardless of the number of tasks.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    hashed_df = df.withColumn("draw", pmod(xxhash64(key_col), lit(_HASH_RANGE)))
    return (
        hashed_df.filter(col("draw") < int(fraction * _HASH_RANGE))
        .orderBy("draw")
        .limit(max_rows)
    )


def sample_distinct_by_hash(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Like `sample_by_hash`, but deduplicate on `key_col`, keeping the row that sorts highest."""
    hashed_df = df.withColumn("_hash", xxhash64(key_col))
    sampled_hashes = sample_by_hash(
        materialize(hashed_df.select("_hash").distinct()), "_hash", max_rows
    )
    grouped = hashed_df.join(broadcast(sampled_hashes), "_hash").groupBy("draw")
    return grouped.agg(F.max(struct(*df.columns)).alias("row")).select("row.*", "draw")


def limit_to_byte_budget(
    sample_df: DataFrame, text_col: str, max_bytes: int
) -> DataFrame:
    """Materialize the sample and keep the lowest-`draw` rows whose texts fit in `max_bytes`."""
    text_bytes = octet_length(text_col)
    materialized_df = materialize(sample_df.filter(text_bytes <= max_bytes))
    sizes = (
        materialized_df.select("draw", text_bytes.alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    n_within_budget = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_bytes, side="right"
    )
    return materialized_df.filter(
        col("draw") < [*sizes["draw"].to_pylist(), _HASH_RANGE][n_within_budget]
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a deterministic sample of whole texts, with the columns `draw`, `text` and `label`.

    `labels` must have `id_col` and `label` (0 or 1); rows with a null in either are ignored.
    Duplicate ids are merged by taking the maximum text and the maximum label.
    """
    typed_labels = labels.select(
        col(id_col).cast("long").alias("id"), col("label").cast("int")
    )
    sampled_labels = sample_by_hash(typed_labels.dropna(), "id", max_rows)
    sample_df = (
        select_id_and_text(docs, id_col, text_col)
        .join(broadcast(sampled_labels), "id")
        .groupBy("draw")
        .agg(F.max(sanitize_text("text")).alias("text"), F.max("label").alias("label"))
    )
    return limit_to_byte_budget(sample_df, "text", max_bytes)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Update `weights` in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, n_steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = rate * bias_correction * (1 - (step - 1) / n_steps)
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, compute_gradients()
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
