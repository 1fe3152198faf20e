"""Estimate the bias shared by all analytes of a specimen, e.g. from dilution or mishandling.

Within a scheme, bias is fitted by least squares as an analyte effect plus a specimen effect.
Centring values on their analyte mean eliminates the analyte effects and leaves one linear equation
per specimen. The system is solved by conjugate gradients, which only needs sums by analyte and by
specimen. Initialized at zero, it converges to the minimum-norm solution, even when a scheme splits
into disconnected components that share no analyte.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide, when, zeroifnull

from assaylens.functions import aggregates
from assaylens.operators.joins import drop_matching, keep_matching, skew_join
from assaylens.operators.rows import repartition_by_row_count
from assaylens.schemas import SERIES_KEY, SPECIMEN_KEY
from assaylens.storage import materialize, materialize_and_count

# Maximum cells in a scheme solved by one task. A cell is all results for one analyte and specimen.
MAX_CELLS = 1_000_000

_SPECIMEN_KEYS = ["scheme", "specimen"]
_EFFECTS_SCHEMA = "scheme string, specimen string, effect double"
_STATS_SCHEMA = (
    "scheme string, specimen string, n_results long, n_analytes long, specimen_effect double,"
    " residual_rms double"
)
# Convergence tolerance for the residual norm, relative to the norm of the per-cell bias sums.
_TOLERANCE = 1e-11


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct `values` and each row's index into them."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _solve(cells: pa.Table, specimen_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one scheme's effects, indexed by `specimen_idx`, and each cell's mean residual."""
    _, analyte_idx = _dictionary_encode(cells["eqa_analyte"])
    n = cells["n"].to_numpy()
    biases = cells["bias"].to_numpy()
    n_by_analyte = np.bincount(analyte_idx, n)

    def centre(values: np.ndarray) -> np.ndarray:
        return (
            values - (np.bincount(analyte_idx, n * values) / n_by_analyte)[analyte_idx]
        )

    def sum_centred(values: np.ndarray) -> np.ndarray:
        return np.bincount(specimen_idx, n * centre(values))

    direction = residual = sum_centred(biases)
    effects = np.zeros(len(residual))
    threshold = _TOLERANCE**2 * np.sum((n * biases) ** 2)
    while (norm_sq := np.sum(residual**2)) > threshold:
        matvec = sum_centred(direction[specimen_idx])
        alpha = norm_sq / np.sum(direction * matvec)
        effects = effects + alpha * direction
        residual = residual - alpha * matvec
        direction = residual + np.sum(residual**2) / norm_sq * direction
    return effects, centre(biases - effects[specimen_idx])


def _solve_local(cells: pa.Table) -> pa.Table:
    """Solve for the `effect` of each specimen of one scheme within a single task."""
    names, specimen_idx = _dictionary_encode(cells["specimen"])
    effects, _ = _solve(cells, specimen_idx)
    scheme = pa.repeat(cells["scheme"][0], len(effects))
    return pa.table({"scheme": scheme, "specimen": names, "effect": effects})


def _compute_stats_local(cells: pa.Table) -> pa.Table:
    """Compute the `_STATS_SCHEMA` columns from all cells of one scheme within a single task."""
    (names, specimen_idx), n = (
        _dictionary_encode(cells["specimen"]),
        cells["n"].to_numpy(),
    )
    n_results = np.bincount(specimen_idx, n).astype(np.int64)
    n_analytes = np.bincount(specimen_idx)
    fit_mask = n_analytes[specimen_idx] > 1
    effects = np.zeros(len(names))
    residuals = np.zeros(len(cells))
    if fit_mask.any():
        solution, residuals[fit_mask] = _solve(
            cells.filter(fit_mask), specimen_idx[fit_mask]
        )
        effects[: len(solution)] = solution
    sum_squares = np.bincount(
        specimen_idx, cells["deviance"].to_numpy() + n * residuals**2
    )
    return pa.table(
        {
            "scheme": pa.repeat(cells["scheme"][0], len(names)),
            "specimen": names,
            "n_results": n_results,
            "n_analytes": n_analytes,
            "specimen_effect": pa.array(effects, mask=n_analytes == 1),
            "residual_rms": pa.array(
                np.sqrt(sum_squares / n_results), mask=n_analytes == 1
            ),
        }
    )


def _centre_by_analyte(cells: DataFrame, value: Column) -> DataFrame:
    """Add `centred`, each cell's `value` minus its analyte's mean, weighted by result count."""
    means = cells.groupBy(*SERIES_KEY).agg(
        (F.sum(col("n") * value) / F.sum("n")).alias("mean")
    )
    return skew_join(cells, means, SERIES_KEY).withColumn(
        "centred", value - col("mean")
    )


def _sum_centred_by_specimen(cells: DataFrame, value_col: str) -> DataFrame:
    by_specimen = _centre_by_analyte(cells, col(value_col)).groupBy(*_SPECIMEN_KEYS)
    return by_specimen.agg(F.sum(col("n") * col("centred")).alias("excess"))


def _solve_distributed(cells: DataFrame) -> DataFrame:
    """Distributed `_solve_local` for schemes of any size, materializing one table per iteration.

    Uses the Chronopoulos and Gear (1989) variant, with one synchronization point per iteration.
    """
    residual, norm_sq, beta, alpha = map(col, ["left", "size", "kept", "step"])
    threshold = _TOLERANCE**2 * F.sum((col("n") * col("bias")) ** 2)
    thresholds = cells.groupBy("scheme").agg(threshold.alias("small"))
    initial_residuals = _sum_centred_by_specimen(cells, "bias").toDF(
        *_SPECIMEN_KEYS, "left"
    )
    state = skew_join(initial_residuals, thresholds, ["scheme"]).withColumns(
        dict.fromkeys(
            ["effect", "direction", "response", "last_size", "step"], lit(0.0)
        )
    )

    n_unconverged = 1
    while n_unconverged:
        matvec = _sum_centred_by_specimen(
            skew_join(cells, state.select(*_SPECIMEN_KEYS, residual), _SPECIMEN_KEYS),
            "left",
        )
        checkpoint, n_unconverged = materialize_and_count(
            state.join(matvec, _SPECIMEN_KEYS), residual**2 > col("small")
        )
        dot_products = checkpoint.groupBy("scheme").agg(
            F.sum(residual**2).alias("size"),
            F.sum(residual * col("excess")).alias("curvature"),
        )
        curvature = col("curvature") - zeroifnull(try_divide(beta * norm_sq, alpha))
        state = (
            skew_join(checkpoint, dot_products, ["scheme"])
            .withColumn("kept", zeroifnull(try_divide(norm_sq, "last_size")))
            .withColumn(
                "step", when(norm_sq > col("small"), norm_sq / curvature).otherwise(0.0)
            )
            .withColumn("direction", residual + beta * col("direction"))
            .withColumn("response", col("excess") + beta * col("response"))
            .withColumn("effect", col("effect") + alpha * col("direction"))
            .withColumns(
                {"left": residual - alpha * col("response"), "last_size": norm_sq}
            )
            .select(state.columns)
        )
    return checkpoint.select(*_SPECIMEN_KEYS, "effect")


def _find_large_schemes(rows: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return the schemes with more than `max_rows` rows, and the number of such schemes."""
    large_schemes = rows.groupBy("scheme").count().filter(col("count") > max_rows)
    return materialize_and_count(large_schemes, lit(True))


def _solve_effects(cells: DataFrame, max_cells: int) -> DataFrame:
    large_schemes, n_large = _find_large_schemes(cells, max_cells)
    by_scheme = drop_matching(cells, large_schemes, ["scheme"]).groupBy("scheme")
    effects = by_scheme.applyInArrow(_solve_local, _EFFECTS_SCHEMA)
    if n_large:
        effects = effects.union(
            _solve_distributed(keep_matching(cells, large_schemes, ["scheme"]))
        )
    return materialize(effects)


def _aggregate_cells(results: DataFrame) -> DataFrame:
    return (
        results.groupBy(*SPECIMEN_KEY)
        .agg(*aggregates.bias_totals())
        .select(
            *SPECIMEN_KEY,
            "n_results",
            aggregates.bias_mean(),
            aggregates.bias_sum_squared_deviations(),
        )
        .toDF(*SPECIMEN_KEY, "n", "bias", "deviance")
    )


def _compute_stats_distributed(cells: DataFrame, max_cells: int) -> DataFrame:
    """Distributed `_compute_stats_local` for the materialized cells of schemes of any size."""
    specimens = cells.groupBy(*_SPECIMEN_KEYS).agg(
        F.sum("n").alias("n_results"), count("*").alias("n_analytes")
    )
    fit_cells = materialize(
        keep_matching(cells, specimens.filter("n_analytes > 1"), _SPECIMEN_KEYS)
    )
    with_effects = skew_join(
        fit_cells, _solve_effects(fit_cells, max_cells), _SPECIMEN_KEYS
    )

    sum_squares = F.sum(col("deviance") + col("n") * col("centred") ** 2)
    stats = (
        _centre_by_analyte(with_effects, col("bias") - col("effect"))
        .groupBy(*_SPECIMEN_KEYS, col("effect").alias("specimen_effect"))
        .agg(sqrt(sum_squares / F.sum("n")).alias("residual_rms"))
    )
    return specimens.join(stats, _SPECIMEN_KEYS, "left")


def estimate_specimen_effects(
    clean_results: DataFrame, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Estimate each specimen's `specimen_effect` in percent and the `residual_rms` of its results.

    Effects sum to 0 within a scheme. The effect of a single-analyte specimen cannot be separated
    from that analyte's noise, so it is excluded from the fit and both statistics are null.
    `max_cells` only selects local or distributed execution: a scheme with at most that many results
    is shuffled just once.
    """
    results = materialize(
        clean_results.dropna(subset=SPECIMEN_KEY).select(*SPECIMEN_KEY, "bias_pct")
    )
    large_schemes, n_large = _find_large_schemes(results, max_cells)
    small_scheme_rows = repartition_by_row_count(
        drop_matching(results, large_schemes, ["scheme"]), results.count(), "scheme"
    )
    stats = (
        _aggregate_cells(small_scheme_rows)
        .groupBy("scheme")
        .applyInArrow(_compute_stats_local, _STATS_SCHEMA)
    )
    if n_large:
        cells = materialize(
            _aggregate_cells(keep_matching(results, large_schemes, ["scheme"]))
        )
        stats = stats.unionByName(_compute_stats_distributed(cells, max_cells))
    return stats
