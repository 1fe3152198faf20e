"""Window calculations over groups of any size.

A plain window sorts each group in one task. Here, large groups are first range-partitioned into
consecutive chunks. The window runs per chunk, and state from preceding chunks is carried over via
a summary table with one row per chunk. Results are exact regardless of the chunk boundaries.

In every function, `order` is ascending with nulls first and must be unique within a group. `rows`
is read more than once and must be deterministic. Sampling the boundaries eagerly runs a Spark job
when the function is called. Pass inputs that are expensive to compute through `sketched` first.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from assaylens.operators.joins import get_chunk_rows, join_nulls_alike
from assaylens.operators.rows import with_pushdown_barrier
from assaylens.storage import materialize

CHUNK, _IN_SKETCH = "_chunk", "_in_sketch"

# Bounds everything collected or broadcast here. Past this limit, chunks grow in size, not in number.
MAX_CUTS = 65_535

SortOrder = Sequence[Column | str]


def nulls_last(*names: str) -> list[Column]:
    """Return an `order` that sorts by the named columns, each with nulls last."""
    return [term for name in names for term in (isnull(name), col(name))]


def _position(order: SortOrder) -> Column:
    terms = [col(term) if isinstance(term, str) else term for term in order]
    return struct(*(term.alias(f"term_{i}") for i, term in enumerate(terms)))


def _draw(keys: Sequence[str], order: SortOrder) -> Column:
    return xxhash64(*keys, _position(order))


def sketched(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Materialize `rows` in a single pass, setting aside a sample (the sketch) of each group.

    Given the result and the same `keys` and `order`, the functions in this module read only the
    sample to choose chunk boundaries. The result has an extra column that flags the sampled rows.
    """
    in_sketch = (_draw(keys, order) % get_chunk_rows(rows) == 0).cast("int")
    return materialize(rows.withColumn(_IN_SKETCH, in_sketch), [_IN_SKETCH])


class _ChunkBoundaries(NamedTuple):
    """Each large group's sorted boundaries, the maximum count per group, and the group key hashes."""

    positions: DataFrame
    most: int
    group_hashes: list[int]


def _sample_chunk_boundaries(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> _ChunkBoundaries:
    """Sample rows by hash, so that each group gets boundaries in proportion to its size.

    A group with only one sampled row is small enough not to be split.
    """
    if _IN_SKETCH in rows.columns:
        rows = rows.filter(col(_IN_SKETCH) == 1)
    sampled = (
        rows.select(
            *keys, _position(order).alias("_cut"), _draw(keys, order).alias("_draw")
        )
        .filter(col("_draw") % get_chunk_rows(rows) == 0)
        .orderBy("_draw")
        .limit(MAX_CUTS)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .filter(size("_cuts") > 1)
        .withColumn("_group", xxhash64(*keys))
    )
    collected = sampled.toArrow()
    return _ChunkBoundaries(
        rows.sparkSession.createDataFrame(collected, sampled.schema).drop("_group"),
        max((len(positions) for positions in collected["_cuts"]), default=0),
        collected["_group"].to_pylist(),
    )


def _assign_chunks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, boundaries: _ChunkBoundaries
) -> DataFrame:
    if boundaries.most == 0:
        return rows.withColumn(CHUNK, lit(0))
    chunked = join_nulls_alike(rows, broadcast(boundaries.positions), keys, "left")

    # Binary search, unrolled so that it stays in generated code.
    chunk = col(CHUNK)
    initial_columns = {
        CHUNK: isnotnull("_cuts").cast("int"),
        "_position": _position(order),
    }
    chunked = chunked.withColumns(initial_columns)
    for bit in reversed(range(boundaries.most.bit_length())):
        candidate_chunk = chunk + 2**bit
        reached_boundary = get("_cuts", candidate_chunk - 2) <= col("_position")
        chunked = chunked.withColumn(
            CHUNK, when(reached_boundary, candidate_chunk).otherwise(chunk)
        )
    return with_pushdown_barrier(chunked.drop("_cuts", "_position"), **{CHUNK: chunk})


def partition_into_chunks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add and repartition by `CHUNK`: 0 for unsplit groups, else increasing from 1 along `order`."""
    chunked = _assign_chunks(
        rows, keys, order, _sample_chunk_boundaries(rows, keys, order)
    )
    return chunked.repartition(*keys, CHUNK)


def _chunks_with_carry(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    summary: Column,
    carry: Mapping[str, Column],
) -> DataFrame:
    """Split `rows` into chunks and join each chunk's `carry` columns, which are null for unsplit groups.

    `summary` aggregates a chunk into the `_summary` column, and `carry` holds window expressions
    over that column. There are at most 1.5 times `MAX_CUTS` such summaries.
    """
    boundaries = _sample_chunk_boundaries(rows, keys, order)
    # A filter on literals is pushed down to the scan, so the extra pass skips the unsplit groups.
    hashes = ", ".join(["NULL", *map(str, boundaries.group_hashes)])
    large_groups = rows.withColumn("_group", xxhash64(*keys)).filter(
        f"_group IN ({hashes})"
    )
    carry_by_chunk = (
        _assign_chunks(large_groups, keys, order, boundaries)
        .groupBy(*keys, CHUNK)
        .agg(summary.alias("_summary"))
        .select(*keys, CHUNK, *(column.alias(name) for name, column in carry.items()))
    )
    # Repartition explicitly, or the window would reuse an existing partitioning by the keys alone.
    by_chunk = _assign_chunks(rows, keys, order, boundaries).repartition(*keys, CHUNK)
    return join_nulls_alike(by_chunk, broadcast(carry_by_chunk), [*keys, CHUNK], "left")


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    weight: Column,
    name: str,
    group_total: str | None = None,
) -> DataFrame:
    """Add `name`, the cumulative sum of `weight` within each group, including the current row.

    `group_total` optionally names a column for the sum over the whole group. Without keys, all
    rows form one group, which is chunked like any other.
    """
    if not keys:
        one_group = with_pushdown_barrier(rows, _all=lit(0))
        return with_running_total(
            one_group, ["_all"], order, weight, name, group_total
        ).drop("_all")

    group_window = Window.partitionBy(*keys).orderBy(CHUNK)
    chunk_window = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    carry = {
        "_before": F.sum("_summary").over(group_window.rowsBetween(start, -1)),
        "_total": F.sum("_summary").over(group_window.rowsBetween(start, end)),
    }
    columns = {
        name: zeroifnull("_before")
        + F.sum(weight).over(chunk_window.rowsBetween(start, 0))
    }
    if group_total:
        chunk_total = F.sum(weight).over(chunk_window.rowsBetween(start, end))
        columns[group_total] = coalesce("_total", chunk_total)
    chunked = _chunks_with_carry(rows, keys, order, F.sum(weight), carry)
    return chunked.withColumns(columns).drop(CHUNK, *carry)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add `name`, the 1-based row number within each group. Without keys, all rows form one group."""
    return with_running_total(rows, keys, order, lit(1), name)


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add `name`, the `value` of the previous row in the group, or null for the first row."""
    chunk_window = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    carry = {"_before": lag("_summary").over(Window.partitionBy(*keys).orderBy(CHUNK))}
    chunked = _chunks_with_carry(
        rows, keys, order, max_by(value, _position(order)), carry
    )
    is_first_in_chunk = row_number().over(chunk_window) == 1
    previous = when(is_first_in_chunk, col("_before")).otherwise(
        lag(value).over(chunk_window)
    )
    return chunked.withColumn(name, previous).drop(CHUNK, *carry)


def with_nearest_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    before: str,
    after: str,
) -> DataFrame:
    """Add `before` and `after`, the nearest preceding and following non-null `value` for each row."""

    def last_non_null(values: Column, window: WindowSpec) -> Column:
        return last(values, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # An unbounded following frame takes quadratic time, so look ahead by reversing the sort order.
    group_window = Window.partitionBy(*keys)
    chunk_window = Window.partitionBy(*keys, CHUNK)
    position = _position(order)
    non_null_position = when(isnotnull(value), position)
    first_and_last = struct(
        min_by(value, non_null_position).alias("first"),
        max_by(value, non_null_position).alias("last"),
    )
    carry = {
        "_earlier": last_non_null(col("_summary.last"), group_window.orderBy(CHUNK)),
        "_later": last_non_null(
            col("_summary.first"), group_window.orderBy(desc(CHUNK))
        ),
    }
    columns = {
        before: coalesce(
            last_non_null(value, chunk_window.orderBy(position)), "_earlier"
        ),
        after: coalesce(
            last_non_null(value, chunk_window.orderBy(position.desc())), "_later"
        ),
    }
    chunked = _chunks_with_carry(rows, keys, order, first_and_last, carry)
    return chunked.withColumns(columns).drop(CHUNK, *carry)


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window `columns` that look at most `before` rows back and `after` rows ahead.

    `row_number_col` must number each group without gaps. Groups are split into equal-sized blocks,
    and the few rows near a block boundary are replicated to the adjacent block.
    """
    block_size = max(get_chunk_rows(rows), before, after)
    own_block, first_block, last_block = (
        floor((col(row_number_col) + offset) / block_size)
        for offset in (0, -after, before)
    )
    window = Window.partitionBy(*keys, "_block").orderBy(row_number_col)
    return (
        rows.withColumn(
            "_block", explode(sequence(greatest(first_block, lit(0)), last_block))
        )
        .repartition(*keys, "_block")
        .withColumns(dict(columns(window)))
        .filter(col("_block") == own_block)
        .drop("_block")
    )
