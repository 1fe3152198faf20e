"""Tests comparing the generic operators with brute-force references on data with hot keys and nulls."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    lit,
    pmod,
    row_number,
    when,
)

from assaylens.operators import ordered, rows
from assaylens.operators.components import connected_components
from assaylens.operators.joins import skew_join
from assaylens.operators.spelling import suggest_spellings
from tests.support import assert_rows_equal, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of keys are 'hot', a third null, and values have ties and nulls."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 50).cast("string")
    )
    value = when(row_id % 11 > 0, pmod(F.hash(row_id), lit(40)))
    return spark.range(1500).select(row_id, key.alias("key"), value.alias("value"))


def reference_window(keys):
    return Window.partitionBy(*keys).orderBy(asc_nulls_last("value"), "id")


def get_value_sort_keys():
    return [*ordered.nulls_last("value"), "id"]


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_running_total_matches_native_window(skewed, tiny_chunks, keys):
    actual = ordered.with_running_total(
        skewed, keys, get_value_sort_keys(), col("id"), "so_far", "total"
    )
    expected = skewed.withColumn(
        "so_far", F.sum("id").over(reference_window(keys))
    ).withColumn("total", F.sum("id").over(Window.partitionBy(*keys)))
    assert_rows_equal(actual, expected)


def test_with_lag_matches_native_lag(skewed, tiny_chunks):
    actual = ordered.with_lag(
        skewed, ["key"], get_value_sort_keys(), col("value"), "before"
    )
    assert_rows_equal(
        actual,
        skewed.withColumn("before", lag("value").over(reference_window(["key"]))),
    )


@pytest.mark.parametrize("before, after", [(11, 0), (2, 3)])
def test_with_bounded_window_matches_native_sliding_frame(
    skewed, tiny_chunks, before, after
):
    def moving_sum(window):
        return {"moving": F.sum("value").over(window.rowsBetween(-before, after))}

    numbered_df = ordered.with_row_number(skewed, ["key"], get_value_sort_keys(), "n")
    actual = ordered.with_bounded_window(
        numbered_df, ["key"], "n", moving_sum, before, after
    ).drop("n")
    assert_rows_equal(actual, skewed.withColumns(moving_sum(reference_window(["key"]))))


def test_hot_key_is_split_into_small_chunks(skewed, tiny_chunks):
    chunks = ordered.partition_into_chunks(
        skewed, ["key"], get_value_sort_keys()
    ).groupBy("key", ordered.CHUNK)
    assert chunks.count().agg(F.max("count")).first()[0] < 75


def test_row_numbers_stay_exact_when_chunk_boundary_limit_is_reached(
    skewed, tiny_chunks, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_CUTS", 12)
    actual = ordered.with_row_number(skewed, ["key"], get_value_sort_keys(), "n")
    assert_rows_equal(
        actual, skewed.withColumn("n", row_number().over(reference_window(["key"])))
    )


def test_last_per_key_returns_entire_latest_row(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, None),
        (None, None, "lowest"),
        (None, 0, "highest"),
    ]
    df = spark.createDataFrame(versions, "key string, at int, note string")
    latest_df = rows.last_per_key(df, ["key"], ["at"], count("*").alias("n"))
    assert_rows_equal(latest_df, [("a", 2, None, 2), (None, 0, "highest", 2)])


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint to int"):
        skew_join(spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"])


def test_fingerprint_ignores_order_but_not_content(skewed):
    assert rows.compute_fingerprint(skewed) == rows.compute_fingerprint(
        skewed.repartition(3, "value")
    )
    assert rows.compute_fingerprint(skewed) != rows.compute_fingerprint(
        skewed.fillna(0)
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1500, n) for n in range(1000, 1300))]
    edges += [
        (2001, 2002),
        (2002, 2003),
        (2003, 2001),
        (2003, 2001),
        (7777, 7777),
        (None, 5),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 1000) for n in [*range(1001, 1300), 1500]
    ]
    assert_rows_equal(actual, [*expected, (2002, 2001), (2003, 2001)])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_suggest_spellings_matches_brute_force_search(spark):
    rng = random.Random(3)
    alphabet = "abAé \U0001d538"
    known_names = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(30)] * 3
    }
    query_names = set()
    for name in sorted(known_names) * 4:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        query_names.add(name)

    def find_nearest(name):
        normalized = name.strip(" ").lower()
        distance, match = min(
            (edit_distance(normalized, k.strip(" ").lower()), k) for k in known_names
        )
        return (match, distance) if distance <= 2 else (None, None)

    schema = "scope int, name string"
    actual = suggest_spellings(
        spark.createDataFrame([*((1, name) for name in query_names), (2, "a")], schema),
        spark.createDataFrame([(1, name) for name in known_names], schema),
        ["scope"],
    )
    assert_rows_equal(
        actual,
        [
            *((1, name, *find_nearest(name)) for name in query_names),
            (2, "a", None, None),
        ],
    )


def test_suggest_spellings_does_not_truncate_long_names(spark):
    stem = "abcdefg" * 400
    query_df = spark.createDataFrame([(f"x{stem}y",), (f"{stem}xyz",)], "name string")
    actual = suggest_spellings(
        query_df, spark.createDataFrame([(stem,)], "name string"), []
    )
    assert to_sorted_tuples(actual, "distance") == [(None,), (2,)]
