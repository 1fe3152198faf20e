"""Exact duplicates, found with built-in functions alone.

Rows are grouped by a 128-bit hash of their text, and within a hash by the bytes of the text, so a
collision cannot merge different texts. Nothing is normalised, except that null counts as empty.
Of equal texts, the smallest id stays, or the largest if `keep` says so. Any id wins over none.

Long texts are compared to their last byte. Other columns, whatever their names, only break the tie
between rows with the same id and text. No rows give no rows.
"""

import functools
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from assaylens.operators.bloom import might_occur_in
from assaylens.operators.joins import estimate_salt_buckets, salted_join
from assaylens.operators.rows import top_n_per_key
from assaylens.storage import materialize

KeepStrategy = Literal["smallest", "largest"]


def first_128_bits(sha256: Column) -> Column:
    """The content hash, from a text's SHA-256 in hexadecimal."""
    return unhex(substring(sha256, 1, 32))


def _add_text_hashes(
    docs: DataFrame, id_col: str, text_col: str, shorten: Callable[[Column], Column]
) -> DataFrame:
    content = coalesce(text_col, lit("")).cast("binary")
    rows = docs.select(
        col(id_col).alias("id"),
        content.alias("content"),
        sha2(content, 256).alias("sha256"),
        struct("*").alias("row"),
    )
    return rows.withColumn("hash", shorten(col("sha256")))


def _find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy("hash").count().filter("count > 1").select("hash"))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    shorten: Callable[[Column], Column] = first_128_bits,
) -> DataFrame:
    """For every row: its id, `keep_id`, `group_size`, whether it is `kept`, and `text_sha256`.

    A repeated row counts, and is returned, as often as it occurs, with the same verdict each time.
    Only texts whose hash is shared are compared, and a Bloom filter keeps the others out of the
    shuffle. Groups are reduced in every task first, and a large group is salted in the joins.
    """
    winner = {"smallest": F.min, "largest": F.max}[keep]("id")
    rows = _add_text_hashes(docs, id_col, text_col, shorten).drop("row")
    digests = materialize(rows.drop("content"))
    join = functools.partial(
        salted_join, n_parts=estimate_salt_buckets(digests, ["hash"])
    )
    shared = _find_duplicate_hashes(digests)
    rows = rows.filter(might_occur_in(shared, ["hash"]))
    # The shared hashes grow with the corpus, so they are never broadcast.
    shared = shared.hint("shuffle_hash")

    suspects = materialize(join(rows, shared, ["hash"], "left_semi"))
    groups = suspects.groupBy("hash", "content").agg(
        winner.alias("keep_id"), count("*").alias("group_size")
    )
    compared = join(suspects, groups.hint("merge"), ["hash", "content"], "inner")
    alone = join(digests, shared, ["hash"], "left_anti").withColumns(
        {"keep_id": col("id"), "group_size": lit(1)}
    )
    return alone.unionByName(compared.drop("content")).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("sha256").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    shorten: Callable[[Column], Column] = first_128_bits,
) -> DataFrame:
    """The one row of each text that `exact_duplicates` keeps, with all its columns.

    A Bloom filter of the shared hashes lets most rows without a copy stay where they are. The
    others take a single shuffle, to which every task sends only its own best row of a group. `docs`
    is read three times, and must give the same rows each time.
    """
    order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]("id")
    tie_break = xxhash64(to_json(col("row").dropFields(text_col)))
    rows = _add_text_hashes(docs, id_col, text_col, shorten)
    suspect = might_occur_in(_find_duplicate_hashes(rows), ["hash"])
    winners = top_n_per_key(
        rows.filter(suspect), ["hash", "content"], [order, tie_break], 1, "place"
    )
    return rows.filter(~suspect).select("row.*").union(winners.select("row.*"))
