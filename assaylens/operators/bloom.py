"""A size-bounded Bloom filter, built and probed using only built-in Spark functions.

Each key sets six bits of one 64-bit word (Putze, Sanders and Singler, 2007), so a probe is one hash
and one array access in generated code. The filter is sent to the tasks as a scalar subquery.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from assaylens.storage import materialize

# Session config for the maximum filter size in bytes. The default is enough for eight million
# keys. Beyond that, the false positive rate rises, but there are never false negatives.
BLOOM_BYTES_SETTING = "spark.assaylens.bloomFilterBytes"
_DEFAULT_BYTES = 16 * 2**20

# This load factor gives a false positive rate of about 1 in 250.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_WORDS_PER_PAGE = 4096


def _word_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask, using six hash bits per mask bit and the rest for the index."""
    one = lit(1).cast("long")
    offsets = (shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY))
    bits = [call_function("shiftleft", one, offset.cast("int")) for offset in offsets]
    word_idx = (shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words).cast("int")
    return word_idx, functools.reduce(lambda a, b: a.bitwiseOR(b), bits)


def _collect_sorted(sort_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(sort_col, value_col)))[value_col]


def _bloom_might_contain(
    table: DataFrame, build_hash: Column, probe_hash: Column
) -> Column:
    """Build a Bloom filter on `build_hash` over `table` and test `probe_hash` against it."""
    spark = table.sparkSession
    max_words = int(spark.conf.get(BLOOM_BYTES_SETTING, str(_DEFAULT_BYTES))) // 8
    n_words = min(table.count() // _KEYS_PER_WORD + 1, max_words)
    word_idx, mask = _word_and_mask(build_hash, n_words)
    words = (
        table.select(word_idx.alias("word"), mask.alias("bits"))
        .union(spark.range(n_words).select("id", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _WORDS_PER_PAGE).alias("page"))
        .agg(_collect_sorted("word", "bits").alias("words"))
        .agg(flatten(_collect_sorted("page", "words")).alias("words"))
    )
    word_idx, mask = _word_and_mask(probe_hash, n_words)
    return mask.bitwiseAND(bitwise_not(materialize(words).scalar()[word_idx])) == 0


def might_occur_in(table: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all rows whose `keys` occur in `table`, plus a few false positives.

    The predicate is never null. The keys must have the same types on both sides. Runs Spark jobs.
    """
    return _bloom_might_contain(table, xxhash64(*keys), xxhash64(*keys))


def might_be_duplicate(
    rows: DataFrame, keys: Sequence[str], across: str | None = None
) -> Column:
    """Return a predicate matching all `rows` with duplicate `keys`, plus a few false positives.

    With `across`, a key must occur with at least two distinct values of that column. Only the key
    hashes are shuffled. The predicate is never null and is the same for equal keys. Runs Spark jobs.
    """
    key_hash = xxhash64(*keys)
    is_duplicate = count("*") > 1 if across is None else F.min(across) < F.max(across)
    duplicates = (
        rows.groupBy(key_hash.alias("hash"))
        .agg(is_duplicate.alias("repeats"))
        .filter("repeats")
    )
    return _bloom_might_contain(
        materialize(duplicates.select("hash")), col("hash"), key_hash
    )
