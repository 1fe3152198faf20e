"""Parquet table store with atomic multi-table commits.

Every write goes to a new folder (a part). A small numbered JSON manifest, committed last, lists
the parts of each table, so a job that fails midway leaves the previous revision readable. Upserts
are merge-on-read: only changed rows are written, and reads filter out the superseded rows. Files
are never deleted. A store supports one writer at a time.

A table that a stream looks up in every micro-batch can be clustered by a column with few distinct
values per batch. Key lookups then read only the matching buckets and filter the stored rows
map-side, so a small batch does not cause a shuffle of the full history.
"""

import bisect
import contextlib
import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from assaylens import storage
from assaylens.operators.bloom import might_be_duplicate
from assaylens.operators.joins import (
    join_nulls_alike,
    prevent_broadcast,
    skew_join,
    will_be_broadcast,
)
from assaylens.operators.rows import any_null, union_by_name

# Tiered compaction: this many parts of one generation are compacted into one part of the next.
# This keeps the part count low in long-running streams while rewriting each row only a few times.
FOLD_AFTER = 16

N_BUCKETS = 32
_BUCKET_COLUMN = "cluster_bucket"


def compute_bucket_id(value: Column | str, n_buckets: int = N_BUCKETS) -> Column:
    """Return the ID of the hash bucket for `value`."""
    return pmod(xxhash64(value), lit(n_buckets)).cast("int")


def _newest(rows: DataFrame, keys: Sequence[str], narrowed: bool) -> DataFrame:
    """Return each key's rows from the latest `_part` that contains the key.

    Broadcasting the changed keys only pays off against a full table, so it is disabled when
    `rows` is already filtered (`narrowed`).
    """
    changes = rows.filter(col("_part") > 0)
    latest_parts = prevent_broadcast(
        changes.groupBy(*keys).agg(F.max("_part").alias("_newest")), narrowed
    )
    return skew_join(rows, latest_parts, keys, "left").filter(
        col("_part") == zeroifnull("_newest")
    )


class MergedKeyRange(NamedTuple):
    """A key conflict predicate from `might_clash` and all table rows matching it after the merge."""

    contested: Column
    rows: DataFrame


class Snapshot:
    """A point-in-time view of a store's tables.

    `marks` holds small progress metadata, such as the last batch applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._number = self._latest_number()
        state = (
            json.loads(storage.read_bytes(self._listing(self._number)))
            if self._number
            else {}
        )
        self._tables = state.get("tables", {})
        self.marks = state.get("marks", {})

    def _listing(self, revision_number: int) -> str:
        return f"{self._folder}/_revisions/{revision_number:010d}.json"

    def _is_free(self, revision_number: int) -> bool:
        return storage.file_size(self._listing(revision_number)) is None

    def _latest_number(self) -> int:
        """Find the latest revision number by exponential search, avoiding a directory listing.

        Relies on revisions being numbered consecutively from 1.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=self._is_free)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in `matching`, a DataFrame of key columns.

        `matching` should be materialized, so that Spark knows its size and can broadcast it.
        """
        return self._read(name, self._tables[name]["parts"], matching)

    def read_written(self, name: str) -> DataFrame:
        """Scan a table without deduplicating, so the result may include superseded rows."""
        return self._scan(name, self._tables[name]["parts"]).drop(
            "_part", _BUCKET_COLUMN
        )

    def read_contested(self, name: str, conflict_predicate: Column) -> DataFrame:
        """Read the current rows whose keys match a predicate from `might_clash`."""
        table = self._tables[name]
        rows = self._scan(name, table["parts"]).filter(conflict_predicate)
        if table["keys"] and len(table["parts"]) > 1:
            rows = _newest(rows, table["keys"], narrowed=True)
        return rows.drop("_part", "_newest", _BUCKET_COLUMN)

    def read_merged(self, name: str, last_merge: MergedKeyRange | None) -> DataFrame:
        """Return the same rows as `read` in a single scan by reusing the result of `last_merge`.

        Only rows matching its conflict predicate can be superseded, so the rest are read as is.
        """
        if last_merge is None or len(self._tables[name]["parts"]) == 1:
            return self.read(name)
        return union_by_name(
            [self.read_written(name).filter(~last_merge.contested), last_merge.rows]
        )

    def might_clash(self, name: str, rows: DataFrame, keys: Sequence[str]) -> Column:
        """Build a predicate for `keys` that may be duplicated across `rows` and the table combined.

        Non-matching `rows` have new, unique keys and can be merged without a shuffle. If `rows` is
        small enough to broadcast, the predicate is always true and the table is not read.
        """
        key_dfs = [rows.select(*keys)]
        if will_be_broadcast(rows, keys):
            return lit(True)
        if name in self:
            key_dfs.append(self.read_written(name).select(*keys))
        return might_be_duplicate(union_by_name(key_dfs), keys)

    def _scan(self, name: str, parts: Sequence[dict]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return union_by_name(
            reader.parquet(f"{self._folder}/{part['folder']}").withColumn(
                "_part", lit(part_index)
            )
            for part_index, part in enumerate(parts)
        )

    def _in_buckets_of(
        self, name: str, rows: DataFrame, matching: DataFrame
    ) -> DataFrame:
        """Prune a clustered table scan to the buckets that may contain the `matching` keys."""
        cluster = self._tables[name].get("cluster")
        if cluster not in matching.columns or _BUCKET_COLUMN not in rows.columns:
            return rows
        buckets = matching.agg(collect_set(compute_bucket_id(cluster))).first()[0]
        return rows.filter(col(_BUCKET_COLUMN).isin(buckets))

    def _read(
        self, name: str, parts: Sequence[dict], matching: DataFrame | None
    ) -> DataFrame:
        table = self._tables[name]
        keys = table["keys"]
        schema = StructType.fromJson(table["schema"])
        rows = self._scan(name, parts)
        if matching is not None:
            rows = self._in_buckets_of(name, rows, matching)
            rows = join_nulls_alike(
                rows, matching.distinct(), matching.columns, "left_semi"
            )
        if keys and len(parts) > 1:
            if matching is not None or will_be_broadcast(
                self._scan(name, parts[1:]), keys
            ):
                rows = _newest(rows, keys, narrowed=matching is not None)
            else:
                needs_dedup = might_be_duplicate(rows, keys, across="_part") | any_null(
                    *keys
                )
                deduplicated = _newest(rows.filter(needs_dedup), keys, narrowed=True)
                rows = union_by_name([deduplicated, rows.filter(~needs_dedup)])
        return rows.select(*schema.names)


class Revision(Snapshot):
    """An uncommitted snapshot. Reads see its own writes, and each write returns the rows written.

    The first write to a table sets its optional `cluster` column.
    """

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        generation: int = 0,
    ) -> dict:
        if cluster := self._tables[name].get("cluster"):
            rows = rows.withColumn(_BUCKET_COLUMN, compute_bucket_id(cluster)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            partition_by = [*partition_by, _BUCKET_COLUMN]
        folder = f"{name}/{self._number + 1:010d}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self._folder}/{folder}")
        return {"folder": folder, "generation": generation}

    def _add(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str],
        cluster: str | None = None,
    ) -> DataFrame:
        new_table = {"parts": [], "schema": rows.schema.jsonValue(), "cluster": cluster}
        table = self._tables.setdefault(name, new_table)
        table["keys"], parts = list(keys), table["parts"]
        new_part = self._write(name, rows, partition_by)
        parts.append(new_part)
        # The first part usually holds the bulk of the table and is never compacted.
        while len(parts) > FOLD_AFTER:
            recent_parts = parts[-FOLD_AFTER:]
            generation = parts[-1]["generation"]
            if recent_parts[0]["generation"] != generation:
                break
            compacted = self._read(name, recent_parts, None)
            parts[-FOLD_AFTER:] = [
                self._write(name, compacted, partition_by, generation + 1)
            ]
        return self._read(name, [new_part], None)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `rows`."""
        self._tables.pop(name, None)
        return self._add(name, rows, (), partition_by)

    def append(
        self, name: str, rows: DataFrame, cluster: str | None = None
    ) -> DataFrame:
        """Append `rows` to a table that has no key."""
        return self._add(name, rows, (), (), cluster)

    def append_unseen(
        self,
        name: str,
        rows: DataFrame,
        identity: Sequence[str],
        cluster: str | None = None,
        ready: bool = False,
    ) -> DataFrame:
        """Append the distinct `rows` with no null-safe match in the table on the `identity` columns.

        Set `ready` if `rows` is already materialized and deduplicated, to skip both steps.
        """
        distinct_rows = rows if ready else rows.distinct()
        if name not in self:
            return self.append(name, distinct_rows, cluster)
        with (
            contextlib.nullcontext(rows)
            if ready
            else storage.materialized(distinct_rows)
        ) as incoming:
            incoming_keys = incoming.select(*identity)
            if will_be_broadcast(incoming_keys, identity):
                existing = self.read(name, incoming_keys)
            else:
                # Prefiltering with a semi join would shuffle the same rows as the anti join.
                history = self._scan(name, self._tables[name]["parts"])
                existing = prevent_broadcast(
                    self._in_buckets_of(name, history, incoming_keys)
                )
            return self.append(
                name, join_nulls_alike(incoming, existing, identity, "left_anti")
            )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        cluster: str | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with the same non-null `keys`."""
        return self._add(name, rows, keys, partition_by, cluster)

    def with_stored(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Union `rows` with the stored rows that have the same keys, in preparation for a merge."""
        if name not in self:
            return rows
        return union_by_name([rows, self.read(name, rows.select(*keys))])

    def publish(self) -> None:
        """Atomically commit all writes and `marks`."""
        if not self._is_free(self._number + 1):
            raise RuntimeError(f"Another job changed {self._folder} in the meantime")
        state = {"tables": self._tables, "marks": self.marks}
        storage.write_bytes(self._listing(self._number + 1), json.dumps(state).encode())


class Store:
    """A folder of named tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Later revisions do not affect it."""
        return Snapshot(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextlib.contextmanager
    def revise(self) -> Iterator[Revision]:
        """Open a transaction that commits only if the block succeeds."""
        revision = Revision(self.spark, self.folder)
        yield revision
        revision.publish()

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table with `rows`, commit, and return the stored rows."""
        with self.revise() as revision:
            return revision.replace(name, rows, partition_by)
