"""Helpers for building small test tables and comparing results."""

import contextlib
import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylens.schemas import TABLE_SCHEMAS


def timestamp_at_day(n, **timedelta_kwargs):
    """Return the UTC timestamp `n` days after 2023-01-01, plus any extra offset."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=n, **timedelta_kwargs)


_DEFAULTS = {
    "mappings": {
        "assay": "A",
        "is_ratio": False,
        "range_lower": 0,
        "range_upper": 9999999,
    },
    "qc_report": {
        "qc_name": "C",
        "instrument": "I",
        "lot": "L",
        "n": 20,
        "mean": 100,
        "uom": 5,
        "period_end": date(2022, 12, 31),
    },
    "eqa_results": {
        "scheme": "S",
        "eqa_analyte": "X",
        "target_raw": "100",
        "tested_at": timestamp_at_day(0),
    },
    "eqa_exclusions": {"scheme": "S", "eqa_analyte": "X"},
    "analyte_scrape": {
        "stat_name": "Standard Uncertainty",
        "scheme": "S",
        "eqa_analyte": "X",
    },
    "targets": {"assay": "A", "issued_on": date(2021, 1, 1)},
    "report_requests": {},
    "report_templates": {},
    "inbox_files": {},
}


def make_arrow_table(name, rows):
    """Build an input table from dicts, with sequential IDs and defaults for omitted columns."""
    id_columns = (
        "mapping_id",
        "result_id",
        "target_id",
        "request_id",
        "template_id",
        "row_no",
    )
    defaults = {
        "source_file": "file",
        "received_at": timestamp_at_day(0),
        **_DEFAULTS[name],
    }
    records = [
        {**dict.fromkeys(id_columns, i), **defaults, **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark, name, rows=()):
    """Build an input table with `make_arrow_table` and return it as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **rows):
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_results_with_bias(biases, **overrides):
    """Build one `eqa_results` row per bias, with sequential specimens on consecutive days."""
    return [
        {
            "specimen": f"{i:04d}",
            "result_raw": f"{100 + bias:.1f}",
            "tested_at": timestamp_at_day(i),
            "received_at": timestamp_at_day(i + 1),
            **overrides,
        }
        for i, bias in enumerate(biases)
    ]


def connect_duckdb(folder):
    """Connect to DuckDB with a view per table in `folder`. Queries fail rather than spill."""
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_sql(folder, sql):
    """Run DuckDB SQL against the tables in `folder` and return an Arrow table."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.7g}")
    return (0, 0) if value is None else (1, value)


def to_sorted_tuples(rows, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def _is_close(actual, expected):
    if isinstance(expected, tuple | list) and isinstance(actual, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual, expected):
    """Assert that a table matches tuples or another table, in any order and within 1e-9."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = to_sorted_tuples(expected)
    actual, expected = to_sorted_tuples(actual), sorted(expected, key=_sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_queries_concurrently(request, run_query):
    """Run `run_query(query)` for each selected test using the fixture and return futures by query.

    Queries on tiny tables mostly wait for Spark to plan and schedule, so several can run at once.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopping(owner, name, after_calls=0):
    """Patch `owner.name` to crash after `after_calls` calls and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, crash_or_delegate)
        yield
