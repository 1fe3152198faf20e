"""Tests for which tables are broadcast through the driver when grades are refreshed."""

from assaylens.jobs.performance_store import find_affected_assays
from assaylens.plans.performance import aggregate_review_totals
from assaylens.queries import inputs
from assaylens.sources.tables import LabTables
from tests import example
from tests.support import write_tables


def test_mappings_are_not_broadcast_in_late_row_or_totals_joins(
    spark, tmp_path, capsys
):
    tables = LabTables(spark, write_tables(tmp_path, **example.TABLES))
    find_affected_assays(
        tables.qc_report, tables.eqa_results, tables.mappings
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
    aggregate_review_totals(inputs.load_review_inputs(tables)).explain()
    assert "SortMergeJoin [scheme" in capsys.readouterr().out
