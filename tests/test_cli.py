"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from assaylens import cli, storage
from tests import example
from tests.support import to_sorted_tuples, write_tables


def test_query_accepts_parameters_and_saves_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            "qc_summary",
            data_dir,
            "--assay",
            "CSF",
            "--min-count",
            "15",
            "--save",
            output_dir,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(output_dir), "assay", "n", "cv_pct") == [
        ("CSF", 20, 3)
    ]


def test_outlier_limit_applies_to_performance_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, **example.TABLES)
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            "performance_table",
            data_dir,
            "--assay",
            "Plasma",
            "--limit",
            "10",
            "--save",
            output_dir,
        ]
    )
    biases = dict(
        to_sorted_tuples(spark.read.parquet(output_dir), "measurand", "bias_pct")
    )
    assert (biases["Phe"], biases["Met"]) == (4, None)


def test_lot_sheet_pivots_lots_without_rounding_or_totals(spark, tmp_path):
    mappings = [{"measurand": "m", "qc_name": "C"}, {"measurand": "unmeasured"}]
    data_dir = write_tables(tmp_path, mappings=mappings, qc_report=[{"mean": 123.456}])
    cli.main(["lot_sheet", data_dir, "A", "--save", str(tmp_path / "saved")])
    sheet_df = spark.read.parquet(str(tmp_path / "saved"))
    assert sheet_df.columns == [
        "measurand",
        "I__L__n",
        "I__L__mean",
        "I__L__uom",
        "I__L__cv_pct",
    ]
    assert to_sorted_tuples(sheet_df) == [
        ("m", 20, 123.456, 5, 4.05),
        ("unmeasured", *[None] * 4),
    ]


def test_command_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    existing_df = storage.materialize(spark.range(3))
    checkpoint_dir = Path(storage.locate(spark.sparkContext.getCheckpointDir())[1])
    paths_before = set(checkpoint_dir.iterdir())
    cli.main(["assay_coverage", write_tables(tmp_path, **example.TABLES)])
    assert set(checkpoint_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_nulls_are_displayed_as_blanks(spark, tmp_path, capsys):
    cli.main(["measurand_catalog", write_tables(tmp_path, **example.TABLES)])
    stdout = capsys.readouterr().out
    assert "Phe/Tyr" in stdout and "NULL" not in stdout


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"review", *cli.collect_queries()} <= set(capsys.readouterr().out.split())
