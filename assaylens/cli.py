"""Command line: review a folder of delivered files, or run any query over a folder of tables."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from assaylens.jobs.review import run_review
from assaylens.operators.rows import format_for_display
from assaylens.plans.lot_sheets import lot_sheet
from assaylens.plans.qc import MIN_COUNT
from assaylens.queries import (
    bias,
    data_quality,
    grading,
    imprecision,
    inputs,
    learning,
    loading,
    monitoring,
    publishing,
)
from assaylens.session import build_session
from assaylens.sources.tables import LabTables
from assaylens.storage import scratch_cleared

_QUERY_MODULES = (
    grading,
    imprecision,
    bias,
    data_quality,
    loading,
    publishing,
    monitoring,
    learning,
)

# Job parameters exposed as command-line arguments, with their type and help text.
_PARAMETERS = {
    "data_dir": (str, "folder of Parquet tables"),
    "inbox": (str, "folder of delivered files"),
    "output": (
        str,
        "folder for the files and stored tables, which are otherwise not kept",
    ),
    "exclusions": (str, "Parquet table of specimens to set aside"),
    "min_count": (int, "fewest points that a lot must have"),
    "limit": (
        float,
        "drop results that are this many percent or more off their target",
    ),
    "assay": (str, "only this assay"),
    "scheme": (str, "only this scheme"),
    "analyte": (str, "only this analyte"),
    "year": (int, "redo only this year"),
    "period_end": (
        date.fromisoformat,
        "last day that the delivered lots cover, as YYYY-MM-DD",
    ),
    "template": (str, "Word template with merge fields"),
    "tokenizers": (str, "folder of tokenizer files"),
}

Commands = Mapping[str, Callable[..., DataFrame]]


def collect_queries(modules: Sequence[ModuleType] = _QUERY_MODULES) -> Commands:
    """Return the public query functions defined in `modules`, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _lot_sheet(
    spark: SparkSession, data_dir: str, assay: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Pivot one assay's lots into columns, without rounding or overall metrics."""
    tables = LabTables(spark, data_dir)
    lots = inputs.lots(tables, assay)
    return lot_sheet(lots, tables.mappings, assay, min_count, for_report=False)


def _build_parser(jobs: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assaylens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _PARAMETERS:
                arg_type, help_text = _PARAMETERS[parameter.name]
                required = parameter.default is parameter.empty
                flag = (
                    parameter.name
                    if required
                    else f"--{parameter.name.replace('_', '-')}"
                )
                subparser.add_argument(
                    flag, type=arg_type, help=help_text, default=argparse.SUPPRESS
                )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def run_command(jobs: Commands, argv: Sequence[str] | None = None) -> None:
    """Run the job selected by `argv`, then save its result or show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    spark = build_session()
    if "exclusions" in options:
        options["exclusions"] = spark.read.parquet(options["exclusions"])
    with scratch_cleared():
        result = job(spark, **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            format_for_display(result).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the assaylens command-line interface."""
    run_command(
        {"review": run_review, "lot_sheet": _lot_sheet, **collect_queries()}, argv
    )
