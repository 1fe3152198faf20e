"""Command-line entry point for the corpus queries: `python -m assaylens.llm QUERY FOLDER`."""

from assaylens.cli import collect_queries, run_command
from assaylens.llm import queries

run_command(collect_queries([queries]))
