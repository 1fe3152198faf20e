"""Entry point for `python -m assaylens` and spark-submit."""

from assaylens.cli import main

main()
