"""CLI entry point for `python -m arbordex` and spark-submit."""

from arbordex.cli import main

main()
