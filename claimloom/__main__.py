"""CLI entry point for ``python -m claimloom`` and ``spark-submit``."""

from claimloom.cli import main

main()
