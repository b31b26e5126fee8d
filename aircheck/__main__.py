"""CLI entry point for ``python -m aircheck`` and ``spark-submit``."""

from aircheck.cli import main

main()
