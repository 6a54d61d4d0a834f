"""CLI entry point for ``python -m stayrate`` and ``spark-submit``."""

from stayrate.cli import main

main()
