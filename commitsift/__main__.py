"""CLI entry point for ``python -m commitsift`` and ``spark-submit``."""

from commitsift.cli import main

main()
