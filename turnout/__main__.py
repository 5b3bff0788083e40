"""Entry point for ``python -m turnout`` and ``spark-submit``."""

from turnout.cli import main

main()
