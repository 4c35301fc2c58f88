"""Entry point for ``python -m topicsieve`` and spark-submit."""

from topicsieve.cli import main

main()
