"""Entry point for ``python -m topicsieve.llm`` and spark-submit."""

from topicsieve.llm.cli import main

main()
