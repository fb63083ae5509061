"""CLI entry point for ``python -m tallyworks.llm`` and ``spark-submit``."""

from tallyworks.llm.cli import main

main()
