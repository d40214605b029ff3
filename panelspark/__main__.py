"""Entry point for ``python -m panelspark`` and spark-submit."""

from panelspark.cli import main

main()
