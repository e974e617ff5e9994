"""Entry point for ``python -m tabsmith`` and spark-submit."""

from tabsmith.cli import main

main()
