"""Entry point for ``python -m staywatch`` and spark-submit."""

from staywatch.cli import main

main()
