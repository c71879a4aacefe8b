"""CLI entry point for `python -m peerlake` and `spark-submit`."""

from peerlake.cli import main

main()
