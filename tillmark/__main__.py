"""Entry point for ``python -m tillmark``."""

from tillmark.cli import main

main()
