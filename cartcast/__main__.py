"""Entry point for ``python -m cartcast``."""

from cartcast.cli import main

main()
