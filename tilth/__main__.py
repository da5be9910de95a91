"""Entry point for ``python -m tilth``."""

from tilth.cli import main

main()
