"""CLI entry point for ``python -m termhouse``."""

from termhouse.cli import main

if __name__ == "__main__":
    main()
