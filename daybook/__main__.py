"""CLI entry point for ``python -m daybook`` and ``spark-submit``."""

from daybook.cli import main

if __name__ == "__main__":
    main()
