"""CLI entry point for ``python -m sirena`` and ``spark-submit``."""

from sirena.cli import main

if __name__ == "__main__":
    main()
