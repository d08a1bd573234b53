"""CLI entry point for ``python -m muster`` and ``spark-submit``."""

from muster.cli import main

if __name__ == "__main__":
    main()
