"""CLI entry point for ``python -m tallyboard`` and ``spark-submit``."""

from tallyboard.cli import main

if __name__ == "__main__":
    main()
