"""CLI entry point for ``python -m storetrail`` and ``spark-submit``."""

from storetrail.cli import main

if __name__ == "__main__":
    main()
