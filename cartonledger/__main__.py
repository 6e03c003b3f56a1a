"""Command-line entry point for ``python -m cartonledger`` and ``spark-submit``."""

from cartonledger.cli import main

if __name__ == "__main__":
    main()
