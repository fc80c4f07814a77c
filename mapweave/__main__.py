"""CLI entry point for ``python -m mapweave`` and ``spark-submit``."""

from mapweave.cli import main

if __name__ == "__main__":
    main()
