"""CLI entry point for ``python -m tickerlake`` and spark-submit."""

from tickerlake.cli import main

if __name__ == "__main__":
    main()
