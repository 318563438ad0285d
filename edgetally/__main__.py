"""CLI entry point for ``python -m edgetally`` and ``spark-submit``."""

from edgetally.cli import run

if __name__ == "__main__":
    run()
