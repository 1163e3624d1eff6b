"""CLI entry point for ``python -m kgrank`` and ``spark-submit``."""

from kgrank.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
