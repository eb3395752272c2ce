"""CLI entry point for ``python -m dockhop`` and ``spark-submit``."""

from dockhop.cli import main

if __name__ == "__main__":
    main()
