"""CLI entry point for ``python -m plaudit`` and ``spark-submit``."""

from plaudit.cli import main

if __name__ == "__main__":
    main()
