"""Entry point for ``python -m plaudit.llm`` and for spark-submit."""

from plaudit.llm.cli import main

if __name__ == "__main__":
    main()
