"""Entry point for ``python -m martloom`` and for spark-submit."""

from martloom.cli import main

if __name__ == "__main__":
    main()
