"""Entry point for ``python -m martloom.llm`` and for spark-submit."""

from martloom.cli import build_parser, main
from martloom.llm.commands import JOBS

if __name__ == "__main__":
    main(parser=build_parser("martloom.llm", JOBS, {}))
