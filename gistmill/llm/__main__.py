"""Lets ``python -m gistmill.llm`` run a ready-made corpus query."""

import sys

from gistmill.llm import queries
from gistmill.queries.cli import main

if __name__ == "__main__":
    sys.exit(main(modules=[queries], program="python -m gistmill.llm"))
