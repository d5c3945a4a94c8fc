"""CLI entry point: ``python -m tallyhouse.llm corpus <command> <folder> [options]``."""

from tallyhouse.cli import main
from tallyhouse.llm import queries

if __name__ == "__main__":
    main(areas={"corpus": [queries]})
