"""Run a corpus job on a directory of tables: ``python -m riskloom.llm JOB --data FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom import cli
from riskloom.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, cli.build_parser("riskloom.llm", [jobs]))


if __name__ == "__main__":
    main()
