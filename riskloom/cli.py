"""Run a job on a directory of tables and show the first rows of its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.config import RunConfig
from riskloom.plans import (
    calibration,
    evaluation,
    explanation,
    exploration,
    features,
    loading,
    preparation,
    quality,
    runs,
    scoring,
    splits,
    training,
)
from riskloom.session import build_session
from riskloom.streaming import decisions, intake, monitoring
from riskloom.streaming.feeds import Pace

_JOB_MODULES = (
    *(
        loading,
        quality,
        exploration,
        features,
        preparation,
        splits,
        training,
        calibration,
    ),
    *(evaluation, explanation, scoring, runs, intake, decisions, monitoring),
)

# Maps each supported job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "data_dir": ("--data", {"help": "the folder of input tables"}),
    "out_dir": (
        "--out",
        {"help": "the folder of stored tables, models and stream progress"},
    ),
    "config": (
        "--config",
        {"type": RunConfig.from_file, "help": "a TOML or JSON settings file"},
    ),
    "skip_training": (
        "--skip-training",
        {"action": "store_true", "help": "reuse a saved model"},
    ),
    "input_path": ("--input", {"help": "a table or CSV files to read"}),
    "output_path": ("--output", {"help": "a new folder for the decisions as CSV"}),
    "history": ("--history", {"nargs": "*", "help": "the sources of history features"}),
    "feeds": ("--feeds", {"nargs": "+", "help": "the history feeds to load"}),
    "single_line": (
        "--single-line",
        {"nargs": "+", "help": "feeds without line breaks in fields"},
    ),
    "bundle_path": ("--bundle", {"help": "a table of exported model bundles"}),
    "model_path": ("--model", {"help": "a SentencePiece model file"}),
    "threshold": (
        "--threshold",
        {"type": float, "help": "the probability from which to flag"},
    ),
    "seed": ("--seed", {"type": int, "help": "the seed of the shuffle"}),
    "pace": (
        "--every",
        {
            "type": lambda every: Pace(every=every),
            "help": "keep running, as in '1 minute'",
        },
    ),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose parameters start with ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    program: str = "riskloom", modules: Sequence[ModuleType] = _JOB_MODULES
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                option, kwargs = _OPTIONS[parameter.name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    option, dest=parameter.name, required=required, **kwargs
                )
        subparser.add_argument(
            "--save", default=None, help="a new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--show", default=20, type=int, help="how many rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = vars((parser or build_parser()).parse_args(argv))
    job, save_path, n_rows = (args.pop(name) for name in ("job", "save", "show"))
    spark = build_session()
    result = job(spark, **args)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(n_rows, truncate=60)


if __name__ == "__main__":
    main()
