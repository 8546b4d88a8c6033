"""Command-line entry point: ``python -m crystalyard <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime, timezone

from crystalyard.functions.paths import ARTIFACT_FILES
from crystalyard.functions.tsv import QUOTE_AWARE_PARSER, Property
from crystalyard.jobs import discover_jobs
from crystalyard.plans.harvests import Command
from crystalyard.session import build_session
from crystalyard.streaming.runner import Pace


def _property(text: str) -> Property:
    return Property(*text.split(":", 1))


def _command(text: str) -> Command:
    options = json.loads(text)
    if "wanted" in options:
        options["wanted"] = list(map(_property, options["wanted"]))
    return Command(**options)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# argparse settings for the jobs' keyword arguments, keyed by parameter name.
_OPTIONS = {
    "workspace": {"help": "the folder for saved state and output"},
    "base_folder": {"help": "the folder that holds the run's own folder"},
    "anions": {"nargs": "+", "help": "such as O-2 S-2"},
    "element_counts": {"nargs": "+", "type": int, "help": "such as 3 4"},
    "ids": {"nargs": "+", "help": "entry IDs"},
    "formulas": {"nargs": "+", "help": "reduced formulas, such as SrTiO3"},
    "csv_files": {
        "nargs": "+",
        "help": "datasets as CSV files or folders, oldest first",
    },
    "kinds": {"nargs": "+", "choices": list(ARTIFACT_FILES)},
    "wanted": {
        "nargs": "+",
        "type": _property,
        "help": "such as SpaceGroup CellVolume:double",
    },
    "image_overrides": {
        "help": 'image parameters as a JSON object, such as {"width": 600}'
    },
    "xy_overrides": {"help": "parameters of XY exports as a JSON object"},
    "commands": {
        "nargs": "+",
        "type": _command,
        "help": "JSON objects with the options of full_harvest",
    },
    "size": {"type": int, "help": "the number of IDs"},
    "k": {"type": int, "help": "the number of clusters or matches"},
    "min_share": {
        "type": float,
        "help": "the share of all rows that makes a value frequent",
    },
    "held_out_suffix": {"help": "IDs that end in it are kept out of training"},
    "last_month": {
        "type": date.fromisoformat,
        "help": "a day of the last month to harvest",
    },
    "training_end": {
        "type": _instant,
        "help": "an ISO time, in UTC unless it says otherwise",
    },
    "scanner": {
        "dest": "scanner",
        "action": "store_const",
        "const": QUOTE_AWARE_PARSER,
        "help": "read tabs and line breaks within the quotes of a property as data",
    },
    "tables": {"nargs": "+", "help": "the tables of search answers to read"},
    "length_limit": {
        "type": float,
        "help": "the share by which cell lengths may differ",
    },
    "angle_limit": {
        "type": float,
        "help": "the degrees by which cell angles may differ",
    },
    "batch_until": {
        "type": _instant,
        "help": "an ISO time, in UTC unless it says otherwise",
    },
    "withdraw_unlisted": {
        "action": "store_true",
        "help": "remove the entries that the catalog lacks",
    },
    "save_work": {
        "action": "store_true",
        "help": "save a large work list instead of computing it twice",
    },
    "batch_bytes": {
        "type": int,
        "help": "the most that a stream batch reads from a table",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for the job's keyword arguments."""
    parser = argparse.ArgumentParser(prog="crystalyard", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the input folder")
        subparser.add_argument(
            "--result",
            help="a new folder to save the result to, as Parquet; otherwise its first rows are shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name == "pace":
                subparser.add_argument(
                    "--interval",
                    help="keep running, with a batch every '5 minutes' or so",
                )
                subparser.add_argument(
                    "--max-bytes",
                    type=int,
                    help="the most that a batch reads from a table",
                )
            elif param.name == "scanner":
                subparser.add_argument("--quote-aware", **_OPTIONS["scanner"])
            else:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag, required=param.default is param.empty, **_OPTIONS[param.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("result", None)
    if trigger_options := {
        key: options.pop(key) for key in ("interval", "max_bytes") if key in options
    }:
        options["pace"] = Pace(**trigger_options)
    result_df = job(build_session(f"crystalyard {job.__name__}"), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
