"""Command-line interface: ``python -m playledger JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from playledger.catalog import Job, all_jobs
from playledger.rules import Rules
from playledger.runtime import create_session

# Each job exposes only the options that match its parameter names.
_OPTIONS = {
    "output": {
        "help": "where to keep tables, logs and exports; by default they last only for this run"
    },
    "run_id": {
        "help": "a name for this run; starting it again skips the stages it has finished"
    },
    "feed": {
        "help": "take what has arrived in this folder instead of replaying the stored table"
    },
    "strict": {
        "action": "store_true",
        "help": "stop at a malformed upload instead of quarantining it",
    },
    "character": {"help": "report on this character only"},
    "rules": {
        "type": Rules.from_json,
        "help": 'changes to the standard rules, such as {"min_zone_seconds": 60}',
    },
    "new_rules": {
        "type": Rules.from_json,
        "help": "the rules to restate under, given like --rules",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "erase characters whose sessions all began before this time",
    },
    "training_cuts": {"type": int, "help": "how many earlier weeks to learn from"},
    "name": {"help": "the name of the backup"},
    "jdbc_url": {"help": "the database to use"},
    "cut": {
        "type": date.fromisoformat,
        "help": "learn only from what happened before this date (yyyy-mm-dd)",
    },
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="playledger", description="Run a gameplay telemetry job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="the folder that holds the input tables, or where a stage published them",
        )
        subparser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and show or save its result. ``jobs`` defaults to the telemetry jobs."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    save_path = arguments.pop("save")
    result = job(create_session(), **arguments)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
