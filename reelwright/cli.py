"""Run a job by name: ``python -m reelwright JOB --data DIR [--output DIR] [job options]``."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import Any

from reelwright.jobs import TOPICS
from reelwright.session import build_session
from reelwright.sources.csv_tables import write_csv

JobsByTopic = Mapping[str, Sequence[Callable]]

# Options whose value is a Python object, given as ``package.module:name``.
_OBJECT_OPTIONS = ("client", "learner")


def main(argv: Sequence[str] | None = None, topics: JobsByTopic = TOPICS) -> None:
    options = vars(_build_parser(topics).parse_args(argv))
    job, data_dir, master = (options.pop(key) for key in ("job", "data", "master"))
    parquet_path = options.pop("to_parquet")
    csv_path = options.pop("to_csv")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)

    result = job(build_session(master), data_dir, **options)
    if parquet_path:
        result.write.parquet(parquet_path)
    elif csv_path:
        write_csv(result.write, csv_path)
    else:
        result.show()


def _build_parser(topics: JobsByTopic) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    job_list = _format_job_list(topics)
    parser = argparse.ArgumentParser(
        "reelwright", description=__doc__, epilog=job_list, formatter_class=formatter
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in chain.from_iterable(topics.values()):
        command = commands.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=formatter
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data",
            default=".",
            help="folder of the input tables (default: the current one)",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        destination = command.add_mutually_exclusive_group()
        destination.add_argument(
            "--to-parquet",
            metavar="DIR",
            help="write the result to a new folder, not the screen",
        )
        destination.add_argument(
            "--to-csv", metavar="DIR", help="the same as CSV, for results without lists"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "output_dir":
                command.add_argument(
                    "--output",
                    dest="output_dir",
                    required=True,
                    help="the job's output folder",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                parse_fn, help_text = _infer_option_parser(parameter)
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag,
                    type=parse_fn,
                    default=argparse.SUPPRESS,
                    required=required,
                    help=help_text,
                )
    return parser


def _infer_option_parser(
    parameter: inspect.Parameter,
) -> tuple[Callable[[str], Any], str | None]:
    """Return an option's parsing function and help text, inferred from its name and default value."""
    default = parameter.default
    if parameter.name in _OBJECT_OPTIONS:
        return pkgutil.resolve_name, "a Python object, as package.module:name"
    if dataclasses.is_dataclass(default):
        return (
            lambda text: dataclasses.replace(default, **json.loads(text)),
            f"changes to {json.dumps(vars(default))}",
        )
    if isinstance(default, Mapping | int | float):
        return json.loads, f"default: {json.dumps(default)}"
    return str, default and f"default: {default}"


def _format_job_list(topics: JobsByTopic) -> str:
    lines = []
    for topic, jobs in topics.items():
        lines += [
            "",
            f"{topic}:",
            *(
                f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)
