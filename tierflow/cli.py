"""Command-line entry point for schedulers: `python -m tierflow --job JOB --task TASK ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from tierflow.errors import TierflowError
from tierflow.runtime.session import build_session
from tierflow.spec import FeedSpec
from tierflow.tasks.registry import JOBS, find_task
from tierflow.tasks.request import TaskRequest

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per `TaskRequest` field and help text listing all tasks."""
    task_help = "\n\n".join(
        "\n".join(
            f"  {f'{job} {name}':21}{task.__doc__}" for name, task in tasks.items()
        )
        for job, tasks in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tierflow",
        description=f"{TaskRequest.__doc__}\n\njobs and their tasks:\n{task_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
        allow_abbrev=False,
    )
    for field in fields(TaskRequest):
        parser.add_argument(f"--{field.name}", **field.metadata)
    parser.add_argument(
        "--log_level", type=log_level, default="INFO", help="a name or a number"
    )
    return parser


def log_level(text: str) -> int:
    """Parse a logging level from its name or numeric value."""
    return logging.getLevelNamesMapping().get(text.upper()) or int(text)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested task and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        request = _parse_request(argv)
        task = find_task(request)
        report = task(build_session(f"tierflow {request.job} {request.task}"), request)
    except (TierflowError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    log.info(
        "Finished %s %s: %s",
        request.job,
        request.task,
        "done" if report is None else report,
    )
    return 0


def _parse_request(argv: Sequence[str] | None) -> TaskRequest:
    # Schedulers add their own flags, so warn about unknown arguments instead of failing.
    parsed_args, unknown_args = build_parser().parse_known_args(argv)
    arguments = vars(parsed_args)
    logging.getLogger(__package__).setLevel(arguments.pop("log_level"))
    if unknown_args:
        log.warning("Ignoring unknown arguments: %s", " ".join(unknown_args))
    if "spec" in arguments:
        arguments["spec"] = FeedSpec.from_json(
            Path(arguments["spec"]).read_text(encoding="utf-8")
        )
    return TaskRequest(**arguments)
