"""Run a job from the command line: ``python -m clipwatch <job> --data <folder> --out <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from clipwatch.jobs import discover_jobs
from clipwatch.session import build_session
from clipwatch.sources.inputs import SCHEMAS, input_table_paths
from clipwatch.sources.tables import write_table


def _parse_input_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION, where NAME is one of {', '.join(SCHEMAS)}"
        )
    return name, location


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common CLI options, plus one option for each of the job's keyword parameters."""
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder that holds the inputs as <name>.parquet",
    )
    parser.add_argument(
        "--input",
        metavar="NAME=LOCATION",
        type=_parse_input_location,
        action="append",
        default=[],
        help="read one input from a Parquet table or from a folder of WAV, YAML or CSV files",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the returned rows as Parquet instead of showing a few",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is False:
            parser.add_argument(flag, action="store_true")
        elif default is None:
            parser.add_argument(flag)
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="clipwatch", description="Find known clips in recorded and live audio."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    jobs = discover_jobs()
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    options = vars(parser.parse_args(argv))
    job, data_dir, inputs, save_path = (
        options.pop(name) for name in ("job", "data", "input", "save")
    )
    result_df = jobs[job](
        build_session(),
        (input_table_paths(data_dir) if data_dir else {}) | dict(inputs),
        **options,
    )
    if save_path:
        write_table(result_df, save_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
