"""Command-line interface: ``python -m rxloom JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from rxloom.catalog import JOBS
from rxloom.session import build_session

# argparse settings by parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    float | None: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named on the command line, then preview its result or save it as Parquet."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save_to")
    result = job(build_session(), options.pop("data_dir"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rxloom", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument("data_dir", help="the input's folder, or catalog:DATABASE")
    subparser.add_argument(
        "--save-to", help="write the result as Parquet to this new folder"
    )
    for parameter in inspect.signature(job).parameters.values():
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
        ):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
