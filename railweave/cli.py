"""Command-line interface: ``python -m railweave JOB --input LOCATION [--output FOLDER]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from railweave.catalog import all_jobs
from railweave.functions.geo import BoundingBox
from railweave.models.forest import ForestSettings
from railweave.session import build_session
from railweave.sources.stop_csv import StopCsv
from railweave.sources.tables import write_table


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run a job, write its result under ``--output`` if set, and show the first rows."""
    jobs = jobs or all_jobs()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name, source, output, n_rows = (
        options.pop(k) for k in ("job", "input", "output", "show")
    )
    columns, *dialect = (
        options.pop(k) for k in ("columns", "missing_words", "splittable")
    )
    if columns or any(dialect):
        source = StopCsv(
            source, dict(column.partition("=")[::2] for column in columns), *dialect
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("railweave").setLevel(logging.INFO)

    job_writes_output = "out_dir" in inspect.signature(jobs[name]).parameters
    if job_writes_output:
        options["out_dir"] = output
    if "box" in options:
        options["box"] = BoundingBox(*options["box"])
    if "trees" in options:
        options["forest"] = ForestSettings(options.pop("trees"), options.pop("depth"))
    try:
        result = jobs[name](build_session(), source, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{error}\n")
    if output and not job_writes_output:
        result = write_table(result, output, name)
    result.show(n_rows, truncate=48)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "railweave", description="Route-network analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--input", required=True, help="folder of tables, table or CSV"
        )
        command.add_argument("--output", help="folder for the results")
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        _add_csv_options(command)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter.name, parameter.default)
    return parser


def _add_csv_options(command: argparse.ArgumentParser) -> None:
    csv = command.add_argument_group("if the input is stops in CSV")
    csv.add_argument("--columns", nargs="+", default=(), metavar="FIELD=HEADER")
    csv.add_argument(
        "--missing-words", nargs="+", default=(), metavar="WORD", help="such as NA"
    )
    csv.add_argument(
        "--splittable", action="store_true", help="no line breaks inside quotes"
    )


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    """Expose a job's keyword argument as a command-line option."""
    if isinstance(default, BoundingBox):
        bounds = vars(default)
        names = tuple(map(str.upper, bounds))
        command.add_argument(
            "--box", type=float, nargs=4, metavar=names, default=bounds.values()
        )
    elif isinstance(default, ForestSettings):
        _add_option(command, "trees", default.n_trees)
        _add_option(command, "depth", default.max_depth)
    elif name != "out_dir":
        arg_type = str if default is None else type(default)
        flag = f"--{name.replace('_', '-')}"
        command.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )
