"""Command-line interface: ``hourbridge <job> <data_dir> [options]``. Each job's parameters become its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hourbridge.catalog import Job, jobs
from hourbridge.session import build_session
from hourbridge.streaming.runner import TriggerOptions

# Parsers for option values, keyed by the job parameter's type annotation.
OPTION_TYPES = {
    "str": str,
    "int": int,
    "bool": json.loads,
    "date": date.fromisoformat,
    "Decimal": Decimal,
    "Fraction": Fraction,
    "Mapping": json.loads,
}

# Secrets are read from environment variables to keep them out of process listings.
SECRETS = {
    "access_key": "HOURBRIDGE_ACCESS_KEY",
    "properties": "HOURBRIDGE_JDBC_PROPERTIES",
}


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourbridge",
        description="Sync a tracker's time entries into a work ledger.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result here as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status: 1 if its report contains a failed step, otherwise 0."""
    options = vars(build_arg_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    save_path = options.pop("save")
    spark_conf = options.pop("conf")
    if "interval" in options:
        options["pace"] = TriggerOptions(
            options.pop("files_per_batch"), options.pop("interval")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourbridge").setLevel(logging.INFO)
    result_df = job(
        build_session(dict(setting.split("=", 1) for setting in spark_conf)), **options
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)
    is_report = {"step", "status"} <= set(result_df.columns)
    return int(is_report and not result_df.filter("status = 'failed'").isEmpty())


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        parse_value = OPTION_TYPES.get(
            parameter.annotation.removesuffix(" | None").partition("[")[0]
        )
        if name == "pace":
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="how many landed files one batch takes",
            )
            subparser.add_argument(
                "--interval",
                help='keep running and look for files this often, e.g. "1 minute"',
            )
        elif name in SECRETS:
            subparser.epilog = (
                f"{name} is read from the environment variable {SECRETS[name]}."
            )
            if SECRETS[name] in os.environ:
                subparser.set_defaults(**{name: parse_value(os.environ[SECRETS[name]])})
        elif parse_value:
            required = parameter.default is inspect.Parameter.empty
            help_text = (
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            )
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=parse_value,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
            )
