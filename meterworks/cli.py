"""Command-line interface. Run ``python -m meterworks <command> --help`` for usage."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from inspect import Parameter, signature

from meterworks.commands import COMMANDS, discover_queries
from meterworks.forecast.evaluation import FORECASTERS
from meterworks.operators.paging import MAX_PAGE_SIZE
from meterworks.schemas import STORE_TABLES, Table
from meterworks.session import build_session
from meterworks.sources.outputs import Outputs
from meterworks.sources.store import Store
from meterworks.streaming.live_results import STREAMING_JOBS

log = logging.getLogger("meterworks")


def store_table(name: str) -> Table:
    for table in STORE_TABLES:
        if table.name == name:
            return table
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(table.name for table in STORE_TABLES)}"
    )


_OPTIONS = {
    "store": {"help": "folder of the store"},
    "source": {"help": "store whose rows to copy"},
    "data": {"help": "folder that holds the store, a delivery and the side files"},
    "out": {"help": "output folder"},
    "delivery": {"help": "folder of the delivered tables, as CSV or Parquet"},
    "side_files": {
        "help": "folder of the fraud cases, incidents, complaints and hourly readings"
    },
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "database": {"help": "catalog database in which to declare the tables"},
    "table": {"type": store_table, "help": "store table"},
    "tables": {
        "type": store_table,
        "nargs": "+",
        "help": "store tables; all four unless given",
    },
    "strict": {
        "action": "store_true",
        "help": "write nothing if any row breaks a rule",
    },
    "multiline": {"action": "store_true", "help": "CSV fields may hold line breaks"},
    "incremental": {
        "action": "store_true",
        "help": "add only the rows of the loads since the last run",
    },
    "repair": {
        "action": "store_true",
        "help": "compare the whole table with the store and add what it lacks",
    },
    "complaint_columns": {
        "nargs": "+",
        "metavar": "HEADER=COLUMN",
        "help": "how to read a complaints file with its own header, such as date=filed_on canal=channel",
    },
    "create": {"action": "store_true", "help": "create the database tables first"},
    "source_names": {
        "action": "store_true",
        "help": "the database names tables and columns as the CSV files do",
    },
    "customer_ids": {"help": "CSV file with the single column customer_id"},
    "meter_ids": {"help": "CSV file with the single column meter_id"},
    "url": {"help": "JDBC URL"},
    "properties": {
        "help": "local file of name=value connection properties, such as user and password"
    },
    "years": {"type": int, "help": "length of the history, for yearly figures"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first test day, such as 2025-07-01",
    },
    "model": {"choices": FORECASTERS, "help": "forecasting model"},
    "version": {"help": "model version"},
    "zone": {"help": "only this zone"},
    "start": {"type": date.fromisoformat, "help": "first day"},
    "end": {"type": date.fromisoformat, "help": "last day"},
    "skip": {"type": int, "help": "rows before the page"},
    "limit": {"type": int, "help": f"rows on the page, at most {MAX_PAGE_SIZE}"},
    "select": {"help": "SELECT statement, with :name for each parameter"},
    "parameters": {"nargs": "+", "metavar": "NAME=VALUE", "help": "parameter values"},
    "result": {"choices": STREAMING_JOBS, "help": "live result to keep"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when done"
    },
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}

# Directory options, mapped to the class that wraps each path once the SparkSession exists.
_FOLDERS = {"store": Store, "source": Store, "data": Store, "out": Outputs}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterworks", description="Smart-meter analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option, parameter in signature(command).parameters.items():
            kwargs = (
                {"required": True}
                if parameter.default is Parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_OPTIONS[option], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session()
        for option, wrapper_cls in _FOLDERS.items():
            if options.get(option) is not None:
                options[option] = wrapper_cls(spark, options[option])
        result = command(**options)
        if result is not None:
            result.show(MAX_PAGE_SIZE, truncate=False)
    except Exception:
        log.exception("%s failed", command.__name__)
        return 1
    return 0
