"""The ``cartage`` CLI: FORMAT READ_PATH WRITE_PATH [true|false] [CreateBucket].

Versioned destinations also support ``history PATH``, ``rollback PATH`` and
``restore PATH VERSION``.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

from cartage.errors import Refused, WriteFailed
from cartage.formats import CSV, FORMATS, find_format
from cartage.functions.paths import STORE_PREFIX
from cartage.operators.transfer import TransferReport, transfer
from cartage.sinks.history import history, restore, roll_back
from cartage.sinks.staging import KEEP_ALL, KEEP_LAST
from cartage.sources.csv_files import headerless_schema
from cartage.sources.store import ObjectStore

log = logging.getLogger(__name__)

# Optional positional flags that follow the paths. The multiline flags are case-insensitive.
MULTILINE_FLAGS = ("true", "false")
CREATE_BUCKET_FLAG = "CreateBucket"

# Number of arguments expected by each versioning subcommand.
_VERSION_COMMAND_ARG_COUNTS = {"history": 1, "rollback": 1, "restore": 2}
_HISTORY_LIMIT = 100

EXIT_FAILED = 1
EXIT_REFUSED = 2


@dataclass(frozen=True)
class Command:
    """Validated positional arguments for a single transfer."""

    file_format: str
    read_path: str
    write_path: str
    multiline: bool = True
    create_bucket: bool = False

    @classmethod
    def parse(cls, arguments: Sequence[str]) -> "Command":
        """Parse arguments using the rules that :mod:`cartage.plans.requests` applies to a queue."""
        if len(arguments) < 3:
            raise Refused(
                "missing_argument", "give a format, a read path and a write path"
            )
        format_name, read_path, write_path, *flags = arguments
        file_format = find_format(format_name).name
        max_bucket_flags = int(write_path.startswith(STORE_PREFIX))
        if len(flags) > 1 + max_bucket_flags:
            raise Refused(
                "too_many_arguments", "quote a pattern to keep the shell off it"
            )
        multiline_flags = [
            flag.lower() for flag in flags if flag.lower() in MULTILINE_FLAGS
        ]
        num_bucket_flags = flags.count(CREATE_BUCKET_FLAG)
        num_unknown_flags = len(flags) - len(multiline_flags) - num_bucket_flags
        if (
            num_unknown_flags
            or len(multiline_flags) > 1
            or num_bucket_flags > max_bucket_flags
        ):
            log.warning(
                "ignoring the flags %s: multiline stays true, no bucket is made", flags
            )
            return cls(file_format, read_path, write_path)
        return cls(
            file_format,
            read_path,
            write_path,
            multiline_flags != ["false"],
            num_bucket_flags == 1,
        )

    def run(
        self, spark: SparkSession, detect_layout: bool = False, **options
    ) -> TransferReport:
        """Run the transfer, forwarding ``options`` to :func:`cartage.transfer`."""
        return transfer(
            spark,
            self.file_format,
            self.read_path,
            self.write_path,
            None if detect_layout else self.multiline,
            create_bucket=self.create_bucket,
            **options,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartage",
        usage=(
            "%(prog)s FORMAT READ_PATH WRITE_PATH [true|false] [CreateBucket] [options]\n"
            "       %(prog)s history PATH | rollback PATH | restore PATH VERSION"
        ),
        description=(
            "Replace WRITE_PATH with the dataset at READ_PATH. "
            f"FORMAT is one of {', '.join(FORMATS)}. true, the default, lets a CSV or JSON "
            "record span lines. CreateBucket creates a missing destination bucket."
        ),
    )
    parser.add_argument("arguments", nargs="*", help=argparse.SUPPRESS)
    parser.add_argument(
        "--endpoint", help="URL of the store; keys come from Hadoop's providers"
    )
    parser.add_argument(
        "--to", dest="write_format", metavar="FORMAT", help="format to write"
    )
    parser.add_argument(
        "--name-filter", metavar="GLOB", help="use instead of the extension"
    )
    parser.add_argument(
        "--backup-to", metavar="FOLDER", help="copy the old destination here"
    )
    parser.add_argument(
        "--rejects-to", metavar="FOLDER", help="put unreadable records here"
    )
    parser.add_argument(
        "--detect-layout",
        action="store_true",
        help="tell JSON Lines from documents per file",
    )
    parser.add_argument(
        "--columns",
        type=int,
        metavar="N",
        help="fields per CSV record; by default the most usual",
    )
    parser.add_argument(
        "--each", metavar="KEY", help="one row per element of this JSON list"
    )
    parser.add_argument(
        "--beside",
        metavar="COLUMNS",
        help="keys to repeat in those rows, such as 'id long'",
    )
    parser.add_argument(
        "--staged",
        action=argparse.BooleanOptionalAction,
        help="keep the old destination until the new one is complete; default except on a store",
    )
    parser.add_argument(
        "--versioned",
        action="store_true",
        help="add a version instead of replacing any file",
    )
    parser.add_argument(
        "--keep-replaced",
        choices=(KEEP_ALL, KEEP_LAST),
        default=KEEP_ALL,
        help="which old versions a staged write keeps beside the destination",
    )
    return parser


def _run_version_command(arguments: Sequence[str], store: ObjectStore | None) -> None:
    action, *args = arguments
    if len(args) != _VERSION_COMMAND_ARG_COUNTS[action] or not all(
        map(str.isdecimal, args[1:])
    ):
        raise Refused(
            "missing_argument", "give the dataset's path, and to restore also a version"
        )
    spark = _get_spark_session()
    if store is not None:
        store.connect(spark)
    if action == "history":
        history(spark, args[0]).orderBy("number", ascending=False).show(
            _HISTORY_LIMIT, False
        )
        return
    result = (
        roll_back(spark, *args)
        if action == "rollback"
        else restore(spark, args[0], int(args[1]))
    )
    print(f"{args[0]} is at version {result.version}")


def _build_read_options(
    command: Command,
    num_columns: int | None,
    explode_key: str | None,
    parent_fields_ddl: str | None,
) -> dict[str, object]:
    options = {} if explode_key is None else {"each": explode_key}
    if num_columns is not None:
        if command.file_format != CSV.name or num_columns < 1:
            raise Refused(
                "bad_option", "--columns takes a positive number, and is for csv"
            )
        options["schema"] = headerless_schema(num_columns)
    if parent_fields_ddl is not None:
        try:
            options["beside"] = (
                _get_spark_session().createDataFrame([], parent_fields_ddl).schema
            )
        except ParseException as error:
            raise Refused(
                "bad_option", "--beside takes names with their types"
            ) from error
    return options


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("cartage").getOrCreate()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command on the active or a new Spark session and return the exit code."""
    options = vars(_build_parser().parse_intermixed_args(argv))
    arguments = options.pop("arguments")
    endpoint = options.pop("endpoint")
    store = None if endpoint is None else ObjectStore(endpoint)
    try:
        if arguments and arguments[0] in _VERSION_COMMAND_ARG_COUNTS:
            _run_version_command(arguments, store)
            return 0
        command = Command.parse(arguments)
        read_options = _build_read_options(
            command, *map(options.pop, ("columns", "each", "beside"))
        )
        print(
            command.run(
                _get_spark_session(), store=store, read_options=read_options, **options
            )
        )
    except Refused as error:
        print(f"cartage: refused: {error}", file=sys.stderr)
        return EXIT_REFUSED
    except WriteFailed as error:
        print(f"cartage: {error}", file=sys.stderr)
        return EXIT_FAILED
    return 0
