"""Run data lake jobs and predefined queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from deedbook.operators.enrichment import COMMUNITY_TIERS, NO_TIER
from deedbook.periods import COMPARED_PERIODS, PERIODS
from deedbook.plans import bronze, compaction, dashboard, gold, refresh, silver
from deedbook.quality.geography import validate_area_documents
from deedbook.queries.catalog import all_queries
from deedbook.session import job_session
from deedbook.sources.areas import read_area_documents
from deedbook.streaming.ingest import ingest_monthly

_PATH_HELP = {
    "root": "root folder of the lake",
    "landing": "folder with historical/ and monthly/ CSV files",
    "bronze": "bronze table",
    "quarantine": "table of rejected lines",
    "silver": "silver table",
    "config": "JSON area list",
    "folder": "folder of the gold tables",
    "destination": "folder for the results",
}


def show_status(spark: SparkSession, folder: str) -> None:
    """Show which gold tables hold data."""
    gold.gold_availability(spark, folder).show(truncate=False)


def check_areas(spark: SparkSession, config: str) -> None:
    """Validate an area list, or a folder of them, and exit with any validation errors."""
    problems = validate_area_documents(read_area_documents(spark, config)).orderBy(
        "file_name", "area_no", "problem"
    )
    messages = problems.selectExpr(
        "concat_ws(': ', file_name, 'area ' || area_no, problem)"
    ).collect()
    if messages:
        raise SystemExit("\n".join(message for message, in messages))


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a predefined query on a folder of input tables, and write the result or show its first rows."""
    result = all_queries()[name](spark, data_dir)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(command: str, job: Callable, *paths: str) -> argparse.ArgumentParser:
        """Add a subcommand for a job. Its argument names must match the job's parameter names."""
        subparser = subparsers.add_parser(
            command, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(path, help=_PATH_HELP[path])
        return subparser

    backfill_parser = add_job("backfill", bronze.backfill_history, "landing", "bronze")
    backfill_parser.add_argument("years", type=int, nargs="+", help="years to load")
    add_job("ingest", ingest_monthly, "landing", "bronze")
    _add_silver_options(
        add_job("silver", silver.bronze_to_silver, "landing", "silver"),
        silver.SilverOptions(),
    )
    add_job("gold", gold.silver_to_gold, "silver", "config", "folder")
    _add_silver_options(
        add_job("rebuild", refresh.full_rebuild, "root"), silver.SilverOptions()
    )
    _add_silver_options(
        add_job("refresh", refresh.monthly_refresh, "root"), refresh.EXACT_CAP
    )
    register_parser = add_job("register", refresh.update_register, "root")
    register_parser.add_argument(
        "--corrections", action="store_true", help="apply change records too"
    )
    add_job("compact-register", refresh.compact_register, "root")
    compact_parser = add_job("compact-silver", compaction.compact_silver, "silver")
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_BYTES,
        help="size of a merged file",
    )
    add_job("versions", refresh.update_versions, "root")
    add_job("quarantine", bronze.quarantine_landing, "landing", "quarantine")
    add_job("check-areas", check_areas, "config")
    add_job("export", gold.export_gold, "folder", "destination")
    dashboard_parser = add_job(
        "dashboard", dashboard.publish_dashboard, "folder", "config", "destination"
    )
    dashboard_parser.add_argument(
        "--periods",
        nargs="*",
        choices=PERIODS,
        default=COMPARED_PERIODS,
        help="of the premium table",
    )
    dashboard_parser.add_argument(
        "--tiers",
        nargs="*",
        choices=(*COMMUNITY_TIERS, NO_TIER),
        default=COMMUNITY_TIERS,
        help="of the timeline",
    )
    add_job("status", show_status, "folder")

    query = add_job("query", run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the 'list' command"
    )
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument("--output", help="new folder for the result, as Parquet")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return
    if "rank_error" in args:
        silver_kwargs = {
            option: args.pop(option)
            for option in ("deduplicate", "cap_quantile", "rank_error")
        }
        args["options"] = silver.SilverOptions(**silver_kwargs)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("deedbook").setLevel(logging.INFO)
    job = args.pop("job")
    job(job_session(command), **args)


def _add_silver_options(
    parser: argparse.ArgumentParser, defaults: silver.SilverOptions
) -> None:
    parser.add_argument(
        "--deduplicate", action="store_true", help="keep one sale per transaction id"
    )
    parser.add_argument(
        "--cap-quantile",
        type=float,
        default=defaults.cap_quantile,
        help="drop dearer sales (default: %(default)s)",
    )
    parser.add_argument(
        "--rank-error",
        type=float,
        default=defaults.rank_error,
        help="0 for an exact cap (default: %(default)s)",
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")
