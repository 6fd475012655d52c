"""Command-line interface to list and run jobs, load or audit files, and report on any table."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.reshape import literal_rows
from evenhand.operators.fairness import fairness_report
from evenhand.operators.prepare import require_columns
from evenhand.plans import catalog
from evenhand.plans.delivered import audit_deliveries
from evenhand.plans.ingest import load_csv_files
from evenhand.plans.report import audit_csv_files
from evenhand.plans.screenings import AUDIT_COLUMNS
from evenhand.session import build_session
from evenhand.sources.ordinary_csv import read_files
from evenhand.sources.sinks import write_table
from evenhand.sources.table_sets import TableSet
from evenhand.sources.tables import read_parquet, validate_table_schemas
from evenhand.spec import AuditSpec


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:<30} {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        result_df = args.action(build_session(args.local_cores), args)
    except (ValueError, OSError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    result_df.show(args.show, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = catalog.discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        name: getattr(args, name) for name in ("strict", "every", "store_dir")
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - job_params.keys():
        raise ValueError(
            f"{args.job} does not take --{min(unsupported).replace('_', '-')}"
        )
    validate_table_schemas(spark, args.data)
    if "output_dir" in job_params:
        return job(spark, args.data, output_dir=args.output, **options)
    result_df = job(spark, args.data, **options)
    return write_table(result_df, args.output, args.job) if args.output else result_df


def _audit_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    validation_options = {"strict": args.strict, "keep_invalid": args.keep_invalid}
    audit_csv_files(
        spark, args.source, args.output, dict(args.option), **validation_options
    )
    return TableSet(spark, args.output).read()["metrics"]


def _audit_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return audit_deliveries(
        spark, args.source, args.output, args.needed, args.set_aside
    )


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_csv_files(
        spark, args.source, args.output, dict(args.option), args.strict
    )


def _list_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table_set = TableSet(spark, args.output)
    names_df = literal_rows(spark, "name", table_set.read())
    return names_df.withColumn(
        "path", F.concat(F.lit(f"{table_set.location()}/"), "name")
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    spec = AuditSpec(
        group_col=args.group,
        label_col=args.label,
        score_col=args.score,
        pred_col=args.pred,
        threshold=args.threshold,
        positive_label=args.positive_label,
        privileged=[{args.group: value} for value in args.privileged],
        unprivileged=[{args.group: value} for value in args.unprivileged],
    )
    if args.format == "csv":
        df = read_files(spark, args.table).records
    elif args.format == "parquet":
        df = read_parquet(spark, args.table, spec.role_cols)
    else:
        df = spark.read.load(args.table, args.format)
    require_columns(df, spec.role_cols)
    return fairness_report(df, spec)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="evenhand", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default 20)"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a ready-made job"
    )
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder to store in; pass it again to resume"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop on invalid rows"
    )
    run_parser.add_argument(
        "--every", help="keep a streaming job running at this interval"
    )
    run_parser.add_argument(
        "--store-dir", help="folder in which jobs share the latest predictions"
    )
    run_parser.set_defaults(action=_run)

    csv_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    csv_parser.add_argument("source", help="a CSV file or a folder of them")
    csv_parser.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )
    csv_parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a setting of Spark's CSV reader, such as sep or encoding",
    )

    load_parser = subparsers.add_parser(
        "load-csv", parents=[csv_parser], help="store CSV files, typed"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="stop on malformed records"
    )
    load_parser.set_defaults(action=_load_csv)

    audit_parser = subparsers.add_parser(
        "audit-csv", parents=[csv_parser], help="audit headed CSV files"
    )
    validation_group = audit_parser.add_mutually_exclusive_group()
    validation_group.add_argument(
        "--strict", action="store_true", help="stop on invalid rows"
    )
    validation_group.add_argument(
        "--keep-invalid", action="store_true", help="audit invalid rows too"
    )
    audit_parser.set_defaults(action=_audit_csv)

    files_parser = subparsers.add_parser(
        "audit-files", parents=[common_parser], help="audit Parquet deliveries"
    )
    files_parser.add_argument(
        "source", help="a folder with a file or subfolder per delivery"
    )
    files_parser.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )
    files_parser.add_argument(
        "--needed", nargs="+", default=AUDIT_COLUMNS, metavar="COLUMN"
    )
    files_parser.add_argument(
        "--set-aside", action="store_true", help="skip incomplete deliveries"
    )
    files_parser.set_defaults(action=_audit_files)

    tables_parser = subparsers.add_parser(
        "tables", parents=[common_parser], help="locate a report's tables"
    )
    tables_parser.add_argument("output", help="the output folder of an audit or a load")
    tables_parser.set_defaults(action=_list_tables)

    report_parser = subparsers.add_parser(
        "report", parents=[common_parser], help="eight metrics of any table"
    )
    report_parser.add_argument("table", help="path of the table")
    report_parser.add_argument(
        "--format", default="parquet", help="parquet (default), csv, orc or json"
    )
    report_parser.add_argument(
        "--group", required=True, help="column of the protected attribute"
    )
    report_parser.add_argument(
        "--label", required=True, help="column of the observed 0/1 outcome"
    )
    decision_group = report_parser.add_mutually_exclusive_group(required=True)
    decision_group.add_argument("--score", help="column of the score")
    decision_group.add_argument("--pred", help="column of a supplied 0/1 decision")
    report_parser.add_argument(
        "--threshold", type=float, default=5, help="lowest flagged score"
    )
    report_parser.add_argument("--positive-label", type=int, choices=(0, 1), default=1)
    report_parser.add_argument(
        "--privileged", nargs="+", required=True, metavar="VALUE"
    )
    report_parser.add_argument(
        "--unprivileged", nargs="+", required=True, metavar="VALUE"
    )
    report_parser.set_defaults(action=_report)
    return parser
