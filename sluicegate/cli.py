"""Ingest or watch a folder, replay, retry or restore failed messages, or run a job."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluicegate.failures import NonRetriableError
from sluicegate.plans import all_jobs
from sluicegate.session import Workspace, build_session
from sluicegate.settings import IngestSettings, RetryPolicy, SettingsError
from sluicegate.sinks.ingestion import ingest, ingest_whole_batches
from sluicegate.sinks.maintenance import replay_dead_letters
from sluicegate.sinks.originals import RESTORED, OriginalStore
from sluicegate.sinks.retries import retry_waiting
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import FolderTable, open_table
from sluicegate.sources.csv_files import read_csv_messages
from sluicegate.sources.files import read_messages
from sluicegate.sources.folder_stream import TRIGGER_BYTES, MAX_FILES_PER_TRIGGER
from sluicegate.sources.xml_files import read_xml_messages
from sluicegate.streaming.drop_folder import FORMATS, JSON_FORMATS, watch_drop_folder
from sluicegate.streaming.runner import run_with_recovery


def _build_settings(args: argparse.Namespace) -> IngestSettings:
    return IngestSettings.from_text(
        batch_size=getattr(args, "whole_batches", None),
        ack_timeout=args.ack_timeout,
        max_size=args.max_size,
        unknown_fields=args.unknown_fields,
        split_arrays=args.split_arrays,
    )


def _build_sink(spark: SparkSession, args: argparse.Namespace) -> Sink:
    target = open_table(spark, args.target)
    if args.create:
        target.create(args.create)
    return Sink.with_stores_in(
        spark, args.stores, target, all_originals=args.all_originals
    )


def _show_route_counts(routed_df: DataFrame) -> None:
    routed_df.groupBy("route", "reason").count().orderBy("route", "reason").show(
        truncate=False
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_settings(args)
    sink = _build_sink(spark, args)
    options = {
        "pattern": args.pattern or f"*.{args.format}",
        "max_bytes": settings.max_bytes,
    }
    match args.format:
        case "json":
            messages = read_messages(spark, args.source, "file", **options)
        case "jsonl":
            messages = read_messages(spark, args.source, "line", **options)
        case "csv":
            messages = read_csv_messages(
                spark, args.source, sink.record_schema().names, **options
            )
        case "xml":
            messages = read_xml_messages(spark, args.source, args.record_tag, **options)
        case _:
            messages = spark.read.parquet(args.source)
    ingest_fn = ingest_whole_batches if args.whole_batches else ingest
    ingest_fn(messages, sink, settings, args.commit_id)
    _show_route_counts(sink.outcomes())


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_settings(args)
    sink = _build_sink(spark, args)
    registry = FolderTable(spark, f"{args.stores}/files")
    checkpoint = f"{args.stores}/checkpoint"
    watch_args = (
        spark,
        args.source,
        sink,
        registry,
        checkpoint,
        args.max_files,
        settings,
    )
    option_names = ("trigger_bytes", "formats", "record_tag", "archive")
    options = {name: getattr(args, name) for name in option_names}
    run_with_recovery(
        lambda: watch_drop_folder(*watch_args, interval=args.every, **options)
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    report = OriginalStore(spark, f"{args.stores}/originals").restore(args.folder)
    report.groupBy("status", "reason").count().orderBy("status", "reason").show(
        truncate=False
    )
    if n_corrupt := report.filter(report.status != RESTORED).count():
        raise NonRetriableError(
            f"{n_corrupt} letters are damaged and were not restored"
        )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_route_counts(
        replay_dead_letters(_build_sink(spark, args), _build_settings(args))
    )


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    sink = _build_sink(spark, args)
    retry_waiting(
        sink, _build_settings(args), RetryPolicy(max_attempts=args.max_attempts)
    )
    _show_route_counts(sink.outcomes())


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    has_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        args.data_dir,
        **({"output_dir": args.output_dir} if has_output_dir else {}),
    )
    if args.output_dir:
        result.write.parquet(f"{args.output_dir}/{args.job}")
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluicegate", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, dest="command")

    sink = argparse.ArgumentParser(add_help=False)
    sink.add_argument(
        "--target", required=True, help="catalog.schema.table, or a table's folder"
    )
    sink.add_argument(
        "--stores", required=True, help="folder for dead letters and the audit log"
    )
    sink.add_argument(
        "--create", metavar="DDL", help="create a missing target with these columns"
    )
    sink.add_argument(
        "--max-size", help="largest message, such as '5 MB' (default: 1 MB)"
    )
    sink.add_argument(
        "--ack-timeout", help="the wait for a confirmation (default: 30 sec)"
    )
    sink.add_argument(
        "--unknown-fields", choices=["reject", "ignore"], default="reject"
    )
    sink.add_argument(
        "--split-arrays", action="store_true", help="one record per array element"
    )
    sink.add_argument(
        "--record-tag", default="event", help="the XML element of one record"
    )
    sink.add_argument(
        "--all-originals", action="store_true", help="keep every failure's own bytes"
    )

    command = commands.add_parser("ingest", parents=[sink], help="ingest a folder once")
    command.add_argument("source")
    command.add_argument("--format", required=True, choices=[*FORMATS, "parquet"])
    command.add_argument("--pattern", help="glob for file names (default: *.FORMAT)")
    command.add_argument(
        "--whole-batches", metavar="SIZE", help="store all of a batch or none"
    )
    command.add_argument(
        "--commit-id", help="a name for this load; repeating it adds nothing"
    )
    command.set_defaults(action=_ingest)

    command = commands.add_parser(
        "watch", parents=[sink], help="ingest files as they appear"
    )
    command.add_argument("source")
    command.add_argument("--formats", nargs="+", choices=FORMATS, default=JSON_FORMATS)
    command.add_argument(
        "--max-files", type=int, default=MAX_FILES_PER_TRIGGER, help="per micro-batch"
    )
    command.add_argument(
        "--trigger-bytes", type=int, default=TRIGGER_BYTES, help="per micro-batch"
    )
    command.add_argument(
        "--archive", help="move each file to this folder once it is stored"
    )
    command.add_argument(
        "--every", help="keep watching at an interval such as '10 seconds'"
    )
    command.set_defaults(action=_watch)

    command = commands.add_parser(
        "replay", parents=[sink], help="offer the dead letters again"
    )
    command.set_defaults(action=_replay)

    command = commands.add_parser(
        "retry", parents=[sink], help="offer the waiting messages again"
    )
    command.add_argument("--max-attempts", type=int, default=RetryPolicy.max_attempts)
    command.set_defaults(action=_retry)

    command = commands.add_parser(
        "restore", help="write the kept originals of failures as files"
    )
    command.add_argument("folder")
    command.add_argument(
        "--stores", required=True, help="the folder of the sink's stores"
    )
    command.set_defaults(action=_restore)

    command = commands.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    command.add_argument(
        "job", choices=sorted(all_jobs()), metavar="JOB", help="see: jobs"
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output-dir", help="where to write (default: print the first rows)"
    )
    command.set_defaults(action=_run_job)

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        spark = build_session(args.master)
        with Workspace(spark):
            args.action(spark, args)
    except (SettingsError, NonRetriableError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
