"""Command-line interface. Paths may be any URI supported by Spark's file systems."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from arbordex import schemas
from arbordex.analyses import analyses
from arbordex.functions.paths import DEFAULT_ROOT
from arbordex.jobs import (
    annotate,
    archive,
    links,
    load,
    mentions,
    merge,
    profile,
    report,
)
from arbordex.jobs.intake import Intake
from arbordex.operators.search import SavedSearches
from arbordex.session import session_builder
from arbordex.sources import citation_xml
from arbordex.sources.tables import Tables
from arbordex.storage import filesystem
from arbordex.storage.store import Store
from arbordex.storage.workspace import materialize
from arbordex.streaming import annotations as annotation_streams
from arbordex.streaming import feeds
from arbordex.streaming import updates as update_streams
from arbordex.streaming.sink import run_available

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_ARGUMENT_SPECS = {
    "deliveries": {"help": "a folder of *.xml.gz files, or one such file"},
    "annotations": {"help": "a folder of annotations"},
    "vocabulary": {"help": "the vocabulary CSV file"},
    "store": {"help": "the folder that holds this job's tables"},
    "tables": {
        "help": "a folder of Parquet tables, each NAME.parquet, or a store with them"
    },
    "inbox": {"help": "the folder in which new files arrive"},
    "updates": {"help": "Parquet files with a batch of update messages"},
    "target": {"choices": ["catalogue", "annotations", "report"]},
    "stream": {
        "choices": ["annotate", "report", "counts", "activity", "alerts", "delays"]
    },
    "analysis": {
        "choices": list(analyses()),
        "metavar": "analysis",
        "help": "see the list below",
    },
    "--output": {"help": "the folder to write to"},
    "--root": {
        "default": DEFAULT_ROOT,
        "help": "the subtree's root (default: %(default)s)",
    },
    "--record-tag": {
        "default": citation_xml.DEFAULT_RECORD_TAG,
        "help": "(default: %(default)s)",
    },
    "--strict": {"action": "store_true", "help": "fail if any input is quarantined"},
    "--preview": {"action": "store_true", "help": "print some of the input first"},
    "--files-per-commit": {"type": int, "default": annotate.FILES_PER_COMMIT},
    "--max-commits": {"type": int, "help": "stop after this many commits"},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files at a time",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
}

_commands: list[tuple[Command, Sequence[str]]] = []


def _register_command(*argument_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _commands.append((command, argument_names))
        return command

    return register


@_register_command("deliveries", "vocabulary", "--output", "--record-tag", "--strict")
def _annotate(spark: SparkSession, args: Arguments) -> None:
    """Tag articles with their hierarchy nodes and append CSV, by default to DELIVERIES.msh."""
    annotate.run_annotate(
        spark,
        args.deliveries,
        args.vocabulary,
        args.output,
        args.record_tag,
        args.strict,
    )


@_register_command(
    "annotations", "vocabulary", "--output", "--root", "--strict", "--preview"
)
def _report(spark: SparkSession, args: Arguments) -> None:
    """Rank subtree nodes by article count and append one CSV, by default to ANNOTATIONS.ROOT."""
    report.run_subtree_report(
        spark,
        args.annotations,
        args.vocabulary,
        args.output,
        args.root,
        args.strict,
        args.preview,
    )


@_register_command(
    "deliveries", "vocabulary", "--output", "--root", "--record-tag", "--strict"
)
def _citation_report(spark: SparkSession, args: Arguments) -> None:
    """Build the subtree report directly from XML and write it, by default to DELIVERIES.ROOT."""
    options = {"root": args.root, "record_tag": args.record_tag, "strict": args.strict}
    report.run_citation_report(
        spark, args.deliveries, args.vocabulary, args.output, **options
    )


@_register_command("annotations", "vocabulary", "--output")
def _branch_reports(spark: SparkSession, args: Arguments) -> None:
    """Write a report for each branch, by default to ANNOTATIONS.branches."""
    output = args.output or filesystem.with_suffix(args.annotations, "branches")
    vocabulary = Intake.for_output(spark, output).vocabulary(args.vocabulary)
    report.run_branch_reports(
        report.open_annotations(spark, args.annotations), vocabulary, output
    )


@_register_command(
    "deliveries",
    "vocabulary",
    "store",
    "--record-tag",
    "--files-per-commit",
    "--max-commits",
)
def _annotate_resumable(spark: SparkSession, args: Arguments) -> None:
    """Annotate each unprocessed file exactly once, tracking progress in the store."""
    options = {
        "files_per_commit": args.files_per_commit,
        "max_commits": args.max_commits,
    }
    annotate.run_resumable_annotate(
        Store(spark, args.store),
        args.deliveries,
        args.vocabulary,
        args.record_tag,
        **options,
    )


@_register_command("deliveries", "store", "--record-tag", "--strict")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Count the elements in each XML file by status and quarantine invalid ones."""
    parsed_df = citation_xml.read_deliveries(
        spark, args.deliveries, args.record_tag, fields=()
    )
    load.validate_elements(Store(spark, args.store), parsed_df, args.strict)


@_register_command("deliveries", "store", "--record-tag")
def _profile(spark: SparkSession, args: Arguments) -> None:
    """Profile the elements and attributes in each XML file to detect schema drift."""
    elements_df = citation_xml.read_elements(spark, args.deliveries, args.record_tag)
    profile.profile_structure(Store(spark, args.store), elements_df, args.record_tag)


@_register_command("tables", "store")
def _validate_links(spark: SparkSession, args: Arguments) -> None:
    """Publish deduplicated references, excluding dangling, invalid and circular ones."""
    links.citation_link_validation_job(spark, args.tables, args.store)


@_register_command("tables", "store")
def _tag_mentions(spark: SparkSession, args: Arguments) -> None:
    """Publish the descriptors mentioned in each article's title and abstract."""
    mentions.descriptor_mentions_job(spark, args.tables, args.store)


@_register_command("deliveries", "store", "--record-tag")
def _load_citations(spark: SparkSession, args: Arguments) -> None:
    """Load every delivered record into a typed table."""
    load.load_citations(Store(spark, args.store), _read_full_records(spark, args))


@_register_command("deliveries", "store", "--record-tag")
def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Keep the latest record per article and apply deletions, in file name order."""
    parsed_df = materialize(_read_full_records(spark, args))
    load.reconcile_records(
        Store(spark, args.store), parsed_df, struct("file_name", "element_no")
    )


@_register_command("vocabulary", "store")
def _load_vocabulary(spark: SparkSession, args: Arguments) -> None:
    """Validate a vocabulary file and publish it as a table."""
    load.load_vocabulary(Store(spark, args.store), args.vocabulary)


@_register_command("annotations", "store")
def _compact_archive(spark: SparkSession, args: Arguments) -> None:
    """Compact a CSV annotation directory into a deduplicated table partitioned by branch."""
    archive.compact_archive(Store(spark, args.store), args.annotations)


@_register_command("annotations", "vocabulary", "store")
def _repair_archive(spark: SparkSession, args: Arguments) -> None:
    """Rebuild archived annotations using the given vocabulary."""
    vocabulary = Intake.for_output(spark, args.store).vocabulary(args.vocabulary)
    archive_df = report.open_annotations(spark, args.annotations)
    archive.repair_archive(Store(spark, args.store), archive_df, vocabulary)


@_register_command("target", "tables", "updates", "store", "--root")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of updates into a store, initializing it from the catalogue if empty."""
    tables = Tables(spark, args.tables)
    store = Store(spark, args.store)
    if args.target == "catalogue":
        target = merge.StoredCatalogue(store)
    elif args.target == "annotations":
        target = merge.StoredAnnotations(store, tables.vocabulary)
    else:
        target = merge.StoredReport(store, tables.vocabulary, args.root)
    if store.is_empty():
        target.load(tables.citations)
    target.merge(spark.read.schema(schemas.UPDATES).parquet(args.updates))


@_register_command(
    "stream",
    "tables",
    "inbox",
    "store",
    "--root",
    "--record-tag",
    "--files-per-batch",
    "--every",
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream new inbox files into a store, resuming from the last checkpoint."""
    writer = _build_stream_writer(spark, args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available(writer)


@_register_command("analysis", "tables", "--output", "--set")
def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Run an analysis on a table directory; write the result as Parquet or show its first rows."""
    analysis = analyses()[args.analysis]
    defaults = _get_parameter_defaults(analysis)
    overrides = dict(setting.split("=", 1) for setting in args.set)
    if unknown_params := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{args.analysis} has no parameter {', '.join(sorted(unknown_params))}"
        )
    params = {
        name: raw_value if defaults[name] is None else type(defaults[name])(raw_value)
        for name, raw_value in overrides.items()
    }
    result_df = analysis(spark, args.tables, **params)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _read_full_records(spark: SparkSession, args: Arguments) -> DataFrame:
    fields = citation_xml.ALL_FIELDS
    return citation_xml.read_deliveries(spark, args.deliveries, args.record_tag, fields)


def _build_stream_writer(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    tables = Tables(spark, args.tables)
    store = Store(spark, args.store)
    if args.stream == "annotate":
        parsed_df = feeds.read_delivery_stream(
            spark, args.inbox, args.record_tag, args.files_per_batch
        )
        return annotation_streams.annotate_deliveries(
            parsed_df, store, tables.vocabulary
        )
    if args.stream == "report":
        annotations_df = feeds.read_annotation_stream(
            spark, args.inbox, args.files_per_batch
        )
        return annotation_streams.maintain_subtree_report(
            annotations_df, store, tables.vocabulary, args.root
        )
    updates_df = feeds.read_update_stream(spark, args.inbox, args.files_per_batch)
    if args.stream == "counts":
        stored_report = merge.StoredReport(store, tables.vocabulary)
        if store.is_empty():
            stored_report.load(tables.citations)
        return update_streams.maintain_counts(updates_df, stored_report)
    if args.stream == "activity":
        return update_streams.monitor_weekly_activity(
            updates_df, store, tables.vocabulary
        )
    if args.stream == "alerts":
        searches = SavedSearches(tables.searches, tables.vocabulary)
        return update_streams.raise_search_alerts(updates_df, store, searches)
    return update_streams.track_indexing_delay(updates_df, store)


def _get_parameter_defaults(analysis: Callable) -> dict[str, object]:
    """Return an analysis's parameter defaults, excluding `spark` and `data_dir`."""
    optional_params = list(inspect.signature(analysis).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in optional_params}


def _describe_analyses() -> str:
    lines = ["analyses:"]
    for name, analysis in analyses().items():
        defaults = " ".join(
            f"{key}={value}" for key, value in _get_parameter_defaults(analysis).items()
        )
        lines += [
            f"  {name} {defaults}".rstrip(),
            f"      {analysis.__doc__.splitlines()[0]}",
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arbordex", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, argument_names in _commands:
        subparser = subparsers.add_parser(
            command.__name__.strip("_").replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_describe_analyses() if command is _analyze else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command)
        for name in argument_names:
            subparser.add_argument(name, **_ARGUMENT_SPECS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("arbordex").setLevel(logging.INFO)
    if active_session := SparkSession.getActiveSession():
        args.run(active_session, args)
        return
    with session_builder(f"arbordex {args.command}").getOrCreate() as spark:
        args.run(spark, args)
