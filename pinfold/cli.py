"""The command line: ``python -m pinfold <job> --help``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pinfold.functions.identifiers import CID_URL_MARKER
from pinfold.functions.lists import LIST_MEMBERS, LIST_PRIORITY
from pinfold.functions.text import DEFAULT_LINKS, Links
from pinfold.operators.converters import PINS_CSV
from pinfold.operators.extraction import ExtractionSettings
from pinfold.operators.extractors import TGZ, ZIP
from pinfold.operators.promotion import PromotionSettings
from pinfold.plans import derive, elt, extract, load, maintain, publish
from pinfold.plans.analyze import analyze
from pinfold.plans.export import export_lists
from pinfold.queries.catalog import all_queries
from pinfold.schemas import COORDINATE_ENTRIES, MANUAL, STAGED, TableSpec
from pinfold.session import build_session
from pinfold.sources.files import read_documents, read_inbox
from pinfold.sources.tables import Warehouse
from pinfold.streaming import loads, views

Arguments = argparse.Namespace

_DERIVED_TABLES = {
    "compact_history": derive.compact_history,
    "place_versions": derive.place_versions,
    "replayed_places": derive.replayed_places,
}
_FEED_STREAMS = {
    "load_places": loads.load_places,
    "locate_places": loads.locate_places,
    "promote_places": views.promote_places,
    "multi_list": views.multi_list,
    "monitor_inbox": views.monitor_inbox,
}


def _build_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(args.spark, args.warehouse, args.seed, locations=dict(args.table))


def _build_extraction_settings(args: Arguments) -> ExtractionSettings:
    return ExtractionSettings(
        members=args.members,
        url_marker=args.url_marker,
        extractors=[ZIP, TGZ] if args.tgz else [ZIP],
        converters=[PINS_CSV] if args.pins else [],
    )


def _build_promotion_settings(args: Arguments) -> PromotionSettings:
    return PromotionSettings(args.priority, swap_lookup_axes=not args.straight_lookup)


def _read_batch(args: Arguments, spec: TableSpec) -> DataFrame:
    return args.spark.read.schema(spec.schema).parquet(args.batch)


def _run(args: Arguments) -> DataFrame:
    """Register, load and publish a folder of archives, or one archive."""
    warehouse = _build_warehouse(args)
    links = Links(place_prefix=args.place_url)
    settings = (_build_extraction_settings(args), _build_promotion_settings(args))
    elt.run(
        warehouse, args.inbox, *settings, args.export_to, args.list_incomplete, links
    )
    return warehouse.report(elt.TOTALS).read()


def _catch_up(args: Arguments) -> DataFrame:
    """Like run, but open only the archives that have arrived since the last call."""
    warehouse = _build_warehouse(args)
    loads.load_archives(
        warehouse, args.inbox, args.files_per_batch, _build_extraction_settings(args)
    )
    return publish.publish(warehouse, _build_promotion_settings(args))


def _stream(args: Arguments) -> DataFrame | None:
    """Take in the Parquet files that have appeared in a feed folder since the last call."""
    return _FEED_STREAMS[args.name](
        _build_warehouse(args), args.feed, args.files_per_batch
    )


def _resume(args: Arguments) -> DataFrame:
    """Finish the archives that are registered but not wholly loaded."""
    warehouse = _build_warehouse(args)
    files = read_inbox(warehouse.spark, args.inbox)
    return elt.resume(
        warehouse,
        files,
        _build_extraction_settings(args),
        _build_promotion_settings(args),
    )


def _load_unpacked(args: Arguments) -> DataFrame:
    """Load list files that were unpacked into one folder per archive id."""
    warehouse = _build_warehouse(args)
    documents = read_documents(warehouse.spark, args.folder)
    return extract.load_documents(
        warehouse, documents, _build_extraction_settings(args).all_converters()
    )


def _load_places(args: Arguments) -> DataFrame:
    """Load a Parquet batch of staged places and publish the places it touches."""
    return load.load_and_publish(
        _build_warehouse(args),
        _read_batch(args, STAGED),
        _build_promotion_settings(args),
    )


def _load_coordinates(args: Arguments) -> DataFrame:
    """Add a Parquet batch of coordinate entries to the lookup."""
    return load.load_coordinates(
        _build_warehouse(args), _read_batch(args, COORDINATE_ENTRIES)
    )


def _insert_manual(args: Arguments) -> DataFrame:
    """Insert a Parquet batch of curated places."""
    return load.insert_manual_places(
        _build_warehouse(args),
        _read_batch(args, MANUAL),
        _build_promotion_settings(args),
    )


def _publish(args: Arguments) -> DataFrame:
    """Promote the history into the published places."""
    job = publish.publish_per_owner if args.per_owner else publish.publish
    return job(_build_warehouse(args), _build_promotion_settings(args))


def _analyze(args: Arguments) -> DataFrame:
    """Write the unpromoted and multi-list reports."""
    return analyze(
        _build_warehouse(args), args.output, Links(place_prefix=args.place_url)
    )


def _export(args: Arguments) -> str:
    """Write the published places as one CSV output per list."""
    return export_lists(_build_warehouse(args), args.output)


def _derive(args: Arguments) -> DataFrame:
    """Write a further table from the history."""
    return _DERIVED_TABLES[args.name](
        _build_warehouse(args), _build_promotion_settings(args)
    )


def _repair_lookup(args: Arguments) -> DataFrame:
    """Swap the lookup rows that were typed with straight axes."""
    return maintain.repair_lookup_axes(_build_warehouse(args)).where("repaired")


def _merge_split_places(args: Arguments) -> DataFrame:
    """Repair spoiled place ids, merge the places that they split and publish those anew."""
    return maintain.merge_split_places(
        _build_warehouse(args), _build_promotion_settings(args)
    )


def _consolidate(args: Arguments) -> str:
    """Rewrite each table as one version and list the folders that are then superfluous."""
    return "\n".join(maintain.consolidate(_build_warehouse(args)))


def _query(args: Arguments) -> DataFrame | str:
    """Run a named query on a warehouse or a folder of Parquet tables, which stays unchanged."""
    result = all_queries()[args.name](args.spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return args.output


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    tables, reading, promoting = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    tables.add_argument("warehouse", help="folder that holds the tables")
    tables.add_argument(
        "--seed", help="read-only folder of <table>.parquet files to start from"
    )
    tables.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="keep one table elsewhere",
    )
    reading.add_argument(
        "--members", nargs="+", default=LIST_MEMBERS, help="files to read"
    )
    reading.add_argument(
        "--url-marker", default=CID_URL_MARKER, help="text of a place link"
    )
    reading.add_argument("--tgz", action="store_true", help="also open .tgz archives")
    reading.add_argument(
        "--pins", action="store_true", help="also read .pins.csv files"
    )
    promoting.add_argument(
        "--priority", nargs="+", default=LIST_PRIORITY, help="best list first"
    )
    promoting.add_argument(
        "--straight-lookup",
        action="store_true",
        help="the lookup's axes are not swapped",
    )
    return [tables, reading, promoting]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pinfold")
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark setting that takes precedence over the recommended ones",
    )
    jobs = parser.add_subparsers(required=True, metavar="job")
    tables, reading, promoting = _build_parent_parsers()

    def add(job: Callable, options: list, *positionals: str) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        command = jobs.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=options
        )
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional)
        return command

    run = add(_run, [tables, reading, promoting], "inbox")
    run.add_argument("--export-to", help="also write the CSV lists to this folder")
    run.add_argument(
        "--list-incomplete",
        action="store_true",
        help="also list nameless and unlocated places",
    )
    catch_up = add(_catch_up, [tables, reading, promoting], "inbox")
    stream = add(_stream, [tables], "feed")
    stream.add_argument("name", choices=_FEED_STREAMS)
    for streaming in (catch_up, stream):
        streaming.add_argument(
            "--files-per-batch", type=int, help="save progress this often"
        )
    add(_resume, [tables, reading, promoting], "inbox")
    add(_load_unpacked, [tables, reading], "folder")
    add(_load_places, [tables, promoting], "batch")
    add(_load_coordinates, [tables], "batch")
    add(_insert_manual, [tables, promoting], "batch")
    publishing = add(_publish, [tables, promoting])
    publishing.add_argument(
        "--per-owner", action="store_true", help="all or nothing per owner"
    )
    analysis = add(_analyze, [tables], "output")
    for linking in (run, analysis):
        linking.add_argument(
            "--place-url", default=DEFAULT_LINKS.place_prefix, help="link prefix"
        )
    add(_export, [tables], "output")
    add(_derive, [tables, promoting]).add_argument("name", choices=_DERIVED_TABLES)
    add(_repair_lookup, [tables])
    add(_merge_split_places, [tables, promoting])
    add(_consolidate, [tables])
    query = add(_query, [])
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the result to this new Parquet folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its outcome, or the first rows of it."""
    args = _build_parser().parse_args(argv)
    args.spark = build_session(dict(args.conf))
    outcome = args.job(args)
    if isinstance(outcome, DataFrame):
        outcome.show(truncate=60)
    elif outcome:
        print(outcome)
