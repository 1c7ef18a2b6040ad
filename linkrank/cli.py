"""The command line: check or rank an N-Triples dump, or run a ready-made query over a knowledge base."""

import argparse
import logging
from collections.abc import Sequence

from linkrank.jobs.programs import (
    Report,
    check_dump,
    converged_rank_report,
    export_ranks,
    fixed_rank_report,
)
from linkrank.queries.catalog import all_queries
from linkrank.session import build_session
from linkrank.sources.versions import VersionedFolder

NUM_DISPLAY_ROWS = 20


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    try:
        options.pop("run")(**options)
    except (ValueError, FileNotFoundError) as refusal:
        parser.error(str(refusal))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkrank", description="Link analysis on RDF graphs."
    )
    commands = parser.add_subparsers(title="commands", required=True)

    def command(run) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.removeprefix("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    fixed, converged, export, check, query, _ = map(
        command, (_fixed, _converged, _export, _check, _query, _queries)
    )
    for reader in (fixed, converged, export, check):
        reader.add_argument(
            "-i",
            "--input",
            required=True,
            dest="input_path",
            help="N-Triples file, folder or glob",
        )
    for writer in (fixed, converged, export, check, query):
        writer.add_argument(
            "-o",
            "--output",
            required=True,
            help="folder in which each run commits a new version",
        )
    for ranking in (fixed, converged, export):
        ranking.add_argument(
            "-p",
            "--predicate",
            required=True,
            help="IRI of the link predicate, without <>",
        )
        ranking.add_argument(
            "-c",
            "--scale-teleport",
            action="store_true",
            help="divide the classic teleport term by the page count",
        )
    for ranking in (fixed, export):
        ranking.add_argument(
            "-n", "--iterations", required=True, type=int, help="number of iterations"
        )
    converged.add_argument(
        "-t",
        "--tolerance",
        required=True,
        type=float,
        help="change of rank that counts as none",
    )
    for report in (fixed, converged):
        report.add_argument(
            "-q",
            "--limit",
            required=True,
            type=int,
            help="number of pages to report per ranking",
        )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the command 'queries'"
    )
    query.add_argument(
        "-d",
        "--data",
        required=True,
        dest="data_dir",
        help="folder of the knowledge base's tables",
    )
    return parser


def _fixed(**options) -> None:
    """Report the top pages of both rankings after a fixed number of iterations."""
    _print_report(fixed_rank_report(build_session(), **options))


def _converged(**options) -> None:
    """Report the top pages of both rankings once they have settled."""
    _print_report(converged_rank_report(build_session(), **options))


def _export(**options) -> None:
    """Write the classic rank of every page as N-Triples, best first."""
    print(f"Wrote {export_ranks(build_session(), **options)}")


def _check(**options) -> None:
    """List the malformed lines of a dump, with their file, line number and reason."""
    malformed = check_dump(build_session(), **options)
    malformed.orderBy("file_name", "line_no").show(NUM_DISPLAY_ROWS, truncate=80)
    print(f"{malformed.count()} malformed lines")


def _query(name: str, data_dir: str, output: str) -> None:
    """Run a ready-made query and write its result as Parquet."""
    spark = build_session()
    with VersionedFolder(spark, output).commit() as folder:
        all_queries()[name](spark, data_dir).write.parquet(folder)
    print(f"Wrote {folder}")


def _queries() -> None:
    """List the ready-made queries."""
    print(
        "\n".join(f"{name:30}{query.__doc__}" for name, query in all_queries().items())
    )


def _print_report(report: Report) -> None:
    print(
        "{n_pages} pages, {n_subjects} subjects, {n_link_triples} link triples".format(
            **report.counts
        )
    )
    shown = (
        report.rows.filter(f"position <= {NUM_DISPLAY_ROWS}")
        .orderBy("method", "position")
        .drop("rank")
    )
    shown.show(2 * NUM_DISPLAY_ROWS, truncate=False)
    print(f"Wrote {report.folder}")
