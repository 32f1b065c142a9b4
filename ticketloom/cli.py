"""Analyse support tickets: run the stages, export their reports, or run a query or a streaming job."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ticketloom import analytics, learning, plans, streaming
from ticketloom.model.backends import ModelBackend, configured_backend, recorded_backend
from ticketloom.model.prompts import EXTRACTION_TEMPLATE, TAGGING_TEMPLATE
from ticketloom.operators.segments import rank_vips
from ticketloom.plans.analysis_tables import write_analysis_tables
from ticketloom.plans.end_to_end import STAGES, InputFiles, Workflow
from ticketloom.plans.long_tickets import create_extraction_stage
from ticketloom.plans.model_stage import whole_report
from ticketloom.plans.report_files import export_report, repair_report_file
from ticketloom.session import build_session
from ticketloom.settings import DEFAULT_LINKS, DEFAULT_RULES, LinkPrefixes, SegmentRules
from ticketloom.sources.store import open_store
from ticketloom.sources.tables import read_tables
from ticketloom.streaming.issues import (
    ExtractionStream,
    IssueCountStream,
    VipAlertStream,
)
from ticketloom.streaming.monitors import ModelErrorStream, PaidVolumeStream
from ticketloom.streaming.tickets import (
    EpisodeStream,
    TicketStateStream,
    TranscriptStream,
    UnansweredStream,
)
from ticketloom.vocabulary import EXTRACT_STAGE

_STREAMS = {
    "transcripts": TranscriptStream,
    "ticket_state": TicketStateStream,
    "episodes": EpisodeStream,
    "unanswered": UnansweredStream,
    "extraction": ExtractionStream,
    "issue_counts": IssueCountStream,
    "vip_alerts": VipAlertStream,
    "paid_volume": PaidVolumeStream,
    "model_errors": ModelErrorStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketloom").setLevel(logging.INFO)
    arguments.command(arguments)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in the job packages that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (plans, analytics, learning, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries


def _run_stages(arguments: argparse.Namespace) -> None:
    workflow = Workflow(
        _get_session(),
        arguments.data,
        arguments.output,
        rules=_build_segment_rules(arguments),
        extraction_template=arguments.extraction_template or EXTRACTION_TEMPLATE,
        tagging_template=arguments.tagging_template or TAGGING_TEMPLATE,
        links=_links(arguments),
        extraction_backend=_get_replay_backend(arguments),
        tagging_backend=_get_replay_backend(arguments),
        flat_contacts=arguments.flat_contacts,
        max_characters=arguments.max_characters,
        files=InputFiles(
            **{
                field.name: getattr(arguments, field.name)
                for field in fields(InputFiles)
            }
        ),
    )
    metrics = (
        workflow.run_all()
        if arguments.stage == "all"
        else getattr(workflow, arguments.stage)().figures
    )
    print(json.dumps(metrics, indent=2))


def _export_report(arguments: argparse.Namespace) -> None:
    spark = _get_session()
    report = whole_report(open_store(spark, arguments.output, arguments.report))
    print(
        export_report(
            report,
            open_store(spark, arguments.output, f"{arguments.report}_export"),
            _links(arguments),
        )
    )


def _repair_report(arguments: argparse.Namespace) -> None:
    store = open_store(_get_session(), arguments.output, "report_repair")
    metrics = repair_report_file(arguments.path, store, _links(arguments)).figures
    print(
        json.dumps(
            {
                name: counts | {"folder": store.latest(name)}
                for name, counts in metrics.items()
            },
            indent=2,
        )
    )


def _export_tables(arguments: argparse.Namespace) -> None:
    stores = (
        open_store(_get_session(), arguments.output, stage)
        for stage in ("issue_report", "final_report")
    )
    write_analysis_tables(*stores, arguments.to)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in find_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = find_queries().get(arguments.name)
    if query is None:
        raise SystemExit(
            f"there is no query '{arguments.name}'; the command 'queries' lists them"
        )
    available_options = {
        "as_of": _build_segment_rules(arguments).as_of,
        "backend": _get_replay_backend(arguments),
        "rules": _build_segment_rules(arguments),
        "links": _links(arguments),
        "max_characters": arguments.max_characters,
        "output_dir": arguments.output,
    }
    parameters = inspect.signature(query).parameters
    options = {
        name: value
        for name, value in available_options.items()
        if name in parameters and value is not None
    }
    result = query(_get_session(), arguments.data, **options)
    if arguments.save:
        result.write.format(arguments.format).save(arguments.save)
    else:
        result.show(truncate=60)


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = _get_session()
    job_type = _STREAMS[arguments.name]
    inputs = [open_store(spark, arguments.output, f"{arguments.name}_stream")]
    if job_type is TranscriptStream:
        inputs += read_tables(spark, arguments.data, "ticket_metadata")
    elif job_type is VipAlertStream:
        inputs += [
            rank_vips(
                *read_tables(spark, arguments.data, "fct_orders", "dim_businesses"),
                _build_segment_rules(arguments),
            )
        ]
    elif job_type is UnansweredStream:
        inputs += [arguments.as_of]
    elif job_type is ExtractionStream:
        backend = _get_replay_backend(arguments) or configured_backend(
            spark, EXTRACT_STAGE
        )
        stage = create_extraction_stage(
            *inputs,
            backend,
            EXTRACTION_TEMPLATE,
            _links(arguments),
            arguments.max_characters,
        )
        inputs = [
            stage,
            *read_tables(spark, arguments.data, "ticket_metadata", "ticket_comments"),
        ]
    job_type(*inputs, interval=arguments.interval).run(arguments.arrivals)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_replay_backend(arguments: argparse.Namespace) -> ModelBackend | None:
    return (
        recorded_backend(_get_session(), arguments.data) if arguments.replay else None
    )


def _build_segment_rules(arguments: argparse.Namespace) -> SegmentRules:
    as_of = arguments.as_of or datetime.now(timezone.utc).date()
    return SegmentRules(
        as_of,
        arguments.lookback_months,
        arguments.vip_count,
        tuple(arguments.ignore_domain),
    )


def _links(arguments: argparse.Namespace) -> LinkPrefixes:
    return LinkPrefixes(arguments.ticket_link, arguments.business_link)


def _file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def _build_parser() -> argparse.ArgumentParser:
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--data", default=".", help="folder of <table>.parquet, or catalog:<database>"
    )
    inputs.add_argument(
        "--as-of", type=date.fromisoformat, help="reporting date (default: today)"
    )
    inputs.add_argument(
        "--lookback-months", type=int, default=DEFAULT_RULES.lookback_months
    )
    inputs.add_argument("--vip-count", type=int, default=DEFAULT_RULES.vip_count)
    inputs.add_argument(
        "--ignore-domain",
        action="append",
        default=[],
        help="a public mail domain; may be repeated",
    )
    inputs.add_argument(
        "--replay",
        action="store_true",
        help="answer from the table model_calls, not from a model",
    )
    inputs.add_argument(
        "--max-characters",
        type=int,
        help="send a longer conversation to the model in pieces",
    )
    links = argparse.ArgumentParser(add_help=False)
    links.add_argument(
        "--ticket-link", default=DEFAULT_LINKS.ticket, help="address before a ticket id"
    )
    links.add_argument(
        "--business-link",
        default=DEFAULT_LINKS.business,
        help="address before a business id",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        required=True,
        help="folder that jobs keep their output in, from run to run",
    )

    parser = argparse.ArgumentParser(prog="ticketloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command(
        "run", _run_stages, "run all stages, or one", inputs, links, output
    )
    run.add_argument(
        "stage", nargs="?", default="all", choices=("all", *STAGES, "archive")
    )
    run.add_argument(
        "--flat-contacts",
        action="store_true",
        help="publish contact emails only as rows",
    )
    for stage in ("extraction", "tagging"):
        run.add_argument(
            f"--{stage}-template",
            type=_file_text,
            metavar="FILE",
            help=f"your own {stage} prompt",
        )
    for field in fields(InputFiles):
        option = field.name.replace("_", "-")
        label = field.name.replace("_", " ")
        run.add_argument(
            f"--{option}", metavar="PATH", help=f"read the {label} from here"
        )

    export = add_command(
        "export", _export_report, "write a whole report as ordered CSV", links, output
    )
    export.add_argument("report", choices=("issue_report", "final_report"))

    repair = add_command(
        "repair",
        _repair_report,
        "separate a half-written report CSV into records and damage",
        links,
        output,
    )
    repair.add_argument("path")

    tables = add_command(
        "tables",
        _export_tables,
        "write the stages' output as the tables that queries read",
        output,
    )
    tables.add_argument(
        "--to",
        required=True,
        help="folder for issue_rows.parquet and model_calls.parquet",
    )

    add_command("queries", _list_queries, "list the queries")

    query = add_command("query", _run_query, "run one query", inputs, links)
    query.add_argument("name")
    query.add_argument(
        "--output", help="folder for what the query stores besides its result"
    )
    query.add_argument(
        "--save",
        metavar="PATH",
        help="write the result here instead of showing its first rows",
    )
    query.add_argument("--format", default="parquet", choices=("parquet", "json"))

    stream = add_command(
        "stream", _run_stream, "run a streaming job", inputs, links, output
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--arrivals",
        required=True,
        help="folder in whose <table> subfolders Parquet files arrive",
    )
    stream.add_argument(
        "--interval",
        help="keep running, such as every '1 minute' (default: stop when caught up)",
    )
    return parser
