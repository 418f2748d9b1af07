"""Lists and runs the ready-made jobs, and runs the moderation service."""

import argparse
import inspect
import tomllib
from collections.abc import Sequence

from chatsieve import schemas
from chatsieve.plans.catalog import jobs
from chatsieve.session import build_session
from chatsieve.sources.files import read_files
from chatsieve.sources.versioned import BatchId
from chatsieve.streaming.service import ModerationService, ServiceSettings

_PUBLISH_SCHEMAS = {
    "messages": schemas.MESSAGE_SCHEMA,
    "block_requests": schemas.BLOCK_REQUEST_SCHEMA,
    "word_requests": schemas.WORD_REQUEST_SCHEMA,
}


def _list(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30}{job.summary}")


def _describe(args: argparse.Namespace) -> None:
    print(inspect.getdoc(jobs()[args.job].run))


def _run(args: argparse.Namespace) -> None:
    job = jobs()[args.job]
    if args.work and not job.stores:
        raise SystemExit(f"{args.job} stores nothing, so it takes no --work")
    options = {"work_dir": args.work} if args.work else {}
    result = job.run(build_session(args.master), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_service(args: argparse.Namespace) -> ModerationService:
    with open(args.settings, "rb") as file:
        settings = ServiceSettings(**tomllib.load(file))
    return ModerationService(build_session(args.master), settings)


def _publish(args: argparse.Namespace) -> None:
    service = _build_service(args)
    spark = build_session(args.master)
    tables = {
        name: read_files(spark, path, schema)
        for name, schema in _PUBLISH_SCHEMAS.items()
        if (path := getattr(args, name))
    }
    service.publish(**tables, batch=BatchId(args.once) if args.once else None)


def _serve(args: argparse.Namespace) -> None:
    _build_service(args).run(args.every)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatsieve", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="name the ready-made jobs").set_defaults(
        action=_list
    )

    describe_parser = subparsers.add_parser(
        "describe", help="say what a job is for and what it returns"
    )
    describe_parser.add_argument("job", choices=jobs(), metavar="job")
    describe_parser.set_defaults(action=_describe)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="folder with the stored tables"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, a few rows are shown"
    )
    run_parser.add_argument(
        "--work",
        help="folder in which the job keeps its tables and progress between runs",
    )
    run_parser.set_defaults(action=_run)

    publish_parser = subparsers.add_parser(
        "publish", help="append Parquet tables to the service's logs"
    )
    publish_parser.add_argument(
        "--settings", required=True, help="TOML file with the service's settings"
    )
    for name in _PUBLISH_SCHEMAS:
        publish_parser.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")
    publish_parser.add_argument(
        "--once", metavar="NAME", help="skip logs that already took a load of this name"
    )
    publish_parser.set_defaults(action=_publish)

    serve_parser = subparsers.add_parser(
        "serve", help="moderate the message log into the output log"
    )
    serve_parser.add_argument(
        "--settings", required=True, help="TOML file with the service's settings"
    )
    serve_parser.add_argument(
        "--every", help="keep running, with a batch this often, such as '30 seconds'"
    )
    serve_parser.set_defaults(action=_serve)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.action(args)
