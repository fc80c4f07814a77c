"""The command line: list and run jobs, inspect releases, and download extracts."""

import argparse
import inspect
from collections.abc import Sequence

from mapweave.box import BOUNDS
from mapweave.functions.geometry import shape
from mapweave.plans.index import discover_jobs
from mapweave.session import build_session
from mapweave.sources.mirror import mirror_release, open_layers


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mapweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a job on a folder of input tables")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("data_dir", metavar="DATA_DIR")
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing some rows",
    )
    run.set_defaults(command=_run_job)

    layers = subparsers.add_parser(
        "layers", help="list the layers of a release, mirror or extract"
    )
    layers.add_argument("root", metavar="ROOT")
    layers.set_defaults(command=_list_layers)

    extract = subparsers.add_parser(
        "extract", help="copy part of a release; run it again to resume"
    )
    extract.add_argument("source", metavar="SOURCE")
    extract.add_argument("target", metavar="TARGET")
    area = extract.add_mutually_exclusive_group()
    area.add_argument(
        "--box",
        nargs=4,
        type=float,
        metavar=tuple(map(str.upper, BOUNDS)),
        help="keep this box",
    )
    area.add_argument(
        "--shape",
        action="append",
        type=shape,
        metavar="WKT",
        help="keep this shape; repeatable",
    )
    extract.add_argument(
        "--type", action="append", help="copy only this type; repeatable"
    )
    extract.add_argument(
        "--overwrite",
        action="store_true",
        help="replace these types in a folder that is in use",
    )
    extract.set_defaults(command=_extract)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = discover_jobs()[options.job](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_layers(options: argparse.Namespace) -> None:
    for layer, features in open_layers(build_session(), options.root).items():
        print(f"{layer.theme}/{layer.type}: {', '.join(features.columns)}")


def _extract(options: argparse.Namespace) -> None:
    area = dict(zip(BOUNDS, options.box)) if options.box else options.shape
    mirrored_layers = mirror_release(
        build_session(),
        options.source,
        options.target,
        area,
        types=options.type,
        overwrite=options.overwrite,
    )
    for layer, features in mirrored_layers.items():
        print(f"{layer.theme}/{layer.type}: {features.count()} features")
