"""Command-line interface to list and run jobs, import CSV exports and rebuild individual layers."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from erario.jobs import AREAS, JOBS, accepts_option
from erario.plans.loading.imports import EXPORT_LAYOUTS, import_export
from erario.plans.mart.dashboards import publish_dashboards
from erario.plans.settings import STANDARD_SETTINGS
from erario.plans.warehouse import rebuild_gold, rebuild_mart
from erario.session import build_session
from erario.sources.csv import CsvFiles
from erario.sources.database import Database
from erario.sources.folders import Location

LAYERS = {"gold": rebuild_gold, "mart": rebuild_mart, "dashboards": publish_dashboards}

# Options of the `run` command that are forwarded to jobs that accept them.
JOB_OPTIONS = ("root", "database", "snapshot", "files_per_batch", "settings")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from `spark-submit`."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="erario", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    list_cmd = subparsers.add_parser("list", help="name every job and say what it does")
    list_cmd.set_defaults(command=_list_jobs)

    run_cmd = subparsers.add_parser(
        "run", help="run one job and show or save its result"
    )
    run_cmd.add_argument("job", choices=JOBS, metavar="JOB")
    run_cmd.add_argument("--input", required=True, help="the folder of input tables")
    run_cmd.add_argument(
        "--root", help="the warehouse folder, for jobs that store something"
    )
    run_cmd.add_argument("--database", help="the JDBC URL, for the database load")
    run_cmd.add_argument(
        "--snapshot", help="a name for the warehouse run, under which it resumes"
    )
    run_cmd.add_argument(
        "--files-per-batch", type=int, help="how many files a stream takes at a time"
    )
    run_cmd.add_argument("--output", help="a new folder for the result, as Parquet")
    run_cmd.add_argument(
        "--show", type=int, default=20, help="how many rows to show otherwise"
    )
    _add_settings_argument(run_cmd)
    run_cmd.set_defaults(command=_run_job)

    import_cmd = subparsers.add_parser(
        "import-csv", help="turn CSV exports into an input table"
    )
    import_cmd.add_argument("table", choices=EXPORT_LAYOUTS)
    import_cmd.add_argument(
        "files", nargs="+", help="files or folders, each with a header of its own"
    )
    import_cmd.add_argument("--input", required=True, help="the folder of input tables")
    import_cmd.add_argument("--encoding", default="utf-8")
    import_cmd.add_argument(
        "--null-token", action="append", default=[], help="a text that means null"
    )
    import_cmd.set_defaults(command=_import_csv)

    rebuild_cmd = subparsers.add_parser(
        "rebuild", help="replace one layer from the layer before it"
    )
    rebuild_cmd.add_argument("layer", choices=LAYERS)
    rebuild_cmd.add_argument("--root", required=True, help="the warehouse folder")
    _add_settings_argument(rebuild_cmd)
    rebuild_cmd.set_defaults(command=_rebuild_layer)
    return parser


class _ChangeSetting(argparse.Action):
    def __call__(self, parser, options, assignment, option_string=None) -> None:
        try:
            options.settings = (options.settings or STANDARD_SETTINGS).updated(
                [assignment]
            )
        except ValueError as error:
            parser.error(f"--set {assignment}: {error}")


def _add_settings_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--set",
        action=_ChangeSetting,
        dest="settings",
        metavar="NAME=VALUES",
        help="change a key, range or catalogue of cleaning, as in revenue_years=2012,2030",
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for area, jobs in AREAS.items():
        print(f"{area}:")
        for job in jobs:
            print(f"  {job.__name__:<31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {
        name: value for name in JOB_OPTIONS if (value := getattr(options, name))
    }
    for name in job_kwargs:
        if not accepts_option(job, name):
            hint = "; --output saves any job's result" if name == "root" else ""
            flag = "set" if name == "settings" else name.replace("_", "-")
            raise SystemExit(f"{options.job} takes no --{flag}{hint}")
    spark = build_session()
    if options.database:
        job_kwargs["database"] = Database(
            spark, options.database, _get_jdbc_credentials()
        )
    result_df = job(spark, options.input, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _get_jdbc_credentials() -> dict[str, str]:
    """Read JDBC credentials from environment variables to keep them off the command line."""
    credentials = {
        name: os.getenv(f"ERARIO_DATABASE_{name.upper()}")
        for name in ("user", "password")
    }
    return {name: value for name, value in credentials.items() if value}


def _import_csv(options: argparse.Namespace) -> None:
    sources = [
        CsvFiles(path, options.encoding, options.null_token) for path in options.files
    ]
    imported_df, quarantine_df = import_export(
        build_session(), options.table, sources, options.input
    )
    print(
        f"{options.table}: {imported_df.count()} rows, {quarantine_df.count()} problems in quarantine"
    )


def _rebuild_layer(options: argparse.Namespace) -> None:
    layer_kwargs = {"settings": options.settings} if options.settings else {}
    if layer_kwargs and not accepts_option(LAYERS[options.layer], "settings"):
        raise SystemExit(f"{options.layer} takes no --set")
    LAYERS[options.layer](Location(build_session(), options.root), **layer_kwargs)
    print(f"published {options.layer} under {options.root}")
