"""Command-line runner: ``python -m quarry run <job> --source DIR [--output PATH] [--dry-run] [--show N]``.

Every job reads ``<source>/<table>.parquet``. Jobs that write their own tables take ``--output`` as their output
root and honour ``--dry-run``; for the other jobs ``--output`` names a Parquet folder for the result. ``--strict`` and
``--if-exists`` are for the load jobs that have such a choice; others refuse them.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import (
    churn,
    commerce,
    hosts,
    interest,
    log_load,
    logs,
    markers,
    order_docs,
    prices,
    profile,
    retail,
    retail_checks,
    retention,
    sales,
    sales_files,
    warehouse,
    weather,
)
from quarry.sinks.tables import IF_EXISTS_MODES

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    fn.__name__: fn
    for module in (retail, retail_checks, commerce, sales, sales_files, warehouse, order_docs, weather, logs, log_load, hosts, interest, profile, prices, retention, churn, markers)
    for fn in vars(module).values()
    if inspect.isfunction(fn)
    and fn.__module__ == module.__name__
    and not fn.__name__.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
}


def run(spark: SparkSession, name: str, source: str, output: str | None = None, dry_run: bool = False,
        **choices: bool | str) -> DataFrame:
    """Run a job. ``choices`` are further parameters of the job itself, such as ``strict`` or ``if_exists``."""
    job = JOBS[name]
    params = inspect.signature(job).parameters
    if unknown := sorted(set(choices) - set(params)):
        raise ValueError(f"{name} has no parameter {', '.join(unknown)}")
    kwargs = dict(choices)
    for name_of_root in ("output_root", "root"):
        if name_of_root in params:
            kwargs[name_of_root] = output
    if "dry_run" in params:
        kwargs["dry_run"] = dry_run
    result = job(spark, source, **kwargs)
    if output and not {"output_root", "root"} & set(params) and not dry_run:
        result.write.mode("overwrite").parquet(output)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    runner = commands.add_parser("run", help="run one job")
    runner.add_argument("job", choices=sorted(JOBS))
    runner.add_argument("--source", required=True, help="folder holding <table>.parquet")
    runner.add_argument("--output", help="output root for writing jobs, or a Parquet folder for the result")
    runner.add_argument("--dry-run", action="store_true", help="compute and check, write nothing")
    runner.add_argument("--strict", action="store_true", help="stop at the first refused row instead of setting it aside")
    runner.add_argument("--if-exists", choices=sorted(IF_EXISTS_MODES), help="what to do with a table that is there already")
    runner.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name}  {doc}".rstrip())
        return
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    choices = {k: v for k, v in (("strict", args.strict), ("if_exists", args.if_exists)) if v}
    result = run(spark, args.job, args.source, args.output, args.dry_run, **choices)
    if args.show:
        result.show(args.show, truncate=False)
