"""Command-line runner: ``python -m quarry JOB INPUT OUTPUT_DIR [options]``.

Runs one job and writes its result into the new folder OUTPUT_DIR. INPUT is the folder
of Parquet tables or, for the jobs named ``..._files``, a raw file or a folder of them.
``python -m quarry --list`` prints the jobs with their options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import climate, corpus, graph, hashing, minerals, raw_files, rentals, sketches
from quarry.sources.csv_sink import write_result_csv
from quarry.streaming import ingest, streams

MODULES = (corpus, rentals, minerals, graph, climate, hashing, sketches, streams, ingest, raw_files)
#: Options of the jobs that can be given in the shell.
OPTIONS = {
    "k": (int, "length of a top list"),
    "seed": (int, "seed of the hash, such as 0 or 0x9747b28c"),
    "m": (int, "registers of a sketch, a power of two"),
    "month": (str, "month of a rentals report, such as 2012-01"),
    "start": (str, "first day of the forecast, such as 2012-10-01"),
    "invalid_dir": (str, "new folder for the lines that cannot be parsed"),
}


def jobs() -> dict:
    """Every public job function by name: it takes a session, its input and options."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (
                [p.name for p in params[:2]] in (["spark", "tables_dir"], ["spark", "path"])
                and all(p.default is not inspect.Parameter.empty for p in params[2:])
                and sig.return_annotation in ("DataFrame", DataFrame)
            ):
                found[name] = fn
    return found


def options_of(job) -> list[str]:
    return [name for name in inspect.signature(job).parameters if name in OPTIONS]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    for name, (kind, text) in OPTIONS.items():
        to_value = (lambda x: int(x, 0)) if kind is int else kind
        parser.add_argument(f"--{name.replace('_', '-')}", type=to_value, help=text)
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(" ".join([name, *(f"[--{o.replace('_', '-')}]" for o in options_of(table[name]))]) for name in sorted(table)))
        return 0
    if args.job not in table or not args.input or not args.output_dir:
        parser.error("give a job from --list, its input and a new output folder")
    job = table[args.job]
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if unknown := set(given) - set(options_of(job)):
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = job(spark, args.input, **given)
    if args.format == "csv":
        write_result_csv(result, args.output_dir, single_file=False)
    else:
        result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
