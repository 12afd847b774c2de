"""Run one billrun job from the command line.

    python -m billrun run_summary /data/billing --show 20
    python -m billrun statement_run /data/billing --arg run_id=run-202703-raw \
        --arg store=/shared/billing/store
    spark-submit --py-files billrun.zip billrun/__main__.py balance_due /data/billing \
        --out /data/reports/balance_due

The job's result is written as Parquet to ``--out`` (which must not exist
yet) or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from billrun.plans import jobs
from billrun.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, folder, ...).

    Parameters after the folder are keyword arguments given with ``--arg``.
    """
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            if [p.name for p in params[:2]] != ["spark", "folder"] or signature.return_annotation != "DataFrame":
                continue
            if all(p.annotation in ("str", "str | None", "int", "float") for p in params[2:]):
                found[name] = fn
    return found


def _parse_args(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--arg expects key=value, got {pair!r}")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="billrun", description="Run a billing-statement job.")
    parser.add_argument("job", choices=sorted(registry), metavar="job",
                        help="one of: " + ", ".join(sorted(registry)))
    parser.add_argument("folder", help="folder holding the billing tables as {name}.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--arg", action="append", default=[], metavar="KEY=VALUE",
                        help="a further job parameter, such as run_id=run-202703-raw")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"billrun-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder, **_parse_args(args.arg))
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
