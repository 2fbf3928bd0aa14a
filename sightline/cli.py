"""Command-line runner: run one job over a root of raw tables and store its result.

    spark-submit --py-files sightline.zip sightline/cli.py weekly_summary \
        --root /data/raw --output /data/marts/weekly_summary --as-of 2024-07-01

Job parameters are passed as ``--name value`` (dashes become underscores);
dates are ISO text. The result is written as Parquet to ``--output``
(replacing it), or counted and shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from sightline.plans import analysis, daily, ingest, jobs, monitoring, warehouse
from sightline.session import build_session
from sightline.streaming import ingest as streaming

MODULES = (jobs, ingest, analysis, monitoring, warehouse, daily, streaming)


def available_jobs() -> dict:
    """Every public function of (spark, root, ...) in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _convert(value: str, default):
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    return value


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="Parquet folder to replace with the result")
    args, extra = parser.parse_known_args(argv)
    fn = registry[args.job]
    signature = inspect.signature(fn)
    params = {}
    for flag, value in zip(extra[::2], extra[1::2]):
        key = flag.lstrip("-").replace("-", "_")
        if key not in signature.parameters:
            parser.error(f"{args.job} has no parameter {key}")
        params[key] = _convert(value, signature.parameters[key].default)
    spark = build_session(f"sightline-{args.job}")
    result = fn(spark, args.root, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
