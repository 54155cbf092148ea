"""Run one job from the command line and write its result.

    python -m sendwatch stuck_recent --data-dir /data/monitoring --out /data/out/stuck \\
        --param as_of="2024-10-01 00:00:00" --format parquet

``--param name=value`` passes keyword arguments to the job (time bounds, ranges); numbers and truth
values are converted to the type that the job declares. The result is
written to ``--out`` in the chosen format (``parquet``, ``json`` or ``csv``), or shown when
``--out`` is omitted.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sendwatch.plans import archive, backlog, changes, continued, cycle, graphs, history, hygiene, landing, matching, models, news, registry, stuck
from sendwatch.streaming import live, state, windows

MODULES = (stuck, hygiene, registry, archive, cycle, continued, history, changes, backlog, graphs, landing, models, matching, news, state, windows, live)


def jobs() -> dict:
    """Every public function of the job modules whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    found["scan_windows"] = cycle.scan_windows_job
    return found


def typed(job, given: dict[str, str]) -> dict:
    """Arguments as the types the job's parameters declare; text stays text."""
    declared = {name: str(p.annotation).split(" ")[0] for name, p in inspect.signature(job).parameters.items()}
    kinds = {"int": int, "float": float, "bool": lambda v: v.lower() in ("1", "true", "yes")}
    return {name: kinds.get(declared.get(name), str)(value) for name, value in given.items()}


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="sendwatch", description="Run one sendwatch job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--data-dir", required=True, help="folder holding the monitoring tables")
    parser.add_argument("--out", help="where to write the result; shown when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sendwatch-{args.job}").getOrCreate()
    kwargs = typed(available[args.job], dict(p.split("=", 1) for p in args.param))
    result = available[args.job](spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
