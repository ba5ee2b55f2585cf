"""Run one job from the command line and write its result.

    python -m txnguard <job> <base_dir> [--out PATH] [--format parquet|csv|json] [--show N]

``<job>`` is a job name such as ``batch_fraud_alerts`` or ``train_forest_model``;
``--list`` prints them all. The session comes from ``spark-submit`` settings or
the defaults of ``SparkSession.builder``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnguard.plans import exports, fixed_scoring, messages, preparation, profiling, retraining, streams, training

_MODULES = (profiling, preparation, fixed_scoring, training, exports, messages, streams, retraining)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of the plans modules: public functions taking (spark, base_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
                if list(sig.parameters)[:2] == ["spark", "base_dir"] and returns_frame:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m txnguard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="write the result here instead of only showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; see --list")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"txnguard-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
