"""Run one job from the command line.

    python -m eventide JOB --input FEEDS_DIR [--output OUT_DIR] [--print]

``FEEDS_DIR`` holds one ``<feed>.parquet`` per feed.  The result is written
as Parquet to ``OUT_DIR`` (overwritten) or, with ``--print``, printed by the
tasks that hold the rows.  ``python -m eventide --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import functions as F

from eventide.plans import (
    clicks, delivery, early, flagship, lateness, patterns, progress, reports, running, sensors, text, timers)
from eventide.session import build_session
from eventide.sinks.files import print_rows

MODULES = [flagship, sensors, lateness, running, text, clicks, patterns, timers, delivery,
           progress, reports, early]


def jobs() -> dict:
    """Every public ``name(spark, base_dir, ...)`` function of the plans."""
    found = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main() -> None:
    ap = argparse.ArgumentParser(prog="eventide")
    ap.add_argument("job", nargs="?")
    ap.add_argument("--input")
    ap.add_argument("--output")
    ap.add_argument("--print", action="store_true")
    ap.add_argument("--list", action="store_true")
    ap.add_argument("--master")
    args = ap.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = build_session(args.master)
    df = available[args.job](spark, args.input)
    if args.print:
        text_col = F.to_json(F.struct(*df.columns)).alias("_row")
        print_rows(df.select(text_col), "_row")
    if args.output:
        df.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
