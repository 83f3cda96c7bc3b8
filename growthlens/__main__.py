"""Run one job from the command line.

    python -m growthlens <job> <tables_dir> [--as-of YYYY-MM-DD] [--out PATH] [--show N]
    spark-submit --py-files growthlens.zip growthlens/__main__.py <job> <tables_dir> ...

``<job>`` is any job of ``growthlens.plans`` (``python -m growthlens --list``
prints them).  With ``--out`` the result is written as Parquet; otherwise its
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from growthlens.plans import (backfill_jobs, cohort_jobs, funnel_jobs, ingest_jobs, model_jobs,
                              payment_jobs, refresh_jobs, report_jobs, stream_jobs)

MODULES = [funnel_jobs, payment_jobs, cohort_jobs, ingest_jobs, refresh_jobs, stream_jobs,
           report_jobs, backfill_jobs,
           model_jobs]


def available_jobs() -> dict:
    """Public functions of the plan modules whose first parameters are (spark, tables_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and \
                    sig.return_annotation in ("DataFrame", "None"):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="growthlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"growthlens-{args.job}").getOrCreate()
    fn = jobs[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
