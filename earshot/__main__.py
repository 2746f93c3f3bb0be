"""Command line: run one job on a delivery folder.

    python -m earshot JOB SOURCE_DIR [--output PATH] [--show N]
    python -m earshot top_episodes_past_7_days SOURCE_DIR --analysis-date 2024-05-01 --days 7

Without --output the first rows are printed. The quality run prints or writes all its results, then exits
non-zero when a check fails, unless ``--allow-failures`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
import warnings

from pyspark.sql import SparkSession

from earshot.config import Clock
from earshot.operators.quality import QualityCheckFailed
from earshot.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="earshot", description="Run a listening analytics job.")
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="write the result here as Parquet, replacing earlier contents")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--allow-failures", action="store_true", help="quality run: exit 0 even if a check fails")
    parser.add_argument("--analysis-date", type=dt.date.fromisoformat, help="date that ages, cohorts and windows count from (YYYY-MM-DD)")
    parser.add_argument("--days", type=int, help="length of a report's window in days")
    parser.add_argument("--relation", help="quality run: only the checks of this relation")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"earshot-{args.job}").getOrCreate()
    kwargs = {"relation": args.relation, "days": args.days}
    if args.analysis_date:
        midnight = dt.datetime.combine(args.analysis_date, dt.time()) + dt.timedelta(days=1)
        kwargs["clock"] = Clock(args.analysis_date, args.analysis_date, midnight)
    known = inspect.signature(names[args.job]).parameters
    for option in ("analysis_date", "days", "relation"):
        if getattr(args, option) is not None and {"analysis_date": "clock"}.get(option, option) not in known:
            parser.error(f"{args.job} takes no --{option.replace('_', '-')}")
    kwargs = {name: value for name, value in kwargs.items() if name in known and value is not None}
    try:
        with warnings.catch_warnings(record=True) as said:
            warnings.simplefilter("always", QualityCheckFailed)
            result = names[args.job](spark, args.source_dir, **kwargs)
    except Exception as exc:  # report the failure and signal it through the exit code
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    for warning in said:
        print(warning.message, file=sys.stderr)
    failed = any(issubclass(warning.category, QualityCheckFailed) for warning in said)
    return int(failed and not args.allow_failures)


if __name__ == "__main__":
    sys.exit(main())
