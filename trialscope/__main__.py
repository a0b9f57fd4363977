"""Run one job from the command line.

    python -m trialscope top_conditions /data/registry --show 10
    python -m trialscope monthly_completions /data/registry --param year=2022 --write /out/monthly

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings apply.  ``--write`` stores the result as Parquet (replacing an earlier
copy at that path); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from trialscope import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == [
                      "spark", "data_dir"])


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trialscope", description="Run one registry job.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="a job of trialscope.jobs, e.g. top_conditions")
    parser.add_argument("data_dir", help="folder holding the raw export tables as Parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. year=2022 or k=20")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", metavar="PATH", help="store the result as Parquet at PATH")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"trialscope-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
