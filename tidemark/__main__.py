"""Command line: run one job over a source folder.

    python -m tidemark analytics_refresh /data/raw --output /shared/tidemark
    python -m tidemark monthly_kpis /data/raw --show 12
    python -m tidemark segment_summary /data/raw --save /shared/exports/segments

Jobs that publish tables write them below ``--output`` (default: inside the
session's ``spark.checkpoint.dir``).  ``--save`` also writes the returned rows as
Parquet; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tidemark import jobs
from tidemark.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "build_fact"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job over a folder of source tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="folder for published tables")
    parser.add_argument("--save", help="write the job's result rows as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {"output_dir": args.output} if "output_dir" in inspect.signature(fn).parameters and args.output else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
