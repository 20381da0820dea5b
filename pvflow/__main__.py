"""Run one job from the command line or through spark-submit.

    python -m pvflow hourly_pvuv_batch --data /exports --out /reports/hourly
    spark-submit --master yarn -m pvflow ...   (or pass this file as the app)

The job reads the input tables of ``--data`` and, with ``--out``, writes its
result there as Parquet; otherwise it prints a sample of rows.
"""

from __future__ import annotations

import argparse
import sys

from pvflow.plans import approx, installs, models, streams, topic_audit, traffic, traffic_tables, users, words
from pvflow.session import build_session

JOB_MODULES = (traffic, installs, traffic_tables, topic_audit, users, words, approx, models, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pvflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. hourly_pvuv_batch")
    parser.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"pvflow-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
