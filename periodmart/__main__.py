"""Run one job over a folder of input tables: ``python -m periodmart JOB FOLDER``.

Prints the first rows, or writes the whole result as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse

from periodmart.plans import jobs
from periodmart.session import local_session, ship_package

JOBS = sorted(n for n, f in vars(jobs).items()
              if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="periodmart", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("folder", help="folder holding ae_files, ae_raw_rows and pub_pages")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    ship_package(spark)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
