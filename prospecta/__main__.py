"""Command line: run one named job over a data folder.

    python -m prospecta JOB DATA_DIR [--set NAME=VALUE ...] [--out PATH] [--show N]

``--set`` passes a parameter of the job, such as ``--set first=2025/03``. With ``--out`` the result is written as Parquet (replacing an earlier run); otherwise
the first rows are shown. Spark settings come from the usual places (spark-submit,
``spark-defaults.conf``); jobs that store datasets use ``spark.prospecta.workspace`` or
the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from prospecta.jobs.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="prospecta", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"prospecta-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir, **dict(pair.split("=", 1) for pair in args.set))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
